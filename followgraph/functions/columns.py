"""Column expressions shared by the graph jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed edge line: two non-empty runs of ASCII digits joined by one comma and
# nothing else. ``\z`` anchors at the very end; ``$`` would also accept a trailing
# carriage return or line feed.
EDGE_LINE_PATTERN = r"^[0-9]+,[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"

# Reasons for rejecting a non-empty edge line, tested in this order.
REASON_FIELDS = "fields"
REASON_NOT_INTEGER = "not_integer"
REASON_OVERFLOW = "overflow"


def edge_fields(line: Column) -> Column:
    """The comma-separated fields of a line, trailing empty fields kept."""
    return F.split(line, ",", -1)


def parse_long(text: Column) -> Column:
    """A run of ASCII digits as BIGINT; null when it exceeds the 64-bit range."""
    return text.try_cast("bigint")


def edge_line_reason(line: Column) -> Column:
    """Null for a well-formed or empty line, otherwise why the line is malformed."""
    fields = edge_fields(line)
    first = F.get(fields, 0)
    second = F.get(fields, 1)
    both_digits = first.rlike(DIGITS_PATTERN) & second.rlike(DIGITS_PATTERN)
    return (
        F.when(line == "", F.lit(None).cast("string"))
        .when(F.size(fields) != 2, F.lit(REASON_FIELDS))
        .when(~both_digits, F.lit(REASON_NOT_INTEGER))
        .when(parse_long(first).isNull() | parse_long(second).isNull(), F.lit(REASON_OVERFLOW))
        .otherwise(F.lit(None).cast("string"))
    )


def edge_line_src(line: Column) -> Column:
    return parse_long(F.get(edge_fields(line), 0))


def edge_line_dst(line: Column) -> Column:
    return parse_long(F.get(edge_fields(line), 1))


def is_well_formed_edge(line: Column) -> Column:
    """True iff the line is exactly two in-range ASCII-digit integers joined by a comma."""
    return line.rlike(EDGE_LINE_PATTERN) & edge_line_src(line).isNotNull() & edge_line_dst(line).isNotNull()


def text_key(col: Column) -> Column:
    """An id as decimal text, for orderings that compare keys as strings ('10' < '9')."""
    return col.cast("string")


def truncated_sum_term(value: Column, scale: int) -> Column:
    """``trunc(value * scale)`` as BIGINT, truncating toward zero like a Java long cast."""
    return (value * F.lit(scale)).cast("bigint")

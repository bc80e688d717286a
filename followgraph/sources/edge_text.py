"""Comma-separated edge text: scanning files and validating received lines.

A line is a follow edge iff its whole text is two runs of ASCII digits joined by one comma,
each value fitting in 64 bits; leading zeros are allowed and nothing is trimmed. Text is
read with ``\\n`` as the only line separator, so a carriage return stays part of its line
(and makes it malformed) instead of being swallowed by the reader.

Validation is a column expression evaluated inside the scan's tasks. In ``fail`` mode a
malformed line raises from the task that meets it (``raise_error``), so a bad file fails
the job without a separate pass; in ``drop`` mode malformed lines yield nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.columns import edge_line_dst, edge_line_reason, edge_line_src, is_well_formed_edge

DROP = "drop"
FAIL = "fail"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``value``, split on ``\\n`` only."""
    return spark.read.option("lineSep", "\n").text(path)


def parse_edge_lines(lines: DataFrame, column: str = "value", mode: str = DROP) -> DataFrame:
    """Typed ``(src, dst)`` rows from a column of edge text; empty lines yield nothing."""
    line = F.col(column)
    non_empty = lines.where(line != "")
    if mode == DROP:
        return non_empty.where(is_well_formed_edge(line)).select(
            edge_line_src(line).alias("src"), edge_line_dst(line).alias("dst")
        )
    if mode == FAIL:
        checked = F.when(
            is_well_formed_edge(line), line
        ).otherwise(F.raise_error(F.concat(F.lit("malformed edge line: "), line)))
        return non_empty.select(checked.alias("_line")).select(
            edge_line_src(F.col("_line")).alias("src"), edge_line_dst(F.col("_line")).alias("dst")
        )
    raise ValueError(f"unknown mode {mode!r}; use 'drop' or 'fail'")


def read_edges(spark: SparkSession, path: str, mode: str = FAIL) -> DataFrame:
    """Scan comma-separated edge files into ``(src BIGINT, dst BIGINT)``.

    The schema is fixed; nothing is inferred. ``mode='fail'`` rejects the input at the first
    malformed non-empty line; ``mode='drop'`` skips malformed lines.
    """
    return parse_edge_lines(read_lines(spark, path), "value", mode)


def classify_edge_lines(received: DataFrame) -> DataFrame:
    """Received lines with ``reason`` (null when well-formed or empty), ``src`` and ``dst``."""
    line = F.col("line")
    return received.select(
        "*",
        edge_line_reason(line).alias("reason"),
        F.when(is_well_formed_edge(line), edge_line_src(line)).alias("src"),
        F.when(is_well_formed_edge(line), edge_line_dst(line)).alias("dst"),
    )


def typed_edges(classified: DataFrame) -> DataFrame:
    """Well-formed received lines as typed edges."""
    return classified.where(F.col("src").isNotNull()).select("line_id", "file_name", "line_no", "src", "dst")


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Non-empty received lines that are not edges, with the reason: the quarantine."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason")


def first_delivery(received: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: the delivery received first, ties by line id."""
    best = received.groupBy("file_name", "line_no").agg(
        F.min(F.struct("received_at", "line_id", "line")).alias("m")
    )
    return best.select(
        F.col("m.line_id").alias("line_id"),
        "file_name",
        "line_no",
        F.col("m.line").alias("line"),
        F.col("m.received_at").alias("received_at"),
    )

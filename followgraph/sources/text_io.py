"""Plain-text writers and readers of the formats the graph jobs exchange.

* counts as ``user_id,followers`` (CSV), ``user_id<TAB>followers`` (TSV) or
  ``(user_id,followers)`` (tuples), all without header;
* the rank state as ``id<TAB>neighbor<TAB>rank``; doubles are written in Java's shortest
  round-trip form, so a state read back is bit-identical;
* a two-line report (a label line, then a number);
* counts split into a fixed number of files, each ordered by key compared as text.

Writers produce one file per task; nothing is funnelled through the driver or one task,
except the report, which is a single row by nature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.functions.columns import text_key


def _write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("error").option("lineSep", "\n").text(path)


def format_csv(table: DataFrame, key: str, value: str) -> DataFrame:
    return table.select(F.concat_ws(",", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def format_tsv(table: DataFrame, *cols: str) -> DataFrame:
    return table.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("value"))


def format_tuples(table: DataFrame, key: str, value: str) -> DataFrame:
    return table.select(F.format_string("(%s,%s)", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def write_csv(table: DataFrame, key: str, value: str, path: str) -> None:
    """Header-less ``key,value`` lines."""
    _write_lines(format_csv(table, key, value), path)


def write_tsv(table: DataFrame, key: str, value: str, path: str) -> None:
    """Header-less ``key<TAB>value`` lines."""
    _write_lines(format_tsv(table, key, value), path)


def write_tuples(table: DataFrame, key: str, value: str, path: str) -> None:
    """``(key,value)`` lines, parentheses included."""
    _write_lines(format_tuples(table, key, value), path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``line``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_report(spark: SparkSession, label: str, value: Column | int, path: str, source: DataFrame | None = None) -> None:
    """A two-line text report: ``label``, then the value.

    ``value`` is a literal or a column of the one-row DataFrame ``source``.
    """
    if source is None:
        source = spark.range(1)
        value = F.lit(value)
    one = source.select(F.concat_ws("\n", F.lit(label), value.cast("string")).alias("value"))
    _write_lines(one.coalesce(1), path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report's two lines as ``label`` and ``value`` (one row)."""
    lines = spark.read.text(path, wholetext=True)
    parts = F.split(F.col("value"), "\n")
    return lines.select(F.get(parts, 0).alias("label"), F.get(parts, 1).alias("value"))


def write_rank_state(state: DataFrame, path: str) -> None:
    """``id<TAB>neighbor<TAB>rank`` lines."""
    _write_lines(format_tsv(state, "id", "neighbor", "rank"), path)


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Scan ``id<TAB>neighbor<TAB>rank`` lines with the fixed schema; a line without exactly
    three fields fails the job, as does a field that is not a number."""
    fields = F.split(F.col("value"), "\t", -1)
    checked = F.when(F.size(fields) == 3, fields).otherwise(
        F.raise_error(F.concat(F.lit("rank state line without three fields: "), F.col("value")))
    )
    rows = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "")
    parsed = rows.select(checked.alias("f"))
    return parsed.select(
        F.get("f", 0).cast("bigint").alias("id"),
        F.get("f", 1).cast("bigint").alias("neighbor"),
        F.get("f", 2).cast("double").alias("rank"),
    )


def write_key_sorted(table: DataFrame, key: str, value: str, path: str, files: int = 4) -> None:
    """``key<TAB>value`` lines in exactly ``files`` files; each key is in one file and every
    file ascends by the key compared as decimal text.

    Keys are range-partitioned on their text form, so file ``i`` holds a contiguous text
    range and the sort inside each file is a local one.
    """
    keyed = table.withColumn("_text", text_key(F.col(key)))
    ranged = keyed.repartitionByRange(files, "_text").sortWithinPartitions("_text")
    _write_lines(format_tsv(ranged, key, value), path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file name and 1-based position in the file: ``(file, pos, line)``.

    Within one split, rows keep file order, so ``(split start, row id)`` orders a file.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    order = Window.partitionBy("file").orderBy("_start", "_seq")
    return raw.select("file", F.row_number().over(order).cast("bigint").alias("pos"), F.col("value").alias("line"))

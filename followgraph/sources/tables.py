"""Readers for the stored graph tables and the canonical cleaned views over them.

``follow_edges`` holds one row per parsed line of the edge files. A line that was delivered
twice appears twice with the same ``line_id`` (the rows are identical), and a line that did
not parse has a null endpoint. Every graph job works on the *edge bag* E: rows with both
endpoints, one per ``line_id``. Because copies are identical, ``distinct()`` over the
projected columns is that de-duplication, and Spark combines it map-side before the shuffle.
Filters are written before the projection so they reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.session import table_path

FOLLOW_EDGES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("followed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

EDGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FOLLOW_REMOVALS_SCHEMA = T.StructType(
    [
        T.StructField("removal_id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("removed_at", T.TimestampType()),
    ]
)

RANK_STATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("neighbor", T.LongType()),
        T.StructField("rank", T.DoubleType()),
    ]
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One parquet table from a folder of tables."""
    return spark.read.parquet(table_path(sf_dir, name))


def read_follow_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(FOLLOW_EDGES_SCHEMA).parquet(table_path(sf_dir, "follow_edges"))


def read_follow_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(FOLLOW_REMOVALS_SCHEMA).parquet(table_path(sf_dir, "follow_removals"))


def read_edge_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(EDGE_LINES_SCHEMA).parquet(table_path(sf_dir, "edge_lines"))


def read_rank_state_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(RANK_STATE_SCHEMA).parquet(table_path(sf_dir, "rank_state"))


def cap_filter(max_id: int | None, strict: bool = False) -> Column:
    """Keep edges whose two endpoints are both at most (or, if strict, below) ``max_id``."""
    if max_id is None:
        return F.lit(True)
    if strict:
        return (F.col("src") < F.lit(max_id)) & (F.col("dst") < F.lit(max_id))
    return (F.col("src") <= F.lit(max_id)) & (F.col("dst") <= F.lit(max_id))


def edge_bag(
    follow_edges: DataFrame,
    max_id: int | None = None,
    strict: bool = False,
    extra: tuple[str, ...] = (),
    by: str | None = None,
) -> DataFrame:
    """E: rows with both endpoints, one per ``line_id``, optionally capped.

    Columns ``line_id, src, dst`` plus any ``extra`` columns of the table. ``by`` names a
    column to partition by before copies go, so that later sums by it move no rows again.
    """
    kept = follow_edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & cap_filter(max_id, strict))
    kept = kept.select("line_id", "src", "dst", *extra)
    if by is not None:
        kept = kept.repartition(int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions")), by)
    return kept.distinct()


def weighted_pairs(edges: DataFrame) -> DataFrame:
    """Collapse an edge bag to distinct pairs with their multiplicity ``w`` (line count)."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def distinct_pairs(follow_edges: DataFrame, drop_self: bool = False) -> DataFrame:
    """D: distinct ``(src, dst)`` pairs with both endpoints present."""
    cond = F.col("src").isNotNull() & F.col("dst").isNotNull()
    if drop_self:
        cond = cond & (F.col("src") != F.col("dst"))
    return follow_edges.where(cond).select("src", "dst").distinct()


def unique_rank_state(rank_state: DataFrame) -> DataFrame:
    """S: rank-state rows whose id occurs exactly once (repeated ids are quarantined)."""
    counted = rank_state.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("neighbor").alias("neighbor"),
        F.first("rank").alias("rank"),
    )
    return counted.where(F.col("_rows") == 1).select("id", "neighbor", "rank")


def repeated_rank_ids(rank_state: DataFrame) -> DataFrame:
    """Rank-state rows whose id occurs more than once: the quarantine of the lagged rank job."""
    ids = rank_state.groupBy("id").count().where(F.col("count") > 1).select("id")
    return rank_state.join(ids, "id", "left_semi")

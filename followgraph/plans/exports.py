"""Jobs that write the follower counts and walk endpoints as text and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators.degrees import follower_counts
from followgraph.operators.paths import two_hop_walks
from followgraph.sources import text_io

COUNTS_SCHEMA = "user_id bigint, followers bigint"


def follower_count_job(spark: SparkSession, edges: DataFrame, out_path: str) -> DataFrame:
    """Count followers, write ``user_id,followers`` lines to ``out_path`` and return the
    counts as read back from the written files (typed)."""
    text_io.write_csv(follower_counts(edges), "user_id", "followers", out_path)
    return spark.read.schema(COUNTS_SCHEMA).csv(out_path, mode="FAILFAST")


def export_counts(spark: SparkSession, edges: DataFrame, out_path: str, style: str) -> DataFrame:
    """Write follower counts as ``csv``, ``tsv`` or ``tuples`` lines; return the lines read back."""
    writer = {"csv": text_io.write_csv, "tsv": text_io.write_tsv, "tuples": text_io.write_tuples}[style]
    writer(follower_counts(edges), "user_id", "followers", out_path)
    return text_io.read_text_lines(spark, out_path)


def export_counts_key_sorted(spark: SparkSession, edges: DataFrame, out_path: str, files: int = 4) -> DataFrame:
    """Write counts into ``files`` text-ordered files; return ``(file, pos, user_id, followers)``."""
    text_io.write_key_sorted(follower_counts(edges), "user_id", "followers", out_path, files)
    lines = text_io.read_numbered_lines(spark, out_path)
    fields = F.split(F.col("line"), "\t", -1)
    return lines.select(
        "file", "pos", F.get(fields, 0).cast("bigint").alias("user_id"), F.get(fields, 1).cast("bigint").alias("followers")
    )


def stage_walk_endpoints(spark: SparkSession, edges: DataFrame, staging_path: str) -> DataFrame:
    """Write ``start,end`` of every two-step walk as CSV to ``staging_path`` and scan it back."""
    walks = two_hop_walks(edges)
    walks.select("src", "dst").write.mode("error").csv(staging_path)
    return spark.read.schema("src bigint, dst bigint").csv(staging_path, mode="FAILFAST")

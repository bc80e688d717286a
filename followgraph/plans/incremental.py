"""Merging newly received edge files into a follower-count table, exactly once per line.

The table's folder has a numbered part for every merge: ``counts/version=v`` holds what the
merge added per followee, ``keys/version=v`` the ``(file_name, line_no)`` keys of its lines.
A version counts only once both writes have committed. Every ``SUM_EVERY``-th version holds
the sums of all so far instead, so reading adds up a bounded number of parts and a merge
writes little more than its own users.

A merge drops lines whose key any committed version holds (keys lie in folders by their
file's name, and only those of the received files are read) and writes the next version.
Re-running a merge that failed half-way rewrites the same uncommitted version; merging a
file twice adds nothing; the counts do not depend on how the files are grouped into merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.plans import hdfs
from followgraph.sources.edge_text import classify_edge_lines, first_delivery, malformed_lines
from followgraph.session import materialize

SUM_EVERY = 16
COUNTS_SCHEMA = "user_id bigint, followers bigint, version int"
KEYS_SCHEMA = "file_name string, line_no bigint, version int, folder int"
KEY_FOLDERS = 64
FOLDER = f"CAST(pmod(xxhash64(file_name), {KEY_FOLDERS}) AS INT) AS folder"


def _part(table: str, kind: str, version: int) -> str:
    return f"{table.rstrip('/')}/{kind}/version={version}"


def latest_version(spark: SparkSession, table: str) -> int:
    """The number of the last merge of which both parts are complete."""
    names = hdfs.list_children(spark, f"{table.rstrip('/')}/keys")
    versions = sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)
    return next(v for v in versions if all(hdfs.committed(spark, _part(table, kind, v)) for kind in ("counts", "keys")))


def create_count_table(spark: SparkSession, table: str, base_counts: DataFrame) -> None:
    """Write version 0 from base counts ``(user_id, followers)``."""
    _write_version(table, 0, base_counts, spark.createDataFrame([], "file_name string, line_no long"))


def _write_version(table: str, version: int, counts: DataFrame, lines: DataFrame) -> None:
    counts.select("user_id", "followers").write.mode("overwrite").parquet(_part(table, "counts", version))
    keys = lines.selectExpr("file_name", "line_no", FOLDER).hint("rebalance", "folder")
    keys.write.mode("overwrite").partitionBy("folder").parquet(_part(table, "keys", version))


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts as of the latest complete merge."""
    return _counts_at(spark, table, latest_version(spark, table))


def _counts_at(spark: SparkSession, table: str, version: int) -> DataFrame:
    parts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{table.rstrip('/')}/counts")
    since_sums = parts.where(F.col("version").between(version - version % SUM_EVERY, version))
    return since_sums.groupBy("user_id").agg(F.sum("followers").alias("followers"))


def merge_received_lines(spark: SparkSession, table: str, received: DataFrame, quarantine: str) -> int:
    """Merge received lines into the count table; returns the new version number."""
    latest = latest_version(spark, table)
    folders = [row.folder for row in received.selectExpr(FOLDER).distinct().collect()]
    keys = spark.read.schema(KEYS_SCHEMA).parquet(f"{table.rstrip('/')}/keys")
    merged_keys = keys.where(F.col("folder").isin(folders) & (F.col("version") <= latest)).select("file_name", "line_no")
    classified = classify_edge_lines(first_delivery(received))
    new_lines = materialize(classified.join(merged_keys, ["file_name", "line_no"], "left_anti"))
    malformed_lines(new_lines).write.mode("overwrite").parquet(f"{quarantine}/version={latest + 1}")
    fresh = new_lines.where(F.col("src").isNotNull())
    counts = fresh.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    if (latest + 1) % SUM_EVERY == 0:
        counts = counts.union(_counts_at(spark, table, latest)).groupBy("user_id").agg(F.sum("followers").alias("followers"))
    _write_version(table, latest + 1, counts, new_lines)
    return latest + 1

"""The triangle jobs end to end: count, then write the text report or staged outputs.

``triangles_broadcast_job`` replicates the capped pair table to every task in blocks of
bounded size, so no broadcast grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import cycles, paths
from followgraph.operators.paths import two_hop_walks
from followgraph.sources import text_io
from followgraph.session import materialize

# Pairs that are replicated to every task at a time (about 24 bytes each).
BLOCK_PAIRS = 2_000_000


def _with_div3(matches: DataFrame, name: str) -> DataFrame:
    return matches.select(
        F.col("matches").cast("bigint").alias("matches"), F.expr("matches div 3").cast("bigint").alias(name)
    )


def _report(spark: SparkSession, result: DataFrame, label: str, column: str, out_path: str | None) -> DataFrame:
    result = materialize(result)
    if out_path is not None:
        text_io.write_report(spark, label, F.col(column), out_path, source=result)
    return result


def triangles_shuffle_job(spark: SparkSession, capped: DataFrame, out_path: str | None = None) -> DataFrame:
    """Bag directed 3-cycle figures ``(matches, triangles)``; writes the report if asked."""
    result = _with_div3(cycles.bag_cycle_matches(capped), "triangles")
    return _report(spark, result, "Number of triangles:", "triangles", out_path)


def triangles_broadcast_job(
    spark: SparkSession, capped: DataFrame, out_path: str | None = None, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """Same figures with the capped pairs replicated instead of shuffled."""
    result = _with_div3(cycles.replicated_matches(capped, block_pairs), "triangles")
    return _report(spark, result, "Number of triangles:", "triangles", out_path)


def triangles_adjacency_job(spark: SparkSession, capped: DataFrame) -> DataFrame:
    """Edge rows probed against distinct follower sets: ``(matches, triangles)``."""
    return _with_div3(cycles.adjacency_matches(capped), "triangles")


def closing_edge_job(
    spark: SparkSession,
    all_edges: DataFrame,
    capped: DataFrame,
    walks_path: str | None = None,
    totals_path: str | None = None,
) -> DataFrame:
    """Closing edge rows ``(matches, closing)``; optionally writes every walk's
    ``start,end`` to ``walks_path`` and the running totals to ``totals_path``."""
    if walks_path is not None:
        capped = materialize(capped)
        two_hop_walks(capped).select("src", "dst").write.mode("error").csv(walks_path)
    weighted = cycles.weighted_edge_pairs(capped)
    support = materialize(cycles.support_of_pairs(weighted))
    if totals_path is not None:
        totals = cycles.running_total_of_pairs(all_edges, weighted, support)
        text_io.write_tsv(totals, "id", "running_total", totals_path)
    return _with_div3(cycles.closing_rows_of_pairs(weighted, support), "closing")


def shortcut_job(spark: SparkSession, capped: DataFrame, max_id: int | None, out_path: str | None = None) -> DataFrame:
    """Distinct feed-forward pairs over last follows ``(matches, shortcuts)``; writes the report."""
    result = _with_div3(paths.shortcut_matches(capped, max_id), "shortcuts")
    return _report(spark, result, "Number of shortcut pairs:", "shortcuts", out_path)


def triangle_report_roundtrip(spark: SparkSession, capped: DataFrame, out_path: str) -> DataFrame:
    """Write the bag triangle report and read it back as ``(label, triangles)``."""
    triangles_shuffle_job(spark, capped, out_path)
    back = text_io.read_report(spark, out_path)
    return back.select("label", F.col("value").cast("bigint").alias("triangles"))

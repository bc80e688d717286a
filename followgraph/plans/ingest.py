"""Ingestion of received edge-file lines into the typed edge table, with a quarantine.

One pass classifies every line (well-formed edge, malformed with a reason, or empty); the
classified lines are persisted so that the quarantine write and the edge append read the
input once, and the line counts are observed during the first write rather than by an
extra scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from followgraph.sources.edge_text import classify_edge_lines, malformed_lines, typed_edges


@dataclass
class IngestReport:
    read: int
    written: int
    quarantined: int
    skipped: int


def ingest_edge_lines(
    spark: SparkSession, received: DataFrame, edge_table: str, quarantine_table: str
) -> IngestReport:
    """Append well-formed lines to ``edge_table`` and malformed ones to ``quarantine_table``
    (both parquet); empty lines are skipped. Returns the line counts."""
    classified = classify_edge_lines(received).persist(StorageLevel.MEMORY_AND_DISK)
    seen = Observation("ingest")
    observed = classified.observe(
        seen,
        F.count(F.lit(1)).alias("read"),
        F.count(F.col("src")).alias("written"),
        F.count(F.col("reason")).alias("quarantined"),
        F.count(F.when(F.col("line") == "", 1)).alias("skipped"),
    )
    try:
        malformed_lines(observed).write.mode("append").parquet(quarantine_table)
        typed_edges(classified).write.mode("append").parquet(edge_table)
        stats = seen.get
    finally:
        classified.unpersist()
    return IngestReport(int(stats["read"]), int(stats["written"]), int(stats["quarantined"]), int(stats["skipped"]))

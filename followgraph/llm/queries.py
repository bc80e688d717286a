"""The corpus jobs as ``(spark, tables_dir) -> DataFrame``, each over its whole table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm import decontaminate, minhash_groups, mixing, personal_data, quality_rules, repeated_text, simhash_groups, source_divergence, warc


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: s.checked & (s.kind == kind)

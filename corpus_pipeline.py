"""From raw documents to a training mix, one stage after another.

Every stage reads what the one before it kept, written as Parquet, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm import decontaminate, mixing, personal_data, quality_rules, simhash_groups
from followgraph.session import materialize, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the rules learned from ``labels``."""
    return quality_rules.keep_good_documents(docs, _table(spark, tables_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group whose SimHash fingerprints are up to 3 bits apart."""
    return simhash_groups.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item: four fifths of its five-word shingles or more."""
    searched = decontaminate.with_contained_items(docs, _table(spark, tables_dir, "benchmark"), "benchmark_items")
    return searched.filter(F.size("benchmark_items") == 0).drop("benchmark_items")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources meet the target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = _table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs

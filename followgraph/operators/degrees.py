"""Degree figures of the edge bag.

Every count here is a keyed aggregation, so Spark computes partial counts per task before
the shuffle and a celebrity key costs one partial row per task, not one row per follower.
Distinct-neighbour counts first collapse the bag to weighted pairs, so they need no
``count(DISTINCT)`` expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followgraph.sources.tables import weighted_pairs


def follower_counts(edges: DataFrame) -> DataFrame:
    """Rows of the edge bag per followed user: ``(user_id, followers)``."""
    return edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).cast("bigint").alias("followers"))


def degree_table(edges: DataFrame) -> DataFrame:
    """Per user: in/out degree by rows and followers/followees by distinct neighbour."""
    pairs = weighted_pairs(edges)
    ins = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("w").alias("in_degree"), F.count(F.lit(1)).alias("followers")
    )
    outs = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("w").alias("out_degree"), F.count(F.lit(1)).alias("followees")
    )
    zero = F.lit(0).cast("bigint")
    return ins.join(outs, "id", "full").select(
        "id",
        F.coalesce(F.col("in_degree").cast("bigint"), zero).alias("in_degree"),
        F.coalesce(F.col("out_degree").cast("bigint"), zero).alias("out_degree"),
        F.coalesce(F.col("followers").cast("bigint"), zero).alias("followers"),
        F.coalesce(F.col("followees").cast("bigint"), zero).alias("followees"),
    )


def in_degrees_with_zero(edges: DataFrame) -> DataFrame:
    """In-degree (rows) of every user of the bag, 0 for users who only follow: ``(id, in_degree)``."""
    ins = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    srcs = edges.select(F.col("src").alias("id")).distinct()
    return ins.join(srcs, "id", "full").select(
        "id", F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree")
    )


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """Number of users per in-degree value, zero included: ``(in_degree, users)``."""
    return in_degrees_with_zero(edges).groupBy("in_degree").agg(F.count(F.lit(1)).cast("bigint").alias("users"))


def top_followed(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most followed users, ties by smaller id: ``(position, user_id, followers)``.

    ``orderBy + limit`` plans as a per-task top-k merged once, so only ``k`` rows per task
    move; the position is numbered over those ``k`` rows only.
    """
    top = follower_counts(edges).orderBy(F.col("followers").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("followers").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "user_id", "followers")


def dangling_users(edges: DataFrame) -> DataFrame:
    """Followed users who follow nobody, with their follower rows: ``(id, followers)``."""
    counts = follower_counts(edges).withColumnRenamed("user_id", "id")
    sources = edges.select(F.col("src").alias("id")).distinct()
    return counts.join(sources, "id", "left_anti")


def edge_quality_profile(follow_edges: DataFrame) -> DataFrame:
    """One-row profile of the raw edge table (see the query catalogue for the columns)."""
    raw = follow_edges.agg(F.count(F.lit(1)).alias("rows"))
    lines = follow_edges.select("line_id", "src", "dst", "followed_at").distinct()
    per_line = lines.agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("src").isNull() | F.col("dst").isNull(), 1)).alias("null_endpoint_lines"),
        F.count(F.when(F.col("followed_at").isNull(), 1)).alias("null_followed_at"),
        F.count(F.when(F.col("src").isNotNull() & F.col("dst").isNotNull(), 1)).alias("edges"),
        F.count(F.when(F.col("src").isNotNull() & (F.col("src") == F.col("dst")), 1)).alias("self_follows"),
    )
    bag = lines.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("line_id", "src", "dst")
    pairs = weighted_pairs(bag)
    pair_stats = pairs.agg(F.count(F.lit(1)).alias("distinct_pairs"))
    indeg = pairs.groupBy("dst").agg(F.sum("w").alias("indeg")).agg(F.max("indeg").alias("max_in_degree"))
    users = pairs.select(F.col("src").alias("id"), F.lit(1).alias("is_src")).unionAll(
        pairs.select(F.col("dst").alias("id"), F.lit(0).alias("is_src"))
    )
    user_stats = users.groupBy("id").agg(F.max("is_src").alias("is_src")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("is_src") == 0, 1)).alias("dangling_users"),
    )
    one = (
        raw.crossJoin(per_line)
        .crossJoin(pair_stats)
        .crossJoin(user_stats)
        .crossJoin(indeg)
    )
    zero = F.lit(0).cast("bigint")
    return one.select(
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_lines")).cast("bigint").alias("resent_rows"),
        F.col("null_endpoint_lines").cast("bigint").alias("null_endpoint_lines"),
        F.col("edges").cast("bigint").alias("edges"),
        F.col("distinct_pairs").cast("bigint").alias("distinct_pairs"),
        F.col("self_follows").cast("bigint").alias("self_follows"),
        F.col("users").cast("bigint").alias("users"),
        F.col("dangling_users").cast("bigint").alias("dangling_users"),
        F.coalesce(F.col("max_in_degree").cast("bigint"), zero).alias("max_in_degree"),
        F.col("null_followed_at").cast("bigint").alias("null_followed_at"),
    )

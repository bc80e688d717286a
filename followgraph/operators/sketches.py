"""One-pass, bounded-memory estimates over the edge bag.

* distinct followers per user: HyperLogLog sketches;
* heavy hitters: a frequent-items sketch, with an error bounded by its size;
* follower-count quantiles: Greenwald-Khanna (``percentile_approx``).

Triangle estimates use the exact oriented cycle count of
:mod:`followgraph.operators.cycles`, which already avoids listing all two-step walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.operators.cycles import bag_cycle_matches
from followgraph.operators.degrees import in_degrees_with_zero

DEFAULT_COUNTERS = 100_000


def distinct_followers_approx(follow_edges: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct followers per followed user: ``(user_id, followers_est)``.

    A HyperLogLog sketch of ``2 ** lg_k`` registers per user, merged before and after the
    shuffle; the relative error is about ``1 / sqrt(2 ** lg_k)``.
    """
    rows = follow_edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    sketch = F.hll_sketch_agg("src", lg_k)
    return rows.groupBy(F.col("dst").alias("user_id")).agg(F.hll_sketch_estimate(sketch).alias("followers_est"))


def top_followed_approx(edges: DataFrame, phi: float = 0.001, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Users whose follower rows may exceed ``phi * |E|``, with estimated row counts.

    One frequent-items sketch of ``counters`` users over all rows. Its error is at most
    ``3.5 / counters`` of the rows, so every user above ``phi * |E|`` is reported and none
    at or below ``phi * |E| / 2``, provided ``counters > 14 / phi``.
    """
    if counters <= 14 / phi:
        raise ValueError("counters must exceed 14 / phi")
    found = edges.agg(F.expr(f"approx_top_k(dst, {int(2 / phi)}, {counters})").alias("top"), F.count(F.lit(1)).alias("total"))
    users = found.select("total", F.inline("top"))
    return users.where(F.col("count") > F.lit(phi * 0.75) * F.col("total")).select(
        F.col("item").alias("user_id"), F.col("count").cast("bigint").alias("followers_est")
    )


def triangle_count_approx(edges: DataFrame) -> DataFrame:
    """Bag triangle figures of the whole graph without listing two-step walks."""
    return bag_cycle_matches(edges).select(
        F.col("matches").alias("matches_est"), F.expr("matches div 3").alias("triangles_est")
    )


def in_degree_quantiles_approx(
    edges: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999, 1.0), accuracy: int = 100000
) -> DataFrame:
    """Approximate in-degree quantiles over all users (0 for users who only follow)."""
    degrees = in_degrees_with_zero(edges)
    qs = [float(q) for q in quantiles]
    est = degrees.agg(
        F.percentile_approx("in_degree", qs, accuracy).alias("est"), F.max("in_degree").alias("top")
    )
    spark = edges.sparkSession
    wanted = spark.createDataFrame([(i, q) for i, q in enumerate(qs)], "i int, q double")
    return wanted.crossJoin(est).select(
        "q",
        F.when(F.col("q") >= 1.0, F.col("top")).otherwise(F.get(F.col("est"), F.col("i"))).cast("bigint").alias(
            "in_degree_est"
        ),
    )

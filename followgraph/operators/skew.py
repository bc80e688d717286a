"""Skew-aware equi-join on one key: hot keys are split across tasks by salting.

A join on a vertex id sends every row of that id to one task. When one key holds a large
share of a side (a celebrity's followers), that task does most of the work, and for
many-to-many joins it also emits most of the output. A key is hot if it holds more than
``1 / max_hot`` of all rows, the *fair share*; there are fewer than ``max_hot`` such keys, so
the table naming them is broadcast with a proven size. The rows of a hot key form a grid:
each side is cut into as many parts as bring it down to the fair share, and every part of
one side meets every part of the other. All other keys join as usual, as a grid of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 1 << 14
# A key with fewer rows than this is never worth splitting.
MIN_SHARE_ROWS = 1000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_row_id: str,
    right_row_id: str,
    max_hot: int = DEFAULT_MAX_HOT,
    min_share: int = MIN_SHARE_ROWS,
) -> DataFrame:
    """Inner join ``left.left_key == right.right_key`` with hot keys salted.

    Column names of the two sides must be disjoint. ``*_row_id`` names a column that
    spreads a side's rows of one key (e.g. a line id); the salting columns are dropped.
    """
    lp, rp = salted_sides(left, right, left_key, right_key, left_row_id, right_row_id, max_hot, min_share)
    joined = lp.join(rp, (lp[left_key] == rp[right_key]) & (lp["_salt_L"] == rp["_salt_R"]))
    return joined.drop("_salt_L", "_salt_R")


def salted_sides(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_row_id: str,
    right_row_id: str,
    max_hot: int,
    min_share: int,
) -> tuple[DataFrame, DataFrame]:
    """Both sides with the cell of the grid that each row belongs to, ``_salt_L`` and ``_salt_R``."""
    # One keyed count over both sides; the fair share comes from that small result.
    ends = left.select(F.col(left_key).alias("k"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionAll(
        right.select(F.col(right_key).alias("k"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    counts = ends.groupBy("k").agg(F.sum("l").alias("nl"), F.sum("r").alias("nr"))
    share = counts.agg(F.greatest(F.sum(F.col("nl") + F.col("nr")) / max_hot, F.lit(min_share)).alias("share"))
    hot = F.broadcast(
        counts.crossJoin(F.broadcast(share))
        .where(F.greatest("nl", "nr") > F.col("share"))
        .select("k", *[F.greatest(F.ceil(F.col(n) / F.col("share")), F.lit(1)).alias(parts) for n, parts in (("nl", "_pl"), ("nr", "_pr"))])
    )
    parts_l, parts_r = F.coalesce("_pl", F.lit(1)), F.coalesce("_pr", F.lit(1))

    def part(row_id: str, parts):
        return F.pmod(F.xxhash64(row_id), parts)

    row, column = part(left_row_id, parts_l), part(right_row_id, parts_r)
    cells_l = F.sequence(row * parts_r, row * parts_r + parts_r - 1)
    cells_r = F.sequence(column, (parts_l - 1) * parts_r + column, parts_r)
    lp = left.join(hot.withColumnRenamed("k", left_key), left_key, "left").withColumn("_salt_L", F.explode(cells_l))
    rp = right.join(hot.withColumnRenamed("k", right_key), right_key, "left").withColumn("_salt_R", F.explode(cells_r))
    return lp.drop("_pl", "_pr"), rp.drop("_pl", "_pr")

"""A follow graph derived from the shared order tables, for running the graph jobs on them.

Each line item becomes an edge customer -> part in one id space; ``+ 1`` keeps id 0 free
for the dangling sink, and ``ord`` gives the line items an input order. The order table's
key is unique, so the join is many-to-one; adaptive execution broadcasts the order side
when it is small and otherwise joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follows_view_from_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """``(src, dst, ord)``: customer + 1 follows part + 1, one row per matched line item."""
    items = lineitem.select("l_orderkey", "l_partkey", "l_linenumber")
    heads = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    joined = items.join(heads, "l_orderkey")
    return joined.select(
        (F.col("o_custkey").cast("bigint") + 1).alias("src"),
        (F.col("l_partkey").cast("bigint") + 1).alias("dst"),
        (
            (F.col("l_orderkey").cast("bigint") * 8 + F.col("l_linenumber").cast("bigint")) * 1000000
            + F.col("l_partkey").cast("bigint")
        ).alias("ord"),
    )

"""Connected components of a link table by alternating star contractions.

Every round rewrites each link so that it points at the smallest node either end has
seen, first from the larger ends and then from the smaller ones. The number of rounds
grows with the logarithm of the longest chain. A round is two keyed minima, each combined
before the shuffle, and two joins that bring them back to the links. The minima of the few
nodes with very many links are broadcast for that, so no task holds the links of such a
hub. Each round's result is written under the shared checkpoint folder: a lost executor
costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.session import materialize_observed

MOST_HUBS = 1000
LEAST_HUB_ROWS = 1000


def with_least(rows: DataFrame, key: str, value: str, n_rows: int, of_at_least: int = 1) -> DataFrame:
    """``rows`` with ``least``, the smallest ``value`` among all rows of the same ``key``.

    Keys with fewer than ``of_at_least`` rows are left out.
    ``n_rows`` is the number of rows; a key with more than a thousandth of them is a hub.
    There are fewer than ``MOST_HUBS`` of these, so their minima are broadcast.
    """
    minima = rows.groupBy(key).agg(F.min(value).alias("least"), F.count(F.lit(1)).alias("of_key"))
    minima = minima.filter(F.col("of_key") >= of_at_least)
    if n_rows <= LEAST_HUB_ROWS:
        return rows.join(minima.drop("of_key"), key)
    is_hub = F.col("of_key") > max(n_rows // MOST_HUBS, LEAST_HUB_ROWS)
    hubs = minima.filter(is_hub).select(key, F.col("least").alias("of_hub"))
    # A hub's rows have their minimum already; a second join column deals them over all tasks.
    dealt = rows.join(F.broadcast(hubs), key, "left").withColumn("part", F.when(F.col("of_hub").isNotNull(), F.xxhash64(value)).otherwise(0))
    joined = dealt.join(minima.filter(~is_hub).select(key, "least", F.lit(0).cast("long").alias("part")), [key, "part"], "left")
    return joined.withColumn("least", F.coalesce("of_hub", "least")).filter("least is not null").drop("of_hub", "part")


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    both = links.union(links.select("b", "a"))
    found = with_least(both, "a", "b", 2 * n_links).filter("b > a")
    return found.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    found = with_least(links, "a", "b", n_links)
    moved = found.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(found.filter("b = least").select("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the component's smallest node.

    Both columns are of one ordered type and never null. Repeated links and links of a
    node to itself change nothing. No links give an empty table.
    """
    counts = {"n": F.count(F.lit(1)), "x": F.bit_xor(F.xxhash64("a", "b"))}
    ordered = links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = materialize_observed(ordered.distinct(), **counts)
    seen = None
    while state != seen and state["n"]:
        seen = state
        links, state = materialize_observed(_small_star(_large_star(links, state["n"]), state["n"]), **counts)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)

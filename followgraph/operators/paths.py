"""Two-step walks and last-follow walks.

Listing every walk ``x -> y -> z`` is an in-degree x out-degree join per middle vertex, so
it goes through :func:`followgraph.operators.skew.salted_join`: a celebrity middle vertex is
split across tasks instead of landing in one. Figures that only need the number of walks
(``two_hop_counts_by_middle``) never list them.

The last-follow lookup ``L`` has one row per source. Under an id cap it has at most
``max_id + 1`` rows, a proven bound, so it is broadcast; without a cap it is joined by
shuffle and adaptive execution may still broadcast it when it turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.operators.skew import salted_join

# Lookups under an id cap up to this many ids are broadcast (16 bytes per id).
BROADCAST_LOOKUP_MAX_IDS = 4_000_000


def two_hop_walks(edges: DataFrame) -> DataFrame:
    """Every walk of two edge rows ``a, b`` with ``a.dst = b.src``: ``(src, mid, dst)``."""
    first = edges.select(F.col("line_id").alias("a_line"), F.col("src").alias("x"), F.col("dst").alias("y"))
    second = edges.select(F.col("line_id").alias("b_line"), F.col("src").alias("y2"), F.col("dst").alias("z"))
    joined = salted_join(first, second, "y", "y2", "a_line", "b_line")
    return joined.select(F.col("x").alias("src"), F.col("y").alias("mid"), F.col("z").alias("dst"))


def walks_by_middle(edges: DataFrame) -> DataFrame:
    """Number of two-step walks through each vertex: in-degree x out-degree (rows)."""
    ins = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("i"))
    outs = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("o"))
    return ins.join(outs, "id").select("id", (F.col("i") * F.col("o")).cast("bigint").alias("paths"))


def last_neighbor(edges: DataFrame) -> DataFrame:
    """Each source's last follow in input order (greatest ``line_id``): ``(src, dst, line_id)``."""
    last = edges.groupBy("src").agg(F.max(F.struct("line_id", "dst")).alias("m"))
    return last.select("src", F.col("m.dst").alias("dst"), F.col("m.line_id").alias("line_id"))


def _lookup(edges: DataFrame, max_id: int | None) -> DataFrame:
    lookup = last_neighbor(edges).select(F.col("src").alias("v"), F.col("dst").alias("lv"))
    if max_id is not None and max_id + 1 <= BROADCAST_LOOKUP_MAX_IDS:
        return F.broadcast(lookup)
    return lookup


def last_neighbor_paths(edges: DataFrame, max_id: int | None = None) -> DataFrame:
    """Each edge row ``x -> y`` extended by ``L(y)``: ``(line_id, src = x, dst = L(y))``."""
    lookup = _lookup(edges, max_id)
    return edges.join(lookup, edges["dst"] == lookup["v"]).select(
        "line_id", "src", F.col("lv").alias("dst")
    )


def shortcut_paths(edges: DataFrame, max_id: int | None = None) -> DataFrame:
    """Extended walks ``x -> L(y)`` whose start's own last follow ``L(x)`` is the same vertex."""
    extended = last_neighbor_paths(edges, max_id)
    lookup = _lookup(edges, max_id)
    return extended.join(
        lookup, (extended["src"] == lookup["v"]) & (extended["dst"] == lookup["lv"]), "left_semi"
    )


def shortcut_matches(edges: DataFrame, max_id: int | None = None) -> DataFrame:
    """Distinct ``(x, z)`` pairs of :func:`shortcut_paths` (one row, column ``matches``)."""
    pairs = shortcut_paths(edges, max_id).select("src", "dst").distinct()
    return pairs.agg(F.count(F.lit(1)).cast("bigint").alias("matches"))

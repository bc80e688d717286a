"""Per-edge and per-user reshaping of the edge bag: reversal, incidence, neighbour
collections, repeated lines and mutual pairs.

Neighbour collections (``follower_sets``, ``neighbor_lists``) return one row per user with
the whole list, so a celebrity's row is as large as its follower set; the rows are first
reduced by a shuffle on the pair (distinct) or spread across tasks, and only the final
collection runs per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of every row: follows become followed-by."""
    return edges.select("line_id", F.col("dst").alias("src"), F.col("src").alias("dst"))


def edge_incidence(edges: DataFrame) -> DataFrame:
    """Each row under both endpoints: ``(line_id, direction, id, neighbor)``; 'out' under the
    follower, 'in' under the followee."""
    both = F.array(
        F.struct(F.lit("out").alias("direction"), F.col("src").alias("id"), F.col("dst").alias("neighbor")),
        F.struct(F.lit("in").alias("direction"), F.col("dst").alias("id"), F.col("src").alias("neighbor")),
    )
    return edges.select("line_id", F.inline(both))


def follower_sets(edges: DataFrame) -> DataFrame:
    """Distinct followers of each followed user, ascending: ``(id, followers)``."""
    pairs = edges.select("src", "dst").distinct()
    return pairs.groupBy(F.col("dst").alias("id")).agg(F.sort_array(F.collect_list("src")).alias("followers"))


def neighbor_lists(edges: DataFrame) -> DataFrame:
    """For every user, in- and out-neighbours with one entry per row, ascending."""
    incidence = edge_incidence(edges)
    empty = F.array().cast("array<bigint>")
    grouped = incidence.groupBy("id").agg(
        F.sort_array(F.collect_list(F.when(F.col("direction") == "in", F.col("neighbor")))).alias("ins"),
        F.sort_array(F.collect_list(F.when(F.col("direction") == "out", F.col("neighbor")))).alias("outs"),
    )
    return grouped.select("id", F.coalesce("ins", empty).alias("ins"), F.coalesce("outs", empty).alias("outs"))


def tagged_union(edges: DataFrame, walks: DataFrame) -> DataFrame:
    """Edges keyed by source and walk endpoints keyed by end, tagged by origin."""
    edge_rows = edges.select(F.col("src").alias("id"), F.lit("edge").alias("origin"), F.col("dst").alias("other"))
    walk_rows = walks.select(F.col("dst").alias("id"), F.lit("path").alias("origin"), F.col("src").alias("other"))
    return edge_rows.unionByName(walk_rows)


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """One row per distinct pair with its line count and first appearance.

    ``edges`` must carry ``followed_at``."""
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("line_id").alias("first_line_id"),
        F.min("followed_at").alias("first_followed_at"),
    )


def mutual_follows(pairs: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` of distinct users following each other, from distinct pairs."""
    forward = pairs.where(F.col("src") < F.col("dst")).select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))
    backward = pairs.where(F.col("dst") < F.col("src")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b")
    )
    return forward.join(backward, ["user_a", "user_b"], "left_semi")


def reciprocity_by_user(pairs: DataFrame) -> DataFrame:
    """Share of each user's followees that follow back, from distinct non-loop pairs."""
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    marked = pairs.join(back, ["src", "dst"], "left")
    return marked.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("followees"),
        F.count("back").cast("bigint").alias("mutual"),
    ).select("id", "followees", "mutual", (F.col("mutual") / F.col("followees")).cast("double").alias("ratio"))

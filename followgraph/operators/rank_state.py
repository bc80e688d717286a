"""The one-neighbour rank state ``(id, neighbor, rank)`` and its lagged iteration.

Every vertex passes its whole rank to its one neighbour; neighbour 0 is the dangling sink.
Mass that reaches the sink is measured with each message truncated to ``1 / scale`` and
returned to all vertices one iteration later. Repeated ids are quarantined by the exact
job (:func:`followgraph.sources.tables.unique_rank_state`); the raw variant runs the
iteration directly on repeated ids instead, keeping one row per id each pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.columns import truncated_sum_term

DEFAULT_SCALE = 10000


def rank_contributions(state: DataFrame) -> DataFrame:
    """Two messages per row: its rank to its neighbour and 0.0 to itself."""
    both = F.array(
        F.struct(F.col("neighbor").alias("id"), F.col("rank").alias("contribution")),
        F.struct(F.col("id").alias("id"), F.lit(0.0).alias("contribution")),
    )
    return state.select(F.inline(both))


def incoming_rank(state: DataFrame) -> DataFrame:
    """Rank arriving at each neighbour id, sink and unknown ids included: ``(id, incoming)``."""
    return state.groupBy(F.col("neighbor").alias("id")).agg(F.sum("rank").alias("incoming"))


def dangling_mass(state: DataFrame, sink_id: int = 0) -> DataFrame:
    """Total rank sent to the sink (one row, 0.0 when none)."""
    return state.where(F.col("neighbor") == sink_id).agg(
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling")
    )


def dangling_mass_fixed_point(state: DataFrame, scale: int = DEFAULT_SCALE, sink_id: int = 0) -> DataFrame:
    """Rank sent to the sink with each message truncated to ``1 / scale`` before summing."""
    units = F.coalesce(F.sum(truncated_sum_term(F.col("rank"), scale)), F.lit(0))
    return state.where(F.col("neighbor") == sink_id).agg((units / F.lit(float(scale))).alias("dangling"))


def node_count(rank_state: DataFrame) -> DataFrame:
    """Rows of the state and ids occurring exactly once (one row)."""
    per_id = rank_state.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("node_rows"),
        F.count(F.when(F.col("n") == 1, 1)).cast("bigint").alias("unique_ids"),
    )


def merge_rank_state(state: DataFrame, sink_id: int = 0) -> DataFrame:
    """Replace each rank by the rank arriving at it; no message gives 0.0, the sink row
    always 0.0, and messages to ids without a row vanish."""
    incoming = incoming_rank(state).where(F.col("id") != sink_id)
    return state.select("id", "neighbor").join(incoming, "id", "left").select(
        "id", "neighbor", F.coalesce(F.col("incoming"), F.lit(0.0)).alias("rank")
    )


def redistribute_mass(state: DataFrame, delta: float, sink_id: int = 0) -> DataFrame:
    """Add ``delta / N`` to every rank except the sink's; ``N`` counts all rows."""
    n = state.agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(float(delta)) / F.col("n")
    return state.crossJoin(F.broadcast(n)).select(
        "id", F.when(F.col("id") == sink_id, F.col("rank")).otherwise(F.col("rank") + share).alias("rank")
    )


def lookup_ranks(state: DataFrame, ids: list[int]) -> DataFrame:
    """Rows of the given ids (every row of a repeated id)."""
    return state.where(F.col("id").isin([int(i) for i in ids])).select("id", "rank")


def lagged_step(state: DataFrame, pending: float, n: int, sink_id: int = 0) -> DataFrame:
    """One lagged iteration: ``rank(v) = in(v) + pending / n``, the sink getting only
    ``pending / n``; messages to ids without a row are lost."""
    incoming = incoming_rank(state).where(F.col("id") != sink_id)
    spread = F.lit(pending / n if n else 0.0)
    return state.select("id", "neighbor").join(incoming, "id", "left").select(
        "id",
        "neighbor",
        F.when(F.col("id") == sink_id, spread).otherwise(F.coalesce(F.col("incoming"), F.lit(0.0)) + spread).alias(
            "rank"
        ),
    )


def survivor_per_id(rank_state: DataFrame) -> DataFrame:
    """One row per id for states with repeated ids: the row with the greatest
    ``(neighbor, rank)`` stands for the id (any fixed choice gives a valid state; this one
    is deterministic)."""
    best = rank_state.groupBy("id").agg(F.max(F.struct("neighbor", "rank")).alias("m"))
    return best.select("id", F.col("m.neighbor").alias("neighbor"), F.col("m.rank").alias("rank"))


def raw_lagged_step(state: DataFrame, pending: float, n: int, sink_id: int = 0) -> DataFrame:
    """The iteration on a state with repeated ids: every row sends its
    rank, one row survives per id, and ``n`` is the row count of the previous pass."""
    incoming = incoming_rank(state).where(F.col("id") != sink_id)
    spread = F.lit(pending / n if n else 0.0)
    survivors = survivor_per_id(state).select("id", "neighbor")
    return survivors.join(incoming, "id", "left").select(
        "id",
        "neighbor",
        F.when(F.col("id") == sink_id, spread).otherwise(F.coalesce(F.col("incoming"), F.lit(0.0)) + spread).alias(
            "rank"
        ),
    )

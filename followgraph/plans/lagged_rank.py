"""The lagged one-neighbour rank job: iterate, snapshot every iteration, resume.

Each iteration's state is written as ``id<TAB>neighbor<TAB>rank`` text to ``<out>i`` and
the next iteration reads that folder back: the snapshot is both the job's output and the
lineage cut, so a lost executor costs at most one iteration. The pending dangling mass
``q`` and the row count ``N`` are scalars kept on the driver and recorded after every
iteration to ``<out>_log`` (``iteration, q, n``) so that a stopped run can resume exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.columns import truncated_sum_term
from followgraph.operators.rank_state import DEFAULT_SCALE, lagged_step, raw_lagged_step
from followgraph.sources import text_io
from followgraph.sources.tables import repeated_rank_ids, unique_rank_state
from followgraph.session import materialize_observed


def _sink_units(scale: int, sink_id: int = 0):
    """Sum of ``trunc(rank * scale)`` over rows pointing at the sink, as a metric column."""
    term = F.when(F.col("neighbor") == sink_id, truncated_sum_term(F.col("rank"), scale)).otherwise(F.lit(0))
    return F.coalesce(F.sum(term), F.lit(0))


def _write_snapshot(state: DataFrame, path: str, scale: int) -> tuple[DataFrame, float, int]:
    """Write a state as text, observing its sink mass and row count in the same pass."""
    seen = Observation("snapshot")
    observed = state.observe(seen, _sink_units(scale).alias("units"), F.count(F.lit(1)).alias("rows"))
    text_io.write_rank_state(observed, path)
    metrics = seen.get
    return text_io.read_rank_state(state.sparkSession, path), metrics["units"] / scale, int(metrics["rows"])


def _log_iteration(spark: SparkSession, iteration: int, pending: float, n: int, out_prefix: str) -> None:
    """Record what the next iteration needs, once the snapshot of this one is complete."""
    log = spark.createDataFrame([(iteration, pending, n)], "iteration int, q double, n long")
    log.coalesce(1).write.mode("error").csv(f"{out_prefix}_log/iteration={iteration}", sep="\t")


def read_log(spark: SparkSession, out_prefix: str) -> DataFrame:
    """``(iteration, q, n)`` of every completed iteration; a stopped run resumes from the last."""
    return spark.read.csv(f"{out_prefix}_log/*", sep="\t", schema="iteration int, q double, n long")


def _start(state: DataFrame, scale: int) -> tuple[DataFrame, float, int]:
    """Materialise a starting state with its sink mass and row count."""
    start, seen = materialize_observed(state, units=_sink_units(scale), rows=F.count(F.lit(1)))
    return start, seen["units"] / scale, int(seen["rows"])


def run_lagged(
    spark: SparkSession,
    state: DataFrame,
    iterations: int,
    out_prefix: str,
    pending: float = 0.0,
    scale: int = DEFAULT_SCALE,
    first_index: int = 1,
) -> tuple[DataFrame, float]:
    """Iterate a state with unique ids; returns the final state and the pending mass.

    Iteration ``i`` reads state ``i - 1``, spreads the pending mass measured one iteration
    earlier, and writes state ``i``; the sink mass of each written state is observed during
    its write, so an iteration is one job.
    """
    current, q_current, n = _start(state, scale)
    for i in range(first_index, first_index + iterations):
        current, q_next, _ = _write_snapshot(lagged_step(current, pending, n), f"{out_prefix}{i}", scale)
        pending, q_current = q_current, q_next
        _log_iteration(spark, i, pending, n, out_prefix)
    return current, pending


def pagerank_lagged_job(
    spark: SparkSession, rank_state: DataFrame, out_prefix: str, iterations: int = 10, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Quarantine repeated ids to ``<out>_quarantine``, then run ``iterations`` lagged
    iterations from ``q = 0``; returns the final state."""
    repeated_rank_ids(rank_state).write.mode("error").parquet(f"{out_prefix}_quarantine")
    final, _ = run_lagged(spark, unique_rank_state(rank_state), iterations, out_prefix, 0.0, scale)
    return final


def pagerank_lagged_resume_job(
    spark: SparkSession,
    saved_state: DataFrame,
    pending: float,
    out_prefix: str,
    iterations: int = 5,
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """Resume from a saved state and its recorded pending mass ``q``."""
    repeated_rank_ids(saved_state).write.mode("error").parquet(f"{out_prefix}_quarantine")
    final, _ = run_lagged(spark, unique_rank_state(saved_state), iterations, out_prefix, pending, scale)
    return final


def pagerank_lagged_raw_job(
    spark: SparkSession, rank_state: DataFrame, out_prefix: str, iterations: int = 10, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """The iteration run directly on a state that may repeat ids: every row sends its rank, one
    row per id survives each pass, ``N`` is the previous pass's input row count, and the
    first pass spreads nothing."""
    current, q_current, n_rows = _start(rank_state, scale)
    pending, n_prev = 0.0, n_rows
    for i in range(1, iterations + 1):
        current, q_next, rows_next = _write_snapshot(
            raw_lagged_step(current, pending, n_prev), f"{out_prefix}{i}", scale
        )
        pending, q_current = q_current, q_next
        n_prev, n_rows = n_rows, rows_next
    return current

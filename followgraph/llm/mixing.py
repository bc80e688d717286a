"""Mix the sources of a corpus to target weights within a token budget.

Token shares are tempered: every source's share is raised to an exponent between 1 (as in
the corpus) and 0 (all sources alike), then normalised. The exponent is bisected until
the mix reaches a target entropy, and no further than a limit on repetition allows.

Each source is then taken as often as its weight asks for. Its documents stand in a
pseudo-random order; whole passes take all of them, the last pass stops where the budget
ends. That place is found through sums over ranges of the order, so no task ever sorts a
source. The copies are then dealt to blocks. Each source has an equal budget of tokens in
every block and fills one block after another in a second pseudo-random order, so a block
holds the mix in small to within one document of each source.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.session import materialize

_STEPS = 5  # bisection steps per job: one aggregation tries all exponents they could visit
_RANGES = (54, 44)  # shifts that cut the 64-bit order into 1,024 ranges, and each again
_DEALT = 50  # the same for dealing to blocks, where whole rows are sorted: 16,384 ranges


def _profile(shares: DataFrame, exponents: list[float], passes: float) -> dict[float, tuple[float, float]]:
    """Entropy and largest repetition of the mix for each exponent."""
    tried = shares.select("p", F.explode(F.array(*map(F.lit, exponents))).alias("a")).groupBy("a")
    sums = tried.agg(F.sum(F.pow("p", F.col("a"))).alias("z"), F.sum(F.pow("p", F.col("a")) * F.log("p")).alias("s"), F.min("p").alias("least"))
    return {r.a: (log(r.z) - r.a * r.s / r.z, passes * r.least ** (r.a - 1) / r.z) for r in sums.collect()}


def temper(shares: DataFrame, entropy_share: float, max_repeats: float, passes: float) -> float:
    """The exponent for ``shares(p)``: the largest that reaches ``entropy_share`` of the highest
    entropy, or the smallest within ``max_repeats`` if that is larger."""
    highest = log(max(shares.count(), 1))
    bounds = {"entropy": (0.0, 1.0), "repeats": (0.0, 1.0)}
    for _ in range(4):
        grids = {k: [low + (high - low) * i / 2**_STEPS for i in range(2**_STEPS + 1)] for k, (low, high) in bounds.items()}
        seen = _profile(shares, sorted({a for g in grids.values() for a in g}), passes)
        flat = [a for a in grids["entropy"] if seen[a][0] >= entropy_share * highest - 1e-9] or [0.0]
        many = [a for a in grids["repeats"] if seen[a][1] > max_repeats + 1e-9] or [0.0]
        above = {k: min([a for a in grids[k] if a > low] or [low]) for k, low in (("entropy", max(flat)), ("repeats", max(many)))}
        bounds = {"entropy": (max(flat), above["entropy"]), "repeats": (max(many), above["repeats"])}
        if many == [0.0] and seen[0.0][1] <= max_repeats:
            bounds["repeats"] = (0.0, 0.0)
    return max(bounds["entropy"][0], bounds["repeats"][1])


def _last_places(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Where the last, partial pass over each source ends: ``(source, range, last)``.

    Documents of earlier ranges are taken, and those of that range up to ``last``.
    """
    state = plan.select("source", "rest")
    rows = measured
    for shift in _RANGES:
        ranges = rows.select("source", "tokens", F.shiftright("place", shift).alias("range")).groupBy("source", "range").agg(F.sum("tokens").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("range")) - F.col("size")
        joined = ranges.withColumn("before", before).alias("r").join(state.select("source", "rest").alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        hit = joined.filter("before <= rest and rest < before + size")
        state = materialize(hit.select("r.source", "r.range", (F.col("rest") - F.col("before")).alias("rest")))
        within = (F.col("m.source").eqNullSafe(F.col("s.source"))) & (F.shiftright("m.place", shift) == F.col("s.range"))
        rows = measured.alias("m").join(state.alias("s"), within).select("m.*", "s.range", "s.rest")
    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    fits = rows.withColumn("upto", upto).groupBy("source", "range").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("last"))
    return fits


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    budget: int | None = None,
    entropy_share: float = 0.97,
    max_repeats: float = 4.0,
    block_tokens: int = 10_000_000,
    seed: int = 0,
) -> DataFrame:
    """``docs`` as a training mix: each row as often as its source's weight asks for.

    Three columns are added. ``mix_copy`` counts a document's copies from 1, ``mix_block``
    is the block a copy belongs to and ``mix_order`` its place there; reading blocks in
    turn gives the mix at every point. Tokens are words by white space. ``budget`` is the
    mix's size in tokens, by default that of ``docs``.

    Rows without a source form a source of their own, texts without words cost nothing
    and come with every pass (a source without any words is left out), and rows repeated exactly share one place in the order, so
    the last pass takes all of them or none, and copies of them with the same number share a
    block. An empty table gives an empty mix.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    source, text = (names[docs.columns.index(c)] for c in (source_col, text_col))
    placed = docs.toDF(*names).withColumn("place", F.xxhash64(F.lit(seed), *names))
    measured = materialize(placed.select(F.col(source).alias("source"), "place", _tokens(text).alias("tokens")))
    totals = materialize(measured.groupBy("source").agg(F.sum("tokens").alias("size")).filter("size > 0"))
    total = totals.agg(F.sum("size")).first()[0] or 0
    wanted = budget if budget is not None else total
    shares = totals.select("source", "size", (F.col("size") / F.lit(float(total or 1))).alias("p"))
    exponent = temper(shares, entropy_share, max_repeats, wanted / max(total, 1)) if total else 1.0
    weight = F.pow("p", F.lit(exponent))
    norm = shares.agg(F.sum(weight)).first()[0] or 1.0
    quota = F.floor(weight / norm * wanted)
    plan = materialize(shares.select("source", F.floor(quota / F.col("size")).alias("passes"), (quota % F.col("size")).cast("long").alias("rest")))
    ends = _last_places(measured, plan).alias("e")
    plan = materialize(plan.alias("p").join(ends, F.col("p.source").eqNullSafe(F.col("e.source")), "left").select("p.*", "e.range", "e.last"))
    blocks = max(1, -(-wanted // block_tokens))
    dealt = _dealt_to_blocks(_copies(placed, plan, source), _copies(measured, plan, "source"), source, blocks)
    return dealt.select(*names, "mix_copy", "mix_block", "mix_order").toDF(*docs.columns, "mix_copy", "mix_block", "mix_order")


def _tokens(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _copies(placed: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """Every row as often as the plan takes it, with ``mix_copy`` and ``mix_order``."""
    joined = placed.join(plan.withColumnRenamed("source", "of_source"), F.col(source).eqNullSafe(F.col("of_source")))
    own = F.shiftright("place", _RANGES[-1])
    in_last_pass: Column = F.coalesce((own < F.col("range")) | ((own == F.col("range")) & (F.col("place") <= F.col("last"))), F.lit(False))
    copies = F.col("passes") + in_last_pass.cast("long")
    each = joined.withColumn("n", copies).filter("n > 0").withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    return each.withColumn("mix_order", F.xxhash64("place", "mix_copy"))


def _dealt_to_blocks(copies: DataFrame, measured: DataFrame, source: str, blocks: int) -> DataFrame:
    """``copies`` with ``mix_block``: where a copy stands among the tokens of its source, in ``blocks`` equal parts.

    ``measured`` holds the same copies without their texts. Only these are sorted, range by
    range; what the texts meet is the first place of each block, in pieces of the order that
    hold a few blocks each. Spark broadcasts that table while it is small.
    """
    by_range = measured.withColumn("dealt", F.shiftright("mix_order", _DEALT))
    ranges = by_range.groupBy("source", "dealt").agg(F.sum("tokens").alias("size"))
    of_source = Window.partitionBy("source")
    starts = ranges.select(
        F.col("source").alias("dealt_source"),
        F.col("dealt").alias("dealt_range"),
        (F.sum("size").over(of_source.orderBy("dealt")) - F.col("size")).alias("before"),
        F.sum("size").over(of_source).alias("all"),
    )
    met = by_range.join(starts, F.col("source").eqNullSafe(F.col("dealt_source")) & (F.col("dealt") == F.col("dealt_range")))
    upto = F.sum("tokens").over(Window.partitionBy("dealt_source", "dealt_range").orderBy("mix_order").rowsBetween(Window.unboundedPreceding, 0))
    share = (F.col("before") + upto - F.col("tokens")) / F.greatest("all", F.lit(1))
    block = F.least(F.floor(share * blocks), F.lit(blocks - 1))
    piece = F.shiftright("mix_order", 64 - max(1, (blocks - 1).bit_length()))
    firsts = met.select("dealt_source", "mix_order", piece.alias("piece"), block.alias("block")).groupBy("dealt_source", "piece", "block").agg(F.min("mix_order").alias("first"))
    pieces = materialize(firsts.groupBy("dealt_source", "piece").agg(F.collect_list(F.struct("first", "block")).alias("firsts")))
    placed = copies.join(pieces, F.col(source).eqNullSafe(F.col("dealt_source")) & (piece == F.col("piece")))
    begun = F.filter("firsts", lambda f: f["first"] <= F.col("mix_order"))
    return placed.withColumn("mix_block", F.array_max(F.transform(begun, lambda f: f["block"])))

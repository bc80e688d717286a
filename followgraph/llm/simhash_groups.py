"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit shingle hash: 1 where over half of the
document's shingles have it. Documents whose fingerprints differ in at most ``max_bits``
bits are linked, and linked documents form a group.

Links are found by the generalised pigeonhole principle. The 64 bits are split into ``m``
groups with a threshold each; when the thresholds add up to ``max_bits - m + 1``, any two
fingerprints within ``max_bits`` stay within the threshold of at least one group. So it is
enough to look up every fingerprint's bits of a group, changed in up to the group's
threshold of places, and to verify what is found. Bits that correlate share a group, and
a dynamic program gives each group the threshold that keeps the expected number of
look-ups and candidates lowest. A threshold of -1 leaves a group out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from followgraph.llm.rowwise import with_text_result
from followgraph.operators.components import connected_components
from followgraph.session import materialize, materialize_observed

BITS = 64
_LANES = np.uint64(0x0101010101010101)
_HASHES_AT_ONCE = 1 << 16


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each bit; eight bits are summed at a time, in byte lanes."""
    counts = np.zeros(BITS, np.int64)
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned fingerprint of a text.

    Words are what ASCII white space separates, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        spans = zip(starts[at : at + _HASHES_AT_ONCE].tolist(), ends[at : at + _HASHES_AT_ONCE].tolist(), strict=True)
        counts += _bit_counts(np.array([digest(joined[a:z], seed) for a, z in spans], np.uint64))
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``(id, fp)`` for every row of ``docs``; ``fp`` holds the fingerprint's bits as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def bit_statistics(distinct: DataFrame) -> np.ndarray:
    """64 x 64 counts over all fingerprints: how many have bits i and j both set."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel())], ["cell", "n"])

    cells = distinct.select("fp").mapInArrow(per_task, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():
        both[row.cell] = row.n
    return both.reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Split the bits into ``groups`` of near-equal size, each grown from the bits that correlate most."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, out = list(range(BITS)), []
    for k in range(groups):
        size = len(left) // (groups - k)
        group = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def _within(chances: np.ndarray, most: int) -> list[float]:
    """The chance that at most 0, 1, ... ``most`` of independent events with these chances happen."""
    exact = np.zeros(most + 1)
    exact[0] = 1
    for p in chances:
        exact[1:] = exact[1:] * (1 - p) + exact[:-1] * p
        exact[0] *= 1 - p
    return np.cumsum(exact).tolist()


def allocate_thresholds(both: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, at the lowest expected number of look-ups and candidates."""
    n = max(n, 2)
    share = np.diag(both) / n
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for m in range(1, max_bits + 2):
        groups = correlated_groups(both, n, m)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of thresholds + 1
        for bits in groups:
            close = _within(differ[bits], max_bits)
            cost = [0.0]
            for t in range(max_bits + 1):
                lookups = sum(comb(len(bits), k) for k in range(t + 1))
                cost.append(n * (1.0 + lookups) + n * (n - 1) / 2 * close[t])
            grown: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, chosen) in plans.items():
                for t, c in enumerate(cost, start=-1):
                    if so_far + c < grown.get(spent + t + 1, (float("inf"),))[0]:
                        grown[spent + t + 1] = (so_far + c, [*chosen, t])
            plans = grown
        total, chosen = plans[max_bits + 1]
        if total < best[0]:
            best = (total, list(zip(groups, chosen, strict=True)))
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keys(distinct: DataFrame, plan: list[tuple[list[int], int]], changed: bool) -> DataFrame:
    """``(fp, part, key)``: each fingerprint's bits of every group in use, also in changed form if asked for."""

    def of_group(k: int, bits: list[int], threshold: int) -> Column:
        places = range(threshold + 1 if changed else 1)
        flips = F.array(*[F.lit(_signed(x)).cast("long") for n in places for x in combinations(bits, n)])
        own = F.col("fp").bitwiseAND(F.lit(_signed(bits)).cast("long"))
        return F.transform(flips, lambda x: F.struct(F.lit(k).alias("part"), own.bitwiseXOR(x).alias("key")))

    keys = [of_group(k, bits, threshold) for k, (bits, threshold) in enumerate(plan) if threshold >= 0]
    return distinct.select("fp", F.explode(F.concat(*keys)).alias("k")).select("fp", "k.part", "k.key")


def fingerprint_links(distinct: DataFrame, plan: list[tuple[list[int], int]], max_bits: int) -> DataFrame:
    """``(a, b)`` for all pairs of different fingerprints within ``max_bits``, each at least once."""
    own = _keys(distinct, plan, changed=False).alias("o")
    probe = _keys(distinct, plan, changed=True).alias("p")
    close = F.bit_count(F.col("o.fp").bitwiseXOR(F.col("p.fp"))) <= max_bits
    on = (F.col("o.part") == F.col("p.part")) & (F.col("o.key") == F.col("p.key")) & (F.col("p.fp") < F.col("o.fp"))
    return own.join(probe, on & close).select(F.col("p.fp").alias("a"), F.col("o.fp").alias("b"))


def group_labels(rows: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, component_id)`` for every fingerprint of ``rows(id, fp)``: the smallest id that links reach."""
    distinct, seen = materialize_observed(rows.groupBy("fp").agg(F.min("id").alias("first")), n=F.count(F.lit(1)))
    plan = allocate_thresholds(bit_statistics(distinct), seen["n"], max_bits)
    roots = connected_components(fingerprint_links(distinct, plan, max_bits))
    members = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return members.join(named, "root").select("fp", "component_id")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)``, one row for every row of ``docs``.

    ``fingerprint`` is 16 hex digits, ``component_id`` the smallest id among all documents
    reachable over links. A null text counts as empty; texts without words share
    fingerprint 0 and are linked to others like any text. Repeated rows and repeated ids
    are kept, a null id never names a group unless all of its documents lack an id, and an
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    labels = group_labels(rows, max_bits)
    return rows.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _hasher(shingle_words: int) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, that of the smallest id.

    Of rows that share that id, one stays; rows without an id come before others.
    """
    hashed = with_text_result(docs, text_col, "fp", LongType(), partial(_hasher, shingle_words))
    names = [f"c{i}" for i in range(len(docs.columns))]
    table = materialize(hashed.toDF(*names, "fp").withColumn("row", F.monotonically_increasing_id()))
    rows = table.select(F.struct(F.col(names[docs.columns.index(id_col)]).alias("id"), "row").alias("id"), "fp")
    others = rows.join(group_labels(rows, max_bits), "fp").filter(F.col("id.row") != F.col("component_id.row")).select("id.row")
    return table.join(others, "row", "left_anti").select(*names).toDF(*docs.columns)

"""Remove long passages that occur more than once in a corpus, byte for byte.

A passage counts from ``length`` bytes on. The longest-previous-factor array of a text says
for every position how many bytes from there on also start earlier. The earlier suffix that
shares most is one of two: going through the suffixes in order, the nearest with a smaller
position before it and after it. The same with greater positions shows what has a later copy.

One suffix array over a whole corpus would not fit anywhere, so texts are first cut where
their content says so. Of every window of ``length`` bytes, the 32-byte string with the
smallest hash is the anchor; neighbouring windows mostly share theirs and form a run.
Equal windows have equal anchors, so only runs with the same anchor need comparing:

* runs with equal bytes are counted, never compared;
* of an anchor's different runs, those that share a window's hash with another go into one
  suffix array, many anchors at a time;
* where an anchor has more runs than one array should hold, as a passage does that half
  the corpus quotes, its single windows are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.session import materialize, materialize_observed

GRAM = 32
_POSITION_BITS = np.uint64(24)
_WINDOWS_AT_ONCE = 1 << 23
_ARRAY_BYTES = 1 << 20
_SPANS = "array<struct<start:int,stop:int>>"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from every position on, from hashes of 1, 2, 4, 8 and 16."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for k in (1, 2, 4, 8, 16):
        h = h[:-k] * np.uint64(0xBF58476D1CE4E5B9) + h[k:]
        h ^= h >> np.uint64(31)
    return h * np.uint64(0x94D049BB133111EB)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if span < width else values


def anchored_runs(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``(start, windows, anchor hash)`` of every run of windows that share an anchor, in order."""
    for at in range(0, len(text) - length + 1, _WINDOWS_AT_ONCE):
        h = _gram_hashes(np.frombuffer(text, np.uint8, min(len(text) - at, _WINDOWS_AT_ONCE + length - 1), at))
        ranked = (h >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(h), dtype=np.uint64)
        anchors = (_sliding_minimum(ranked, length - GRAM + 1) & np.uint64((1 << int(_POSITION_BITS)) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        sizes = np.diff(starts, append=len(anchors))
        yield from zip((starts + at).tolist(), sizes.tolist(), h[anchors[starts]].view(np.int64).tolist(), strict=True)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """``(id, tid, start, n, anchor, content)``: a row for each run of every text."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, value in enumerate(batch.column(2)):
                text = value.as_py() or b""
                view = memoryview(text)
                for start, n, anchor in anchored_runs(text, length):
                    rows.append((i, start, n, anchor, _signed(xxhash.xxh3_64_intdigest(view[start : start + n + length - 1]))))
                if len(rows) > 100_000:
                    yield output(batch, rows)
                    rows = []
            yield output(batch, rows)

    def output(batch: pa.RecordBatch, rows: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
        of, start, n, anchor, content = np.array(rows, np.int64).reshape(-1, 5).T
        keys = [batch.column(k).take(pa.array(of)) for k in (0, 1)]
        rest = [pa.array(start, pa.int32(), safe=True), pa.array(n, pa.int32()), pa.array(anchor), pa.array(content)]
        return pa.RecordBatch.from_arrays([*keys, *rest], ["id", "tid", "start", "n", "anchor", "content"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "tid", "data").mapInArrow(per_batch, f"id {kind}, tid long, start int, n int, anchor long, content long")


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on, from hashes of 1, 2, 4 bytes and so on."""
    power = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    whole, done, size = np.zeros(len(data) - length + 1, np.uint64), 0, 1
    while True:
        if length & size:
            whole = (whole ^ power[done : done + len(whole)]) * np.uint64(0xBF58476D1CE4E5B9)
            whole ^= whole >> np.uint64(32)
            done += size
        if done == length:
            return whole
        power = power[:-size] * np.uint64(0xD6E8FEB86659FD93) + power[size:]
        power ^= power >> np.uint64(31)
        size *= 2


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur more than once."""
    slot = (values >> np.uint64(42)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot)[slot] > 1)  # few, so that little is sorted
    order = maybe[np.argsort(values[maybe], kind="stable")]
    same = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    out = np.zeros(len(values), bool)
    out[order[same]] = out[order[same + 1]] = True
    return out


def _nearest_smaller(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every item, the places of the nearest smaller ones before and after it, -1 if there are none."""
    before, after = [-1] * len(values), [-1] * len(values)
    open_items: list[int] = []
    for i, value in enumerate(values):
        while open_items and values[open_items[-1]] > value:
            after[open_items.pop()] = i
        if open_items:
            before[i] = open_items[-1]
        open_items.append(i)
    return np.array(before, np.int64), np.array(after, np.int64)


def longest_factors(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the strings from ``starts`` (ascending) to ``stops``: how much an earlier one, and a later one, begins with too.

    Of all earlier strings that could be the longest match, the nearest in order is taken.
    Suffixes are ranked by their first 8 bytes, then 16 and so on, until all ranks differ.
    """
    size = len(data) + 8
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(16, np.uint64)])
    rank = np.zeros(size, np.uint64)
    for k in range(7):  # seven values of up to 257 fit 63 bits
        rank = rank * np.uint64(257) + padded[k : k + size]
    ranks, span = [np.unique(rank, return_inverse=True)[1].astype(np.int64)], 7
    while len(np.unique(ranks[-1][starts])) < len(starts):
        later = np.concatenate([ranks[-1][span:], np.zeros(min(span, size), np.int64)])[:size]
        ranks.append(np.unique(ranks[-1] * size + later, return_inverse=True)[1].astype(np.int64))
        span *= 2
    order = np.argsort(ranks[-1][starts], kind="stable")
    places, left = starts[order], (stops - starts)[order]

    def shared(other: np.ndarray) -> np.ndarray:
        """How many bytes each suffix has in common with that at ``other`` in the order."""
        found = np.flatnonzero(other >= 0)
        a, b, common = places[found], places[other[found]], np.zeros(len(found), np.int64)
        for k in reversed(range(len(ranks))):
            same = ranks[k][np.minimum(a + common, size - 1)] == ranks[k][np.minimum(b + common, size - 1)]
            common += same * (7 << k)
        for _ in range(6):  # less than seven bytes are left
            common += padded[np.minimum(a + common, size)] == padded[np.minimum(b + common, size)]
        out = np.zeros(len(starts), np.int64)
        out[order[found]] = np.minimum(common, np.minimum(left[found], left[other[found]]))
        return out

    earlier = np.maximum(*map(shared, _nearest_smaller(places.tolist())))
    return earlier, np.maximum(*map(shared, _nearest_smaller((-places).tolist())))


def _repeated_windows(runs: list[bytes], length: int) -> np.ndarray:
    """Which runs hold a window whose hash occurs again among all of them."""
    ends = np.cumsum([len(r) for r in runs])
    hashes = _window_hashes(np.frombuffer(b"".join(runs), np.uint8), length)
    inside = np.ones(len(hashes), bool)
    for end in ends[:-1].tolist():  # windows over the border of two runs are none
        inside[end - length + 1 : end] = False
    starts = np.flatnonzero(inside)
    of_run = np.searchsorted(ends, starts, "right")
    return np.bincount(of_run[_repeated(hashes[starts])], minlength=len(runs)) > 0


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans made one."""
    out: list[tuple[int, int]] = []
    for a, z in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(z, out[-1][1]))
        else:
            out.append((a, z))
    return out


def _compare(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of each run's bytes that other runs of its anchor repeat, by suffix arrays."""

    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def spans_of(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        repeated = _repeated_windows([r[2] for r in rows], length)
        rows = [row for row, some in zip(rows, repeated, strict=True) if some]
        ends = np.cumsum([0, *[len(r[2]) for r in rows]])
        found = []
        if rows:
            starts = np.concatenate([np.arange(b, e - length + 1) for b, e in zip(ends[:-1], ends[1:], strict=True)])
            own = np.searchsorted(ends, starts, "right") - 1
            earlier, later = longest_factors(np.frombuffer(b"".join(r[2] for r in rows), np.uint8), starts, ends[own + 1])
            factors = earlier if keep_first else np.maximum(earlier, later)
            stops = starts + factors
            hits = np.flatnonzero(factors >= length)
            cuts = np.searchsorted(own[hits], np.arange(len(rows) + 1))
            for i, b in enumerate(ends[:-1].tolist()):
                some = hits[cuts[i] : cuts[i + 1]]
                spans = _joined(list(zip((starts[some] - b).tolist(), (stops[some] - b).tolist(), strict=True)))
                found.append([{"start": x, "stop": y} for x, y in spans])
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(found, kind)], ["anchor", "content", "spans"]
        )

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, bytes]] = []
        seen: set[tuple[int, int]] = set()
        held = 0
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("anchor", "content", "data")], strict=True):
                if held > _ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield spans_of(rows)
                    rows, held = [], 0
                    seen.clear()
                if row[:2] in seen:  # a repeated row of the table brings its runs again
                    continue
                seen.add(row[:2])
                rows.append(row)
                held += len(row[2])
        if rows:
            yield spans_of(rows)

    grouped = pieces.repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    return grouped.select("anchor", "content", "data").mapInArrow(per_task, f"anchor long, content long, spans {_SPANS}")


def _count_windows(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same spans for anchors with very many runs: every window is a row, equal ones are counted."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for value in batch.column(4):
                view = memoryview(value.as_py())
                hashes.append([_signed(xxhash.xxh3_64_intdigest(view[k : k + length])) for k in range(len(view) - length + 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(hashes, pa.list_(pa.int64()))], ["anchor", "content", "id", "start", "windows"])

    kind = pieces.schema["id"].dataType.simpleString()
    rows = pieces.select("anchor", "content", "id", "start", "data").dropDuplicates(["anchor", "content"]).mapInArrow(
        per_batch, f"anchor long, content long, id {kind}, start int, windows array<long>"
    )
    windows = rows.select("anchor", "content", F.posexplode("windows").alias("at", "window"), F.struct("id", (F.col("start") + F.col("at")).alias("p")).alias("place"))
    counts = windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).filter("n > 1")
    repeated = windows.join(counts, ["anchor", "window"])
    if keep_first:
        repeated = repeated.filter("place <> first")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("stop"))
    return repeated.groupBy("anchor", "content").agg(F.collect_list(span).cast(_SPANS).alias("spans"))


def repeated_spans(docs: DataFrame, length: int, keep_first: bool, array_runs: int) -> DataFrame:
    """``(id, tid, spans)`` for the texts of ``docs(id, tid, data)`` that hold repeated passages."""
    runs, seen = materialize_observed(_runs(docs, length), n=F.count(F.lit(1)))
    contents = runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "tid", "start", "n")).alias("first"))
    variants = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
    shared = materialize(contents.join(variants, "anchor").filter("copies > 1 or variants > 1"))

    def pieces(which: Column) -> DataFrame:
        """The bytes of each different run, cut from the first text that holds it."""
        wanted = shared.filter(which).select("first.*", "anchor", "content").groupBy("id", "tid").agg(F.collect_list(F.struct("start", "n", "anchor", "content")).alias("runs"))
        texts = docs.alias("d").join(wanted.alias("w"), F.col("d.id").eqNullSafe(F.col("w.id")) & (F.col("d.tid") == F.col("w.tid")))
        each = texts.select("d.id", "d.data", F.explode("w.runs").alias("r"))
        return each.select("id", "r.*", F.substring("data", F.col("r.start") + 1, F.col("r.n") + length - 1).alias("data"))

    several = F.col("variants") > 1
    compared = _compare(pieces(several & (F.col("variants") <= array_runs)), length, keep_first).union(
        _count_windows(pieces(F.col("variants") > array_runs), length, keep_first)
    )
    known = materialize(shared.join(compared, ["anchor", "content"], "left").select("anchor", "content", "copies", "first", "spans"))
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("n") + length - 1).alias("stop"))).cast(_SPANS)
    is_first = F.struct("id", "tid", "start", "n").eqNullSafe(F.col("first"))
    repeated = (F.col("copies") > 1) & (~is_first if keep_first else F.lit(True))
    spans = F.when(repeated, whole).otherwise(F.col("spans"))
    # Fewer than a thousand runs make up over a thousandth of all each. Their rows needn't meet in one task.
    common = known.filter(F.col("copies") > max(seen["n"] // 1000, 1000))
    other = runs.join(F.broadcast(common.select("anchor", "content")), ["anchor", "content"], "left_anti")
    placed = runs.join(F.broadcast(common), ["anchor", "content"]).unionByName(other.join(known, ["anchor", "content"]))
    found = placed.select("id", "tid", F.explode(spans).alias("s"), "start")
    moved = F.struct((F.col("s.start") + F.col("start")).alias("start"), (F.col("s.stop") + F.col("start")).alias("stop"))
    return found.groupBy("id", "tid").agg(F.collect_set(moved).alias("spans"))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, keep_first: bool = True, array_runs: int = 2000
) -> DataFrame:
    """``(<id_col>, n_bytes, kept, removed)``, one row for every row of ``docs``.

    ``kept`` is what is left of the text's UTF-8 bytes, as binary (a cut may split a
    character), ``removed`` the spans taken out. A byte goes if a string of ``length``
    bytes that covers it also starts elsewhere, in this document or another; strings are
    judged on the input and never cross documents. With ``keep_first`` the first copy, by
    id and position, stays; otherwise all copies go.

    A null text counts as empty. Repeated rows are copies of each other; if id and text
    are equal they cannot be told apart, and ``keep_first`` keeps them all. Other columns
    are not read. ``array_runs`` bounds one suffix array, not what is found.
    """
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), data.alias("data")).withColumn("tid", F.xxhash64("data"))
    spans = repeated_spans(texts, length, keep_first, array_runs)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for value, found in zip(batch.column(1), batch.column(2), strict=True):
                text, gaps = value.as_py(), _joined([(s["start"], s["stop"]) for s in found.as_py() or []])
                edges = [0, *[x for gap in gaps for x in gap], len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "stop": z} for a, z in gaps])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, kind)], ["id", "n_bytes", "kept", "removed"]
            )

    joined = texts.alias("d").join(spans.alias("s"), F.col("d.id").eqNullSafe(F.col("s.id")) & (F.col("d.tid") == F.col("s.tid")), "left")
    kind = texts.schema["id"].dataType.simpleString()
    cut = joined.select("d.id", "d.data", "s.spans").mapInArrow(per_batch, f"id {kind}, n_bytes long, kept binary, removed {_SPANS}")
    return cut.withColumnRenamed("id", id_col)

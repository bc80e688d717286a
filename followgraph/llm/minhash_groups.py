"""Groups of near-duplicate documents by MinHash over word shingles, with exact links.

A document's signature comes from one permutation: its shingle hashes fall into bins, and
each bin keeps its smallest. An empty bin borrows from the first full one in an order of
its own that all documents share, so that two signatures agree in a bin with just the
chance that their sets' similarity states, for short texts as well as for long ones.

Documents meet in a bucket where they agree in all bins of a band. Buckets aren't expanded
into pairs: each document is compared with the bucket's first one only, a star, on full
shingle sets. That joins nearly all groups. What is left are buckets whose documents are in
different groups even so; there all of them are compared, in blocks, by multiplying
matrices that state which document has which shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.operators.components import connected_components, with_least
from followgraph.session import materialize, materialize_observed

BANDS = 36
BAND_BINS = 5
_BINS = BANDS * BAND_BINS
_EDGES = np.array([i * 2**64 // _BINS for i in range(_BINS)], np.uint64)
_BLOCK_DOCS = 500
_BLOCK_SHINGLES = 1 << 20
_COLUMNS_AT_ONCE = 1 << 13


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct hashes of a text's word shingles, ascending.

    Words are what ASCII white space separates, with A-Z lower-cased. Fewer words than
    ``width`` are one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = (h ^ each[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return np.unique(h * np.uint64(0xD6E8FEB86659FD93))


@cache
def _lenders() -> np.ndarray:
    """For every bin, all bins in the order in which it borrows from them when empty."""
    return np.argsort(np.random.default_rng(20).random((_BINS, _BINS)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; empty bins have that of the first full bin in their order."""
    starts = np.searchsorted(shingles, _EDGES)
    full = starts < np.append(starts[1:], len(shingles))
    least = shingles[np.minimum(starts, len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _lenders()[empty]
        least[empty] = least[order[np.arange(len(empty)), np.argmax(full[order], axis=1)]]
    return least


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature; keys of different bands differ."""
    bands = signature(shingles).reshape(BANDS, BAND_BINS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_BINS):
        key = (key ^ bands[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, doc)`` with texts as UTF-8; ``doc`` is a hash of id and text."""
    text, name = F.col(text_col).cast("string"), F.coalesce(F.col(id_col).cast("string"), F.lit("-"))
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"), F.unhex(F.md5(F.concat_ws(":", name, text))).alias("doc"))


def _shingled(texts: DataFrame, width: int) -> DataFrame:
    """``(id, doc, n, content, keys)`` for every text; ``content`` is a hash of the whole set."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, keys = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh3_128_digest(shingles))
                keys.append(band_keys(shingles) if len(shingles) else None)
            found = [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], ["id", "doc", "n", "content", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "doc", "text").mapInArrow(per_batch, f"id {kind}, doc binary, n long, content binary, keys array<long>")


def _sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)``: the whole sets of ``wanted(node, doc)``, made anew from their texts."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    found = texts.select("doc", "text").join(wanted.hint("shuffle_hash"), "doc").select("node", "text")
    return found.mapInArrow(per_batch, "node long, shingles binary").dropDuplicates(["node"])


def _compare_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                alike.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    of_a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    of_b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "set_a", "set_b").mapInArrow(per_batch, "a long, b long")


def links_in_block(groups: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """All similar pairs of sets that are in different groups and, if there are two sides, on different ones."""
    kinds, n_kinds = np.unique(groups, return_counts=True)
    ask = np.flatnonzero(groups != kinds[np.argmax(n_kinds)])  # the largest group needn't be compared with itself
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    shared = np.zeros((len(ask), len(sets)))
    for first in range(0, int(codes[-1]) + 1, _COLUMNS_AT_ONCE):
        a, z = np.searchsorted(codes, [first, first + _COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
        has[owner[a:z], codes[a:z] - first] = 1
        shared += has[ask] @ has.T
    alike = 100 * shared >= percent * (sizes[ask][:, None] + sizes - shared)
    alike &= groups[ask][:, None] != groups
    if len(np.unique(sides)) > 1:
        alike &= sides[ask][:, None] != sides
    for i, j in zip(*np.nonzero(alike), strict=True):
        yield int(ask[i]), int(j)


def _compare_buckets(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links between the groups of nodes that share a bucket, each group named by its root."""
    mixed = placed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count(F.lit(1)).alias("docs"), F.sum("n").alias("shingles"))
    parts = F.greatest(F.ceil(F.col("docs") / _BLOCK_DOCS), F.ceil(F.col("shingles") / _BLOCK_SHINGLES)).cast("int")
    dealt = placed.join(mixed.filter("x <> y").select("key", parts.alias("parts")), "key")
    # A bucket of several parts has a block for every two of them, and each member is in all blocks of its part.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = [F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")]
    members = dealt.select("key", *block, "node", "root", "part").join(sets, "node")
    blocks = members.groupBy("key", "i", "j").agg(F.collect_list(F.struct("root", "part", "shingles")).alias("members"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for value in batch.column(0):
                members = value.values
                roots, sides = (members.field(c).to_numpy(zero_copy_only=False) for c in ("root", "part"))
                if (roots == roots[0]).all():
                    continue
                each = [np.frombuffer(s.as_buffer(), np.uint64) for s in members.field("shingles")]
                found.update((int(roots[i]), int(roots[j])) for i, j in links_in_block(roots, sides, each, percent))
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return blocks.select("members").mapInArrow(per_batch, "a long, b long")


def _roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, root)`` for all of ``nodes``, also those without links."""
    return nodes.select("node").join(connected_components(links), "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id, kept)``, one row for every row of ``docs``.

    Two documents are linked if their shingle sets share ``percent`` of all shingles in
    either. ``component_id`` is the smallest id that links reach, ``kept`` marks the rows
    with that id.

    A null text counts as empty; texts without words have no shingles and are linked with
    nothing. Equal texts are always linked, so repeated rows share their group and are all
    kept if one is. A null id never names a group that has other ids. Other columns are not
    read, and an empty table gives an empty result.

    A pair of exactly the required similarity fails to share a bucket about once in a
    million times; every other part is exact. A bucket of ``m`` documents that are alike but
    in different groups costs ``m * m / 500`` rows, as all of them are compared.
    """
    texts = _texts(docs, id_col, text_col)
    rows = materialize(_shingled(texts, shingle_words))
    contents = rows.filter("n > 0").groupBy("content").agg(F.min("id").alias("first"), F.min(F.struct("doc", "n", "keys")).alias("any"))
    contents, seen = materialize_observed(contents.select("content", "first", "any.*", F.monotonically_increasing_id().alias("node")), n=F.count(F.lit(1)))
    entries = contents.select("node", "n", F.explode("keys").alias("key"))
    shared = materialize(with_least(entries, "key", "node", BANDS * seen["n"], of_at_least=2))
    sets = materialize(_sets(texts, contents.join(shared.select("node").distinct(), "node", "left_semi").select("node", "doc"), shingle_words))

    stars = shared.filter("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    groups = materialize(_roots(contents, _compare_pairs(stars, sets, percent)))
    between = _compare_buckets(materialize(shared.select("key", "node", "n").join(groups, "node")), sets, percent)
    merged = _roots(groups.select(F.col("root").alias("node")).distinct(), between)
    members = groups.join(merged.toDF("root", "top"), "root").join(contents, "node").select("content", "top", "first")
    names = members.groupBy("top").agg(F.min("first").alias("component_id"))
    named = rows.select("id", "n", "content").join(members.join(names, "top").select("content", "component_id"), "content", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))

"""Find benchmark items inside documents, however long the documents are.

An item counts as contained if at least ``containment`` of its different shingles occur
in the document. A similarity of whole sets would hide a short item in a long text, so
the search is one-sided: an item is looked up by MinHash, by its shingles of smallest
hash. With ``q`` shingles of which ``need`` must occur, at most ``q - need`` can be missing,
so one of the ``q - need + 1`` smallest always occurs and a sketch of these loses nothing.
Items are partitioned by their number of shingles, which doubles from one partition to the
next. A text is only held against partitions whose smallest item it is long enough to
contain. What is found is verified by counting all of the item's shingles in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from followgraph.llm.rowwise import with_text_result

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_FILTER_BITS = 20
_MATCHES = ArrayType(StructType([StructField("item_id", StringType()), StructField("containment", DoubleType()), StructField("shingles", LongType())]))
_ARROW_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("containment", pa.float64()), ("shingles", pa.int64())]))

#: True for bytes of words: ASCII letters and digits, and all bytes of other characters.
_WORD_BYTE = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
#: Punctuation and spaces beyond ASCII, such as curly quotes, dashes and no-break spaces.
_WIDE_GAP = r"[^\x00-\x7F\PP]|[^\x00-\x7F\PZ]|\x{85}"


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for every word of a text from :func:`_plain`, in order."""
    data = np.frombuffer(text, np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), _FACTOR, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers * (data + np.uint64(1)))])
    back = np.cumprod(np.full(len(data), _INVERSE, np.uint64))
    h = (sums[ends] - sums[starts]) * back[starts]
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    n = max(len(words) - width + 1, 0)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = (h ^ words[k : k + n]) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
    return h


def _plain(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 in lower case, with a plain space for punctuation and spaces beyond ASCII."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    return [(t or "").encode() for t in pc.replace_substring_regex(lowered, _WIDE_GAP, " ").to_pylist()]


class SizePartition:
    """Sketches and full shingle sets of the items of one shingle width and about one size."""

    def __init__(self, items: list[tuple[str | None, np.ndarray, int]]) -> None:
        self.items = items
        self.least = min(need for _, _, need in items)
        parts = [shingles[: len(shingles) - need + 1] for _, shingles, need in items]
        keys, owner = np.concatenate(parts), np.repeat(np.arange(len(items)), [len(p) for p in parts])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]

    def candidates(self, shingles: np.ndarray) -> list[tuple[str | None, np.ndarray, int]]:
        """The items with one of ``shingles`` in their sketch."""
        low, high = np.searchsorted(self.keys, shingles, "left"), np.searchsorted(self.keys, shingles, "right")
        met = {int(o) for a, z in zip(low[high > low], high[high > low], strict=True) for o in self.owner[a:z]}
        return [self.items[k] for k in sorted(met)]


class ItemIndex:
    """A block of items, partitioned by shingle width and number of shingles."""

    def __init__(self, ids: list[str | None], texts: list[str | None], shingle_words: int, containment: float) -> None:
        sized: dict[int, dict[int, list[tuple[str | None, np.ndarray, int]]]] = defaultdict(lambda: defaultdict(list))
        for i, text in zip(ids, _plain(pa.array(texts, pa.string())), strict=True):
            words = word_hashes(text)
            if width := min(shingle_words, len(words)):
                shingles = np.unique(shingle_hashes(words, width))
                sized[width][len(shingles).bit_length()].append((i, shingles, ceil(containment * len(shingles) - 1e-9)))
        self.partitions = {width: [SizePartition(sizes[k]) for k in sorted(sizes)] for width, sizes in sized.items()}
        self.likely = {}
        for width, partitions in self.partitions.items():
            self.likely[width] = np.zeros(1 << _FILTER_BITS, bool)
            for p in partitions:
                self.likely[width][p.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, text: bytes) -> list[dict[str, object]]:
        """The items that a text from :func:`_plain` contains."""
        found = []
        words = word_hashes(text)
        for width, partitions in self.partitions.items():
            shingles = shingle_hashes(words, width)
            likely = shingles[self.likely[width][shingles >> np.uint64(64 - _FILTER_BITS)]]
            for partition in partitions:
                if not len(likely) or partition.least > len(shingles):
                    break  # later partitions hold larger items
                for item, own, need in partition.candidates(likely):
                    if (shared := int(np.isin(own, shingles).sum())) >= need:
                        found.append({"item_id": item, "containment": shared / len(own), "shingles": len(own)})
        return found


def _matcher(index: Broadcast[ItemIndex]) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array([index.value.matches(t) for t in _plain(texts)], _ARROW_MATCHES)


def with_contained_items(
    docs: DataFrame, items: DataFrame, name: str, text_col: str = "text", shingle_words: int = 5, containment: float = 0.8, block_items: int = 20_000
) -> DataFrame:
    """``docs`` with a last column ``name``: the benchmark items that each text contains.

    The column is ``array<struct<item_id: string, containment: double, shingles: long>>``.
    ``items(item_id, text)`` is the query set; it is taken in blocks of about
    ``block_items``, each sent to all tasks and held against all documents. Words are
    compared without case and punctuation. An item of fewer words than a shingle is one
    shingle; items without words and null or empty texts match nothing. Repeated rows are
    all kept.
    """
    blocks = max(1, ceil(items.count() / block_items))
    split = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = docs
    for block in range(blocks):
        rows = split.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], shingle_words, containment)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found = with_text_result(found, text_col, f"{name} {block}", _MATCHES, partial(_matcher, shared))
    names = [f"c{i}" for i in range(len(found.columns))]
    parts = found.toDF(*names)
    return parts.select(*names[: len(docs.columns)], F.concat(*names[len(docs.columns) :])).toDF(*docs.columns, name)

"""Token counts that stay right under edits without encoding the whole text again.

A tokenizer first splits a text into pre-tokens and encodes each by itself. Here runs of
pre-tokens are the leaves of a segment tree of token counts, kept with the document. An
edit re-reads the leaves it touches and a little text before them, up to the next old
leaf that still starts where a pre-token starts; from there on nothing can change. Only
the sums above those leaves are updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from followgraph.llm.rowwise import with_text_result

#: How the byte-level vocabularies split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 16
_AHEAD = 2  # a pre-token depends on at most this many characters from its end on
_CACHED = 500_000

_TREE = StructType([StructField("chars", ArrayType(IntegerType())), StructField("sums", ArrayType(IntegerType()))])
_ARROW_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
_EDITED = StructType([StructField("text", StringType()), StructField("tree", _TREE), StructField("reread", LongType())])
_ARROW_EDITED = pa.struct([("text", pa.string()), ("tree", _ARROW_TREE), ("reread", pa.int64())])


class PieceCounts(dict[str, int]):
    """Tokens per pre-token, encoded when first met."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) >= _CACHED:
            self.clear()
        self[piece] = n = len(self.encoding.encode_ordinary(piece))
        return n


def _summed(leaves: list[int]) -> list[int]:
    """A segment tree in heap order: the root at 1, the leaves in the second half."""
    sums = [0] * len(leaves) + leaves
    for i in range(len(leaves) - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


def _total(tree: dict[str, list[int]]) -> int:
    return tree["sums"][1] if len(tree["sums"]) > 1 else 0


class Counter:
    """Builds and edits trees of token counts."""

    def __init__(self, ranks_file: str) -> None:
        self.pieces = PieceCounts(ranks_file)
        self.split = regex.compile(PATTERN)

    def build(self, text: str) -> dict[str, list[int]]:
        """``chars`` and ``sums`` of a text: the leaves' lengths and the tree of their counts."""
        pieces = self.split.findall(text)
        if not pieces:
            return {"chars": [], "sums": []}
        at = np.arange(0, len(pieces), LEAF)
        chars = np.add.reduceat(np.fromiter(map(len, pieces), np.int64, len(pieces)), at)
        counts = np.add.reduceat(np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces)), at)
        return {"chars": chars.tolist(), "sums": _summed(counts.tolist())}

    def edit(self, text: str, tree: dict[str, list[int]], start: int, stop: int, new: str) -> tuple[str, dict[str, list[int]], int]:
        """Replace ``text[start:stop]``: the new text, its tree, and how many characters were read again."""
        changed = text[:start] + new + text[stop:]
        chars, sums = list(tree["chars"]), list(tree["sums"])
        if not chars:
            return changed, self.build(changed), len(changed)
        begins = np.concatenate([[0], np.cumsum(chars)])
        first = max(int(np.searchsorted(begins, start - _AHEAD, "right")) - 1, 0)
        at, moved = int(begins[first]), len(new) - (stop - start)
        old = {int(b) + moved: k for k, b in enumerate(begins) if b >= stop}
        lengths, counts, place = [], [], at
        for match in self.split.finditer(changed, at):
            if place >= start + len(new) and place in old:
                break
            lengths.append(match.end() - place)
            counts.append(self.pieces[match[0]])
            place = match.end()
        after = old.get(place, len(chars))
        if after <= first:
            first, after = after, first
        leaves = sums[len(chars) :]
        if after == first:  # nothing but new text at a leaf's edge
            return changed, self.build(changed), len(changed)
        cuts = np.linspace(0, len(lengths), after - first + 1).astype(int)
        for k, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), start=first):
            chars[k] = sum(lengths[a:z])
            self._set(sums, len(leaves) + k, sum(counts[a:z]))
        return changed, {"chars": chars, "sums": sums}, place - at

    @staticmethod
    def _set(sums: list[int], node: int, value: int) -> None:
        change = value - sums[node]
        while node and change:
            sums[node] += change
            node //= 2


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _builder(ranks_file: str | None) -> Callable[[pa.Array], pa.Array]:
    counter = Counter(ranks_file or default_ranks())
    return lambda texts: pa.array([counter.build(t or "") for t in texts.to_pylist()], _ARROW_TREE)


def _editor(ranks_file: str | None) -> Callable[[pa.Array], pa.Array]:
    counter = Counter(ranks_file or default_ranks())

    def one(row: dict[str, object]) -> dict[str, object]:
        text, tree, reread = row["text"] or "", row["tree"], 0
        placed = [e for e in row["edits"] or [] if e and e["start"] is not None and e["stop"] is not None]
        for e in sorted(placed, key=lambda e: (e["start"], e["stop"]), reverse=True):
            start = min(max(e["start"], 0), len(text))
            text, tree, n = counter.edit(text, tree, start, min(max(e["stop"], start), len(text)), e["text"] or "")
            reread += n
        return {"text": text, "tree": tree, "reread": reread}

    return lambda rows: pa.array([one(r) for r in rows.to_pylist()], _ARROW_EDITED)


def with_token_tree(docs: DataFrame, name: str, text_col: str = "text", ranks_file: str | None = None) -> DataFrame:
    """``docs`` with a last column ``name``, the tree of token counts of each text.

    ``ranks_file`` is a byte-level BPE vocabulary that every executor can open. A null or
    empty text has an empty tree. ``element_at(name.sums, 2)`` is the count; see :func:`n_tokens`.
    """
    return with_text_result(docs, text_col, name, _TREE, partial(_builder, ranks_file))


def with_edits(docs: DataFrame, name: str, text_col: str, tree_col: str, edits_col: str, ranks_file: str | None = None) -> DataFrame:
    """``docs`` with a last column ``name``, ``struct<text, tree, reread>``: text and tree after the edits.

    Edits are ``array<struct<start, stop, text>>`` in code points of the old text; they
    don't overlap, are clipped to the text and may come in any order. ``reread`` counts
    the characters encoded again. Null edits and edits with a null bound, like none,
    change nothing.
    """
    packed = docs.withColumn("", F.struct(F.col(text_col).alias("text"), F.col(tree_col).alias("tree"), F.col(edits_col).alias("edits")))
    return with_text_result(packed, "", name, _EDITED, partial(_editor, ranks_file)).drop("")


def n_tokens(tree: str) -> str:
    """The SQL expression for the token count in a tree column."""
    return f"cast(coalesce(get({tree}.sums, 1), 0) as long)"

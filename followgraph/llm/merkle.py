"""A hash tree over a dataset: one root that vouches for every row, and a proof for each.

The rows of a group (a language, say) are the leaves of its tree, in order of their ids.
While a level has several nodes, every eight consecutive ones become their hash. What
remains of each group, in order of the groups, likewise becomes the root of all.

No table is sorted to find a leaf's place. The ids of a group form a bitmap, kept as its
64-bit words that are not zero; a directory over it holds how many bits are set before each
word, built from counts by page, by page of pages and so on. A place is what the directory
says plus the bits before it in its own word. The places then key arrays of 4,096 slots, so
one shuffle takes four levels at once, up for the hashes and down for the proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from followgraph.session import materialize, materialize_observed

WIDTH = 8
LEVELS = 4
SLOTS = WIDTH**LEVELS
_PAGE_BITS = 12
_NO_ID = -(1 << 63)
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row in hex: each column as its length in bytes, a colon and its text, a null as a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, F.col(digest), lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_text(proof: str = "proof") -> Column:
    """All digests of a proof in one string, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), "")


def _before(counts: DataFrame, bits: int) -> DataFrame:
    """``(g, k, before, total)`` for ``counts(g, k, n)``: the sum of ``n`` at smaller ``k``, and of all, by group.

    ``k`` has at most ``bits`` bits besides its sign. No window holds more than two pages.
    """
    if bits <= _PAGE_BITS:
        whole = Window.partitionBy("g")
        inside = F.sum("n").over(Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1))
        return counts.select("g", "k", F.coalesce(inside, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
    paged = counts.withColumn("page", F.shiftright("k", _PAGE_BITS))
    pages = _before(paged.groupBy("g", F.col("page").alias("k")).agg(F.sum("n").alias("n")), bits - _PAGE_BITS)
    ahead = Window.partitionBy("g", "page").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    inside = paged.select("g", "page", F.col("k").alias("word"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("inside"))
    joined = inside.join(pages.withColumnRenamed("k", "page"), ["g", "page"])
    return joined.select("g", F.col("word").alias("k"), (F.col("before") + F.col("inside")).alias("before"), "total")


def with_places(rows: DataFrame, bits: int) -> DataFrame:
    """``rows(g, id, ...)`` with ``at``, how many smaller ids the group has, and ``of``, how many ids in all."""
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    rows = rows.withColumn("word", F.shiftright("id", 6))
    words = rows.groupBy("g", "word").agg(F.bit_or(mask).alias("set"))
    directory = _before(words.select("g", F.col("word").alias("k"), F.bit_count("set").cast("long").alias("n")), max(bits - 6, 1))
    words = words.join(directory.withColumnRenamed("k", "word"), ["g", "word"])
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    at = F.col("before") + F.bit_count(F.col("set").bitwiseAND(lower))
    return rows.join(words, ["g", "word"]).withColumn("at", at).withColumn("of", F.col("total")).drop("word", "set", "before", "total")


def _levels(slots: list[str], alone: bool) -> list[list[str]]:
    """The nodes of every level over some slots, up to one node if these are a whole tree, else up by ``LEVELS``."""
    levels = [slots]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(below), WIDTH)])
    return levels


def _slots(members: pa.StructArray) -> tuple[np.ndarray, list[str]]:
    """Each member's slot, and the digest of every slot: the smallest of different ones."""
    at, digests = members.field("slot").to_numpy(zero_copy_only=False), members.field("digest").to_pylist()
    slots: list[str | None] = [None] * (int(at.max()) + 1)
    for i, digest in zip(at.tolist(), digests, strict=True):
        own = slots[i]
        slots[i] = digest if own is None or digest < own else own
    return at, slots


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(g, block, of, members)``: up to ``SLOTS`` consecutive nodes in a row."""
    slot = (F.col("at") % SLOTS).cast("int").alias("slot")
    return nodes.groupBy("g", F.shiftright("at", LEVELS * 3).alias("block")).agg(
        F.first("of").alias("of"), F.collect_list(F.struct(slot, "digest", "row")).alias("members")
    )


def _tops(blocks: DataFrame) -> DataFrame:
    """The node over each block, ``(g, at, of, digest, row)``; ``row`` is empty."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels(_slots(m.values)[1], n <= SLOTS)[-1][0] for m, n in zip(batch.column(3), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tops, pa.string())], ["g", "at", "blocks", "digest"])

    members = F.transform("members", lambda m: F.struct(m.slot.alias("slot"), m.digest.alias("digest")))
    tops = blocks.select("g", "block", "of", members.alias("members")).mapInArrow(per_batch, "g string, at long, blocks long, digest string")
    return tops.select("g", "at", F.ceil(F.col("blocks") / SLOTS).cast("long").alias("of"), "digest", F.struct(F.lit(0).alias("none")).alias("row"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every stage, and the one node left of each group."""
    stages = []
    while True:
        stages.append(materialize(_blocks(nodes)))
        nodes, seen = materialize_observed(_tops(stages[-1]), most=F.max("of"))
        if (seen["most"] or 0) <= 1:
            return stages, nodes


def _descend(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(g, at, digest, row, proof, subroot, root)`` of all nodes of the lowest stage.

    ``above(g, at, proof, subroot, root)`` has the proof of each group's last node.
    """
    for blocks in reversed(stages):
        found = blocks.join(above.withColumnRenamed("at", "block"), ["g", "block"])
        kept = ["g", "subroot", "root"]
        members = found.schema["members"].dataType.elementType["row"].dataType.simpleString()
        schema = f"g string, subroot string, root string, at long, digest string, row {members}, proof {_PROOF}"
        above = found.select(*kept, "block", "of", "members", "proof").mapInArrow(_proofs_of_blocks, schema)
    return above


def _proofs_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            members, block = batch.column(5)[i].values, batch.column(3)[i].as_py()
            at, slots = _slots(members)
            levels = _levels(slots, batch.column(4)[i].as_py() <= SLOTS)
            rest = [(s["left"], s["right"]) for s in batch.column(6)[i].as_py()]
            # From the block's top node down: a node's proof is its siblings, then its parent's proof.
            proofs = [rest]
            for nodes in reversed(levels[:-1]):
                runs = ["".join(nodes[k : k + WIDTH]) for k in range(0, len(nodes), WIDTH)]
                size = len(nodes[0])
                proofs = [[(runs[k // WIDTH][: k % WIDTH * size], runs[k // WIDTH][(k % WIDTH + 1) * size :]), *proofs[k // WIDTH]] for k in range(len(nodes))]
            for first in range(0, len(at), 512):
                some = at[first : first + 512]
                steps = [step for k in some.tolist() for step in proofs[k]]
                ends = np.cumsum([0, *[len(proofs[k]) for k in some.tolist()]])
                sides = pa.StructArray.from_arrays([pa.array([s[j] for s in steps], pa.string()) for j in (0, 1)], ["left", "right"])
                same = [pa.repeat(batch.column(c)[i], len(some)) for c in range(3)]
                part = members.slice(first, len(some))
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(some + block * SLOTS, pa.int64()), part.field("digest"), part.field("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides)],
                    ["g", "subroot", "root", "at", "digest", "row", "proof"],
                )


def with_proofs(rows: DataFrame, id_col: str, group_col: str, digest_col: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all, and a ``proof`` each.

    ``digest_col`` holds each row's digest in hex, see :func:`row_digest`. A proof lists,
    from the leaf up, the digests left and right of the row's node among those hashed with
    it; :func:`folded` computes the root from it. ``rows`` needn't carry any texts.

    A null group comes first, then groups in the order of their UTF-8 bytes; a null id
    comes before other ids. Rows that share group and id share one leaf: repeated rows get
    the same proof, and of different rows only the one with the smallest digest is proven.
    Columns may have any names; an empty table gives an empty one.
    """
    names = [f"c{i}" for i in range(len(rows.columns))]
    at = {c: F.col(names[rows.columns.index(c)]) for c in (id_col, group_col, digest_col)}
    key = F.coalesce(at[id_col].cast("long"), F.lit(_NO_ID).cast("long"))
    group = F.coalesce(F.concat(F.lit("="), at[group_col].cast("string")), F.lit("-"))  # "-" sorts before "="
    renamed = rows.toDF(*names)
    alike = renamed.groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))  # so that no leaf holds many equal rows
    leaves, seen = materialize_observed(
        alike.select(group.alias("g"), key.alias("id"), at[digest_col].alias("digest"), F.struct(*names, "copies").alias("row")),
        least=F.min("id"), most=F.max("id"),
    )
    bits = max((seen["least"] or 0).bit_length(), (seen["most"] or 0).bit_length())
    trees, subroots = _climb(with_places(leaves, bits))

    order = Window.orderBy("g")  # one row a group
    tops = subroots.select(F.lit("").alias("g"), (F.row_number().over(order) - 1).cast("long").alias("at"), F.count(F.lit(1)).over(Window.partitionBy()).alias("of"), "digest", F.struct("g").alias("row"))
    upper, root = _climb(tops)
    start = root.select("g", "at", F.array().cast(_PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(upper, start).select("row.g", F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root")
    proven = _descend(trees, above).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("row.copies"))))
    return proven.select(*[f"row.{c}" for c in names], "subroot", "root", "proof").toDF(*rows.columns, "subroot", "root", "proof")

"""How far the sources of each language differ in their words.

Texts are split by one pass of ``bytes.translate``, which lowers A-Z and blanks every other
ASCII character, and one of ``bytes.split``; a ``Counter`` a document then gives the counts.
Each task adds them up by language and source before anything is shuffled, so a source that
holds most of the corpus costs no more rows than any other.

A group (the documents of one language and source, or of a whole language) gives each term a
smoothed share in billionths, and two groups differ in a term by ``(p - q)^2 / q``. Nearly all
terms are missing from most sources. Their shares depend on the group alone, so only terms
that both groups hold are paired; the rest is added by how often each count occurs. All sums
are of whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.session import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
_TERMS_AT_ONCE = 400_000
_LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(text: str) -> Counter[bytes]:
    """How often each term occurs in a text: runs of letters and of characters beyond ASCII, A-Z lowered."""
    return Counter(text.encode("utf-8", "surrogatepass").translate(_LOWERED).split())


def _tallies(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents, with one null term for every group."""
    fields = ["lang", "source", "term", "n", "docs"]

    def rows_of(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            terms = [None, *[t.decode("utf-8", "surrogatepass") for t in occurrences]]
            n = [0, *occurrences.values()]
            seen = [0, *[documents[t] for t in occurrences]]
            group = [pa.repeat(pa.scalar(x, pa.string()), len(n)) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*group, pa.array(terms, pa.string()), pa.array(n, pa.int64()), pa.array(seen, pa.int64())], fields)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                occurrences, documents = found[lang, source]
                before, counts = len(occurrences), term_counts(text.as_py())
                occurrences.update(counts)
                documents.update(counts.keys())
                held += len(occurrences) - before
                if held > _TERMS_AT_ONCE:
                    yield from rows_of(found)
                    found.clear()
                    held = 0
        yield from rows_of(found)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = texts.mapInArrow(per_task, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 * (count + 1) / (total + terms))``, in two steps so that it fits a long up to 10^14 words."""
    of = F.greatest(total + terms, F.lit(1))
    first = (count + 1) * 32_000
    return 1 + _div(first, of) * 31_250 + _div((first % of) * 31_250, of)


def _gap(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source of ``docs``.

    Part ``pair`` has a row for each other source of the language (``item``), with the
    differences over all terms that at least ``min_documents`` documents of the language
    hold. Part ``term`` has the ``top`` terms that the source uses more than its language
    does. Ranks start at 1, the greatest value first, equal ones by item.

    Null texts, languages and sources count as empty ones, repeated rows as so many
    documents. Sources without terms take part with equal shares. A language with one
    source has no pairs, an empty table gives no rows, and other columns are not read.
    """
    tallies = materialize(_tallies(docs, lang_col, source_col, text_col))
    of_term = tallies.filter("term is not null").groupBy("lang", "term")
    held = of_term.agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = materialize(held.filter(F.col("docs") >= min_documents).drop("docs"))  # counts: one entry a source

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    counts = kept.select("lang", "term", "lang_n", F.inline("counts"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = tallies.filter("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    groups = materialize(groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))))

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    usual = shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).filter("p > q")
    terms = _ranked(usual.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value")))
    return _ranked(_pairs(shares, groups)).union(terms.filter(F.col("rank") <= top))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The differences of every two sources of a language, summed over all of its terms."""
    sides = groups.select("lang", F.col("source").alias("a"), F.col("none").alias("none_a"), "terms").join(
        groups.select("lang", F.col("source").alias("b"), F.col("none").alias("none_b")), "lang"
    )
    pairs = sides.filter("a <> b")
    none_a, none_b, p, q = F.col("none_a"), F.col("none_b"), F.col("p"), F.col("q")
    neither = _gap(none_a, none_b)
    base = pairs.select("lang", "a", "b", (neither * F.col("terms")).alias("value"))
    # Terms of one side, as if the other side had none of them: equal shares differ alike.
    alike = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    of_a = pairs.join(alike.withColumnRenamed("source", "a"), ["lang", "a"]).select("lang", "a", "b", ((_gap(p, none_b) - neither) * F.col("n")).alias("value"))
    of_b = pairs.join(alike.toDF("lang", "b", "q", "n"), ["lang", "b"]).select("lang", "a", "b", ((_gap(none_a, q) - neither) * F.col("n")).alias("value"))
    # Terms of both sides: put right what the two sums above took for missing.
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("x"))
    both = by_term.select("lang", "x", F.inline("x")).toDF("lang", "x", "a", "p", "none_a").select("lang", "a", "p", "none_a", F.inline("x"))
    both = both.toDF("lang", "a", "p", "none_a", "b", "q", "none_b").filter("a <> b")
    of_both = both.select("lang", "a", "b", (_gap(p, q) - _gap(p, none_b) - _gap(none_a, q) + neither).alias("value"))
    summed = base.union(of_a).union(of_b).union(of_both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return summed.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")

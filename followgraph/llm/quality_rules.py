"""Quality rules for documents, learned as a decision list over text statistics.

:func:`text_statistics` measures every text with Spark expressions.
:func:`learn_rules` then covers the documents labelled as poor, one rule after another: a
rule grows by the threshold that gains most, is pruned on documents it has not seen, and
is kept if it stays precise there. Each step reads one small table of counts, so the
labelled documents never leave the executors. :func:`verdict` turns the rules into one
ordered conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

#: Size-independent measures that rules may test, from the fields of ``text_statistics``.
MEASURES: dict[str, str] = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``measure > threshold``, or ``measure <= threshold`` if not ``above``."""

    measure: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeats(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hash. Where some repeat, hashes are sorted with their
    positions, which brings equal windows together.
    """

    def covered(starts: Column) -> Column:
        lengths = F.transform(starts, lambda x, i: F.least(F.lit(3).cast("long"), F.get(starts, i + 1) - x))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x)

    def of_sorted(windows: Column) -> Column:
        repeated = F.filter(windows, lambda x, i: (x.hash == F.get(windows, i - 1).hash) | (x.hash == F.get(windows, i + 1).hash))
        return _with(F.sort_array(F.transform(repeated, lambda x: x.at)), covered)

    def of_hashes(hashes: Column) -> Column:
        windows = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        placed = F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(_with(F.sort_array(placed), of_sorted))

    return _with(F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2))), of_hashes)


def text_statistics(text: Column) -> Column:
    """Counts over a whole text as one struct of longs; a null text counts as empty.

    Words are separated by ASCII white space. ``n_dup_lines`` are lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in three-word windows that occur
    twice or more in the text.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def fields(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), _words_in_repeats(w).alias("n_repeat_words"))

    by_word = _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), fields)
    by_line = _with(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
    return _with(
        F.struct(by_word.alias("words"), by_line.alias("lines")),
        lambda s: F.struct(
            s.words.n_words.alias("n_words"),
            (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            (s.lines.n - s.lines.different).cast("long").alias("n_dup_lines"),
            s.words.n_repeat_words.alias("n_repeat_words"),
            s.lines.n.cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        ),
    )


def base_failed() -> Column:
    """Too short, or mostly repeated: fewer than 50 words, or over half of them in repeats."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _cut_points(rows: DataFrame, steps: int) -> dict[str, list[float]]:
    shares = [k / steps for k in range(1, steps)]
    found = rows.filter("poor").union(rows.filter("not poor")).groupBy("poor").agg(*[F.percentile_approx(m, shares, 10_000).alias(m) for m in MEASURES]).collect()
    return {m: sorted({float(x) for row in found for x in row[m] or []}) for m in MEASURES}


def _gain(p: int, n: int, before_p: int, before_n: int) -> float:
    return p * (log2(p / (p + n)) - log2(before_p / (before_p + before_n))) if p else 0.0


def _measured(rule: Rule) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & (F.col(c.measure) > c.threshold if c.above else F.col(c.measure) <= c.threshold)
    return out


def _bin(measure: str, cuts: list[float]) -> Column:
    """How many cut points lie below the measure."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(measure)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> Rule:
    """Add the threshold with the largest information gain until no good document is covered."""
    rule: Rule = ()
    while any(cuts.values()) and len(rule) < most:
        bins = [F.struct(F.lit(m).alias("measure"), _bin(m, cuts[m]).alias("bin")) for m in MEASURES if cuts[m]]
        counts = (
            rows.filter(_measured(rule)).select("poor", F.explode(F.array(*bins)).alias("b"))
            .groupBy("b.measure", "b.bin").agg(F.count_if("poor").alias("p"), F.count_if(~F.col("poor")).alias("n")).collect()
        )
        best: tuple[float, Condition | None, int] = (0.0, None, 0)
        for m in MEASURES:
            own = {r["bin"]: (r["p"], r["n"]) for r in counts if r["measure"] == m}
            all_p, all_n = (sum(x[i] for x in own.values()) for i in (0, 1))
            low_p = low_n = 0
            for k, cut in enumerate(cuts[m]):
                low_p, low_n = low_p + own.get(k, (0, 0))[0], low_n + own.get(k, (0, 0))[1]
                for above, p, n in ((False, low_p, low_n), (True, all_p - low_p, all_n - low_n)):
                    gain = _gain(p, n, all_p, all_n)
                    if gain > best[0]:
                        best = (gain, Condition(m, above, cut), n)
        if best[1] is None:
            break
        rule = (*rule, best[1])
        if best[2] == 0:
            break
    return rule


def learn_rules(
    labelled: DataFrame, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.97, min_covered: int = 5, steps: int = 32
) -> list[Rule]:
    """An ordered list of rules that find poor documents.

    ``labelled`` has the fields of :func:`text_statistics`, a ``doc_id`` and ``poor``
    (boolean; null rows are ignored). Two thirds of the rows grow rules, the rest prunes
    and tests them. A rule must be right for ``min_precision`` of the test rows it covers
    and cover ``min_covered`` poor rows in all. Without both kinds of labels the list is
    empty.
    """
    rows = materialize(
        labelled.filter("poor is not null").select(
            "poor", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_out"), *[F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]
        )
    )
    cuts = _cut_points(rows, steps)
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        rule = _grow(left.filter("not held_out"), cuts, max_conditions)
        if not rule:
            break
        prefixes = [rule[: k + 1] for k in range(len(rule))]
        tested = left.agg(
            *[F.count_if(_measured(r) & F.col("poor") & F.col("held_out")).alias(f"p{k}") for k, r in enumerate(prefixes)],
            *[F.count_if(_measured(r) & ~F.col("poor") & F.col("held_out")).alias(f"n{k}") for k, r in enumerate(prefixes)],
            *[F.count_if(_measured(r) & F.col("poor")).alias(f"all{k}") for k, r in enumerate(prefixes)],
        ).first()
        worth = [(tested[f"p{k}"] - tested[f"n{k}"]) / max(tested[f"p{k}"] + tested[f"n{k}"], 1) for k in range(len(rule))]
        k = max(range(len(rule)), key=lambda i: (worth[i], -i))
        p, n = tested[f"p{k}"], tested[f"n{k}"]
        if tested[f"all{k}"] < min_covered or p < min_precision * (p + n):
            break
        rules.append(prefixes[k])
        left = left.filter(~_measured(prefixes[k]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is kept: the first rule that matches rejects it."""
    out = F.when(base_failed(), F.lit(False))
    for rule in rules:
        matches = F.lit(True)
        for condition in rule:
            matches = matches & condition.expression()
        out = out.when(matches, F.lit(False))
    return out.otherwise(F.lit(True))


def learn_from_labels(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from ``measured`` (``doc_id`` and text statistics) and ``labels(doc_id, quality)``; quality 0 is poor."""
    return learn_rules(measured.join(labels.select("doc_id", (F.col("quality") == 0).alias("poor")), "doc_id"))


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null texts count as empty and fail; repeated rows are rated alike. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    measured = materialize(docs.select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*"))
    return measured.withColumns({"base_failed": base_failed(), "kept": verdict(learn_from_labels(measured, labels))})


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the learned rules keep, with all their columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    texts = docs.toDF(*names).withColumn("s", text_statistics(F.col(names[docs.columns.index("text")])))
    measured = materialize(texts)
    rules = learn_from_labels(measured.select(F.col(names[docs.columns.index("doc_id")]).alias("doc_id"), "s.*"), labels)
    kept = measured.select("*", "s.*").filter(verdict(rules))
    return kept.select(*names).toDF(*docs.columns)

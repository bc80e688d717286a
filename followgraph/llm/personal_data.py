r"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks (:func:`checked_spans`) find what is written in full. A skip-chain
conditional random field adds mentions that patterns miss, such as a phone number that is
repeated without its country code. Its nodes are the words that hold a digit or an ``@``;
all others carry no personal data of these kinds. Neighbouring nodes are linked, and so
are distant ones that repeat the same characters, or a phone number but for its country
code. Loopy message passing over these links gives each node its label, with the words
inside checked spans held fixed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from followgraph.llm.rowwise import with_text_result

KINDS = ("email", "ip", "card", "phone")
PHONE_KIND = KINDS.index("phone")
OTHER = len(KINDS)
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
MARKED = re.compile(r"[0-9@]")
SPACES = re.compile(r"\s")
EDGE = "\"'()[]{}<>,;:.!?"

Span = tuple[int, int, int]  # start, end, number of the kind

_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("stop", IntegerType()), StructField("checked", BooleanType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("checked", pa.bool_())]))


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def checked_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns match, leftmost first and without overlap in a kind: spans that pass their check, and others."""
    good: list[Span] = []
    bad: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            good.append((start, domain.end(), 0))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        (good if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")) else bad).append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        (good if 12 <= len(digits) <= 19 and passes_luhn(digits) else bad).append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text) if "+" in text else ():
        (good if 9 <= sum(c.isdigit() for c in m[0]) <= 15 else bad).append((m.start(), m.end(), 3))
    return sorted(good, key=lambda s: (s[0], s[2])), bad


@dataclass
class Nodes:
    """The marked words of some texts: where they are, what they look like and how they are linked."""

    places: list[tuple[int, int, int]]  # text, start, end
    features: np.ndarray  # nodes x features
    links: np.ndarray  # links x (node, node, 0 for neighbours, 1 for repeats or 2 for repeats of a checked mention)
    known: np.ndarray  # the label that checked spans give, or -1


def _shape(word: str) -> list[float]:
    digits, letters = sum(c.isdigit() for c in word), sum(c.isalpha() for c in word)
    counts = [digits == 0, 0 < digits < 4, 4 <= digits < 7, 7 <= digits < 12, 12 <= digits < 20, digits >= 20]
    return [1, *counts, letters > 0, letters > digits, "@" in word, word.count(".") == 3, 0 < word.count(".") < 3, "-" in word, "=" in word, word[:1] == "+", word[:1] == "("]


N_FEATURES = len(_shape(""))


def _without_country_code(phone: str) -> set[str]:
    """The digits of an international number as written within its country, with and without a leading zero."""
    digits = "".join(c for c in phone if c in "0123456789")
    code = COUNTRY_CODE.match(digits)
    return {digits[code.end() :], "0" + digits[code.end() :]} if code else set()


def read_nodes(texts: list[str], spans: list[tuple[list[Span], list[Span]]]) -> Nodes:
    """Nodes of all texts. Links never leave a text; repeats link each mention to the one before it and to a checked one."""
    places, features, links, known = [], [], [], []
    for i, text in enumerate(texts):
        last: dict[str, int] = {}
        mentions: dict[str, list[int]] = defaultdict(list)
        linked: set[tuple[int, int]] = set()
        end = before = -1
        good = spans[i][0]
        first = 0
        for m in MARKED.finditer(text):
            if m.start() < end:
                continue
            start = m.start()
            while start > max(end, 0) and not text[start - 1].isspace():
                start -= 1
            space = SPACES.search(text, m.end())
            end = space.start() if space else len(text)
            word = text[start:end]
            a = start + len(word) - len(word.lstrip(EDGE.replace("(", "")))
            z = end - (len(word) - len(word.rstrip(EDGE.replace(")", ""))))
            while first < len(good) and max(g[1] for g in good[first : first + 1]) <= a:
                first += 1
            span = next((g for g in good[first : first + 8] if g[0] < z and g[1] > a), (0, 0, -1))
            node = len(places)
            if before >= 0 and start - places[-1][2] < 4:
                links.append((node - 1, node, 0))
            whole = "".join(c for c in word if c.isalnum()).lower()
            local = "".join(c for c in word.partition("@")[0] if c.isalnum()).lower()
            for key in {whole, local}:
                if len(key) >= 5:
                    if key in last:
                        links.append((last[key], node, 1))
                        linked.add((last[key], node))
                    last[key] = node
                    mentions[key].append(node)
            if span[2] == PHONE_KIND and span[0] >= start:
                for key in _without_country_code(text[span[0] : span[1]]):
                    mentions[key].append(node)
            places.append((i, a, max(z, a)))
            features.append(_shape(word))
            known.append(span[2])
            before = node
        for nodes in mentions.values():
            checked = next((n for n in nodes if known[n] >= 0), None)
            for n in nodes if checked is not None else ():
                pair = (min(n, checked), max(n, checked))
                if known[n] < 0 and pair not in linked:
                    links.append((*pair, 2))
                    linked.add(pair)
    return Nodes(places, np.array(features, float).reshape(-1, N_FEATURES), np.array(links, int).reshape(-1, 3), np.array(known, int))


@dataclass
class SkipChainField:
    """Potentials of words by shape and of the two sorts of links."""

    words: np.ndarray  # features x labels
    links: np.ndarray  # 2 x labels x labels

    def marginals(self, nodes: Nodes, settled: float = 1e-4) -> np.ndarray:
        """Label probabilities of all nodes by loopy sum-product message passing with damping.

        Each text goes on until none of its messages moves by more than ``settled``. Damping
        grows every 100 rounds, so that messages that swing to and fro come to rest too.
        """
        own = nodes.features @ self.words
        fixed = nodes.known >= 0
        own[fixed] = np.where(np.arange(OTHER + 1) == nodes.known[fixed, None], 0.0, -30.0)
        source = np.concatenate([nodes.links[:, 0], nodes.links[:, 1]])
        target = np.concatenate([nodes.links[:, 1], nodes.links[:, 0]])
        potentials = self.links[np.minimum(nodes.links[:, 2], 1)]
        pair = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(source) // 2)
        text = np.array([p[0] for p in nodes.places], int)[source]
        messages = np.zeros((len(source), OTHER + 1))
        live, rounds = np.arange(len(source)), 0
        while len(live):
            total = own.copy()
            np.add.at(total, target[live], messages[live])
            sent = np.logaddexp.reduce((total[source[live]] - messages[back[live]])[:, :, None] + pair[live], axis=1)
            step = 0.5 ** (1 + rounds // 100) * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True) - messages[live])
            messages[live] += step
            moving = np.zeros(text.max() + 1, bool)
            moving[text[live[np.abs(step).max(axis=1) > settled]]] = True
            live, rounds = live[moving[text[live]]], rounds + 1
        np.add.at(own, target, messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True)) if len(own) else own


def train_field(texts: list[str], steps: int = 300, rate: float = 0.5, penalty: float = 1e-3) -> SkipChainField:
    """Fit the potentials by pseudo-likelihood, with checked spans as labels and all other words as non-personal.

    Unchecked words that repeat a checked mention are left out with their links, as their label is
    not known: taken as non-personal, they would teach that repeats differ. All labels share one
    weight for agreeing with a repeat, so kinds that are seldom repeated in full have it too.
    """
    nodes = read_nodes(texts, [checked_spans(t) for t in texts])
    labels = np.where(nodes.known < 0, OTHER, nodes.known)
    field = SkipChainField(np.zeros((N_FEATURES, OTHER + 1)), np.tile(np.eye(OTHER + 1), (2, 1, 1)))
    if not len(labels):
        return field
    checked = nodes.known >= 0
    one, other, sort = nodes.links.T
    mixed = (sort > 0) & (checked[one] != checked[other])
    unsure = np.zeros(len(labels), bool)
    unsure[np.concatenate([one[mixed], other[mixed]])] = True
    unsure &= ~checked
    a, b, sort = nodes.links[~unsure[one] & ~unsure[other]].T
    truth = np.eye(OTHER + 1)[labels]
    for _ in range(steps):
        score = nodes.features @ field.words
        np.add.at(score, b, field.links[sort, labels[a]])
        np.add.at(score, a, field.links[sort, :, labels[b]])
        error = truth - np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True))
        error[unsure] = 0
        field.words += rate * (nodes.features.T @ error / len(labels) - penalty * field.words)
        slope = np.zeros_like(field.links)
        np.add.at(slope, (sort, labels[a]), error[b])
        np.add.at(slope.transpose(0, 2, 1), (sort, labels[b]), error[a])
        slope[1] = np.eye(OTHER + 1) * np.trace(slope[1])
        field.links += rate * (slope / len(labels) - penalty * field.links)
    return field


def find_spans(texts: list[str], field: SkipChainField, least: float) -> list[list[dict[str, object]]]:
    """Checked spans, and words that the field gives a kind with probability ``least`` or more."""
    checked = [checked_spans(t) for t in texts]
    nodes = read_nodes(texts, checked)
    chance = field.marginals(nodes)
    found = [[(a, z, k, True) for a, z, k in good] for good, _ in checked]
    sure = (nodes.known < 0) & (chance[:, :OTHER].max(axis=1, initial=0) >= least) if len(chance) else []
    for n in np.flatnonzero(sure):
        (i, a, z), kind = nodes.places[n], int(chance[n, :OTHER].argmax())
        if a < z and not any(k == kind and s < z and e > a for s, e, k in checked[i][1]):
            found[i].append((a, z, kind, False))
    return [[{"kind": KINDS[k], "start": a, "stop": z, "checked": c} for a, z, k, c in sorted(f, key=lambda s: (s[0], s[2]))] for f in found]


def _finder(field: SkipChainField, least: float) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array(find_spans([t or "" for t in texts.to_pylist()], field, least), _ARROW_SPANS)


def train_on(docs: DataFrame, text_col: str = "text", sample: int = 3000, longest: int = 20_000) -> SkipChainField:
    """A field fitted on up to ``sample`` texts with marked words, of at most ``longest`` characters each."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest))
    hashed = texts.select("text", F.xxhash64("text").alias("h"))
    share = min(1.0, 1.5 * sample / max(hashed.count(), 1))
    chosen = hashed.filter(F.pmod("h", F.lit(1 << 30)) <= int(share * (1 << 30))).distinct().orderBy("h").limit(sample)
    return train_field([r.text for r in chosen.collect()])


def with_personal_data(docs: DataFrame, name: str, text_col: str = "text", field: SkipChainField | None = None, least: float = 0.6) -> DataFrame:
    """``docs`` with a last column ``name``: the personal data in each text, in order of position.

    The column is ``array<struct<kind, start, stop, checked>>`` in code points, ``stop``
    exclusive; ``checked`` tells pattern matches from what the field added. Null and
    empty texts have none; rows are kept as they are. Without a ``field`` one is trained
    on ``docs``.
    """
    return with_text_result(docs, text_col, name, _SPANS, partial(_finder, field or train_on(docs, text_col), least))


def _masked(row: tuple[str | None, list[dict[str, object]]]) -> str | None:
    text, spans = row
    out, done = [], 0
    for s in spans:
        if s["start"] >= done:
            out += [text[done : s["start"]], f"<{s['kind']}>"]
        done = max(done, s["stop"])
    return text if text is None else "".join([*out, text[done:]])


def _masker(field: SkipChainField, least: float) -> Callable[[pa.Array], pa.Array]:
    def of_texts(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        return pa.array(map(_masked, zip(values, find_spans([t or "" for t in values], field, least), strict=True)), pa.string())

    return of_texts


def mask_personal_data(docs: DataFrame, text_col: str = "text", least: float = 0.6) -> DataFrame:
    """``docs`` with every piece of personal data in ``text_col`` replaced by its kind, as in ``<email>``."""
    masked = with_text_result(docs, text_col, text_col, StringType(), partial(_masker, train_on(docs, text_col), least))
    names = [f"c{i}" for i in range(len(masked.columns))]
    order = [names[-1] if c == text_col else n for c, n in zip(docs.columns, names, strict=False)]
    return masked.toDF(*names).select(*order).toDF(*docs.columns)

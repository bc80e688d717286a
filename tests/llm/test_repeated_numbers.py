"""What the skip-chain field finds beyond patterns, on made-up letters that repeat numbers in part."""

import random

import pytest

from followgraph.llm import personal_data

FILLER = "we met the team again and spoke about plans for spring while rain fell over town".split()


def letter(rng):
    """A made-up letter and its personal data: a number in full, the same without its country code, and an address.

    Order numbers look like phone numbers without a country code, and come twice as well.
    """
    area, first, last = rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)
    order = f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    parts = [(f"+1 {area}-{first}-{last}", True), (f"user{last}@example.org", True), (order, False), (order, False), (str(rng.randint(1900, 2030)), False)]
    parts += [(rng.choice([f"{area}-{first}-{last}", f"({area}){first}-{last}", f"{area}{first}{last}"]), True) for _ in range(rng.randint(0, 3))]
    rng.shuffle(parts)
    text, truth = "", set()
    for part, personal in parts:
        text += " ".join(rng.choices(FILLER, k=rng.randint(3, 12))) + " "
        if personal:
            truth.add((len(text), len(text) + len(part)))
        text += part + " "
    return text, truth


def precision_and_recall(found, truth):
    right = sum(len(f & t) for f, t in zip(found, truth, strict=True))
    return right / max(sum(map(len, found)), 1), right / sum(map(len, truth))


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(21)
    field = personal_data.train_field([letter(rng)[0] for _ in range(500)])
    texts, truth = zip(*(letter(rng) for _ in range(500)), strict=True)
    all_spans = personal_data.find_spans(list(texts), field, 0.6)
    patterns = [{(s["start"], s["stop"]) for s in spans if s["checked"]} for spans in all_spans]
    with_field = [{(s["start"], s["stop"]) for s in spans} for spans in all_spans]
    return precision_and_recall(patterns, truth), precision_and_recall(with_field, truth)


def test_field_finds_numbers_that_patterns_miss(scores):
    (pattern_precision, pattern_recall), (precision, recall) = scores
    assert pattern_precision == 1 and pattern_recall < 0.65
    assert recall > 0.95 and precision > 0.95

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from followgraph.llm import  personal_data, repeated_text, simhash_groups

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefgé") for _ in range(RNG.randint(1, 7))) for _ in range(400)]


def words(n, rng=RNG):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(3, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + width]).encode(), 42) for i in range(len(found) - width + 1)] if found else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_thresholds_cover_all_pairs():
    rng = np.random.default_rng(1)
    bits = rng.random((5000, 64)) < 0.5
    for n in (5000, 10**7, 10**10):
        plan = simhash_groups.allocate_thresholds((bits.T.astype(float) @ bits) * n / 5000, n, 3)
        assert sorted(b for group, _ in plan for b in group) == list(range(64))
        assert sum(t + 1 for _, t in plan) == 4  # three changed bits can't exceed every threshold


def test_factor_lengths_match_brute_force():
    rng = np.random.default_rng(4)
    for n, letters in ((1, 1), (60, 1), (90, 2), (300, 3)):
        text = rng.integers(0, letters, n).astype(np.uint8).tobytes() + bytes([255, 0, 0])

        def common(a, b, text=text):
            return next((k for k in range(len(text) - max(a, b)) if text[a + k] != text[b + k]), len(text) - max(a, b))

        starts = np.arange(0, len(text), 1 + n % 4)
        earlier, later = repeated_text.longest_factors(np.frombuffer(text, np.uint8), starts, np.full(len(starts), len(text)))
        assert earlier.tolist() == [max((common(a, b) for b in starts if b < a), default=0) for a in starts]
        assert later.tolist() == [max((common(a, b) for b in starts if b > a), default=0) for a in starts]


def test_personal_data():
    # Made-up addresses and numbers.
    text = "a@b.com_x@d.org q@w 1.2.3.4.5.6.7.8 999.1.1.1 +1 (988) 555-2485, 4111 1111 1111 1111; 4111111111111112 é.a@b-.c"
    found = [(personal_data.KINDS[k], text[a:z]) for a, z, k in personal_data.checked_spans(text)[0]]
    assert found == [("email", "a@b.com"), ("email", "_x@d.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (988) 555-2485"), ("card", "4111 1111 1111 1111"), ("email", ".a@b-.c")]
    rng = random.Random(8)
    train = [f"{words(9, rng)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {words(5, rng)} in {rng.randint(1900, 2030)} mail x{i}@y.org" for i in range(300)]
    field = personal_data.train_field(train)
    repeat = "Call +1 (988) 555-2485 today. Again: 555-2485 by 1999."
    spans = personal_data.find_spans([repeat, "nothing in 1999"], field, 0.6)
    assert [repeat[s["start"] : s["stop"]] for s in spans[0]] == ["+1 (988) 555-2485", "555-2485"]
    assert spans[1] == []


def test_labels_reach_all_repeats_of_a_checked_number():
    # Made-up numbers. By itself this field leans to non-personal for every word; only links say otherwise.
    alone = np.zeros((personal_data.N_FEATURES, personal_data.OTHER + 1))
    alone[0, personal_data.OTHER] = 0.3
    field = personal_data.SkipChainField(alone, np.tile(4 * np.eye(personal_data.OTHER + 1), (2, 1, 1)))
    for full, short in (("+1-988-555-2485", "1-988-555-2485"), ("+1-988-555-2485", "988-555-2485"), ("+1 (988) 555-2485", "988-555-2485")):
        written = [short] * 40 + [full] + [short] * 40
        text = " and then ".join(written)
        assert [text[s["start"] : s["stop"]] for s in personal_data.find_spans([text, short], field, 0.6)[0]] == written
        assert personal_data.find_spans([short], field, 0.6) == [[]]

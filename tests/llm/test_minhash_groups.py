import random
from itertools import combinations

import numpy as np
import pytest

from followgraph.llm import minhash_groups

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdéÉK") for _ in range(RNG.randint(1, 6))) for _ in range(900)]


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    k = min(width, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


def roots(n, links):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


@pytest.mark.parametrize("size", [3, 40, 2000])
def test_signatures_agree_as_often_as_sets_are_similar(size):
    rng, agree = np.random.default_rng(size), []
    for _ in range(60):
        both = np.unique(rng.integers(0, 2**64, size, np.uint64))
        a, b = np.append(both, rng.integers(0, 2**64, size, np.uint64)), both  # half of a's elements are also b's
        agree.append((minhash_groups.signature(np.sort(a)) == minhash_groups.signature(b)).mean())
    assert abs(np.mean(agree) - 0.5) < 0.06


def test_blocks_find_all_links_between_groups():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 60)).astype(np.uint64)) for _ in range(80)]
    groups, sides = rng.integers(0, 9, 80), rng.integers(0, 2, 80)
    for some in (sides, np.zeros(80, int)):
        alike = {
            frozenset((i, j))
            for i, j in combinations(range(80), 2)
            if groups[i] != groups[j] and (some[i] != some[j] or not some.any()) and 2 * len(np.intersect1d(sets[i], sets[j])) >= len(np.union1d(sets[i], sets[j]))
        }
        assert {frozenset(p) for p in minhash_groups.links_in_block(groups, some, sets, 50)} == alike
        assert alike

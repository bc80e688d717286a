"""Small graphs that separate the four triangle semantics, with brute-force evaluators."""

from itertools import product

COMPLETE3 = [(a, b) for a in range(1, 4) for b in range(1, 4) if a != b]
COMPLETE4 = [(a, b) for a in range(1, 5) for b in range(1, 5) if a != b]

SMALL_GRAPHS = {
    "cycle": [(1, 2), (2, 3), (3, 1)],
    "feed_forward": [(1, 2), (2, 3), (1, 3)],
    "mutual": [(1, 2), (2, 1)],
    "complete3": COMPLETE3,
    "complete4": COMPLETE4,
    "shared_edge": [(1, 2), (2, 3), (3, 1), (2, 4), (4, 1)],
    "duplicate": [(1, 2), (1, 2), (2, 3), (3, 1)],
    "self_loop": [(1, 1), (1, 2), (2, 1)],
    "boundary": [(1, 2), (2, 10), (10, 1)],
    "empty": [],
    "loops_and_mutuals": [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 3), (1, 3), (3, 2)],
    "hub": [(v, 12) for v in range(20, 40)] + [(12, v) for v in range(20, 30)] + [(v, v + 1) for v in range(20, 39)],
}


def capped(edges, max_id, strict=False):
    if max_id is None:
        return list(edges)
    if strict:
        return [(s, d) for s, d in edges if s < max_id and d < max_id]
    return [(s, d) for s, d in edges if s <= max_id and d <= max_id]


def bag_matches(edges):
    n = 0
    for a, b, c in product(edges, repeat=3):
        if a[1] == b[0] and b[1] == c[0] and c[1] == a[0]:
            n += 1
    return n


def adjacency_matches(edges):
    d = set(edges)
    verts = {v for e in edges for v in e}
    n = 0
    for x, y in edges:
        for z in verts:
            if (y, z) in d and (z, x) in d:
                n += 1
    return n


def support(edges):
    d = set(edges)
    verts = {v for e in edges for v in e}
    return [sum(1 for c in verts if (u, c) in d and (c, f) in d) for f, u in edges]


def closing_matches(edges):
    d = set(edges)
    verts = {v for e in edges for v in e}
    return sum(1 for z, x in edges if any((x, y) in d and (y, z) in d for y in verts))


def shortcut_matches(edges):
    last = {}
    for s, d in edges:
        last[s] = d
    pairs = set()
    for x, y in edges:
        if y in last and x in last and last[y] == last[x]:
            pairs.add((x, last[y]))
    return len(pairs)


def closed_walks(edges):
    out = []
    for a, b, c in product(edges, repeat=3):
        if a[1] == b[0] and b[1] == c[0] and c[1] == a[0]:
            out.append((a[0], a[1], b[1]))
    return sorted(out)


def two_hop(edges):
    return sorted((a[0], a[1], b[1]) for a in edges for b in edges if a[1] == b[0])

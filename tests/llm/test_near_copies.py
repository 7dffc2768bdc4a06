"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from inboxlens.llm.near_copies import bitmaps, near_copies


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(s), least[group[i]]) for i, s in enumerate(sets))


def test_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for n in (1, 63, 64, 65, 1000):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        for changed in (0, 1, n // 10, n):
            b = np.unique(np.concatenate([a[changed:], rng.integers(0, 2**63, changed).astype(np.uint64)]))
            bits, starts = bitmaps(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            apart = int(np.bitwise_count((bits[:starts[1]] ^ bits[starts[1]:]).view(np.uint64)).sum())
            assert apart <= len(np.setxor1d(a, b)) and (apart > 0 or not changed or n == 1)


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)] + ["The", "of"] * 300
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows = []
    for family in range(25):
        body = text(rng.randint(8, 120))
        for _ in range(rng.randint(1, 40)):
            copy = list(body)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
        step = list(body)  # a chain: each copy is near the one before, the ends are not alike
        for _ in range(12):
            step[rng.randrange(len(step))] = rng.choice(vocabulary)
            rows.append(" ".join(step))
    rows += ["", None, "one", "One", "one two", "two one", "a b c"]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 10))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, key string, n int")
    for size, percent in ((3, 90), (5, 80)):
        found = sorted(tuple(r) for r in near_copies(docs, size, percent).collect())
        assert found == brute_force(rows, size, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "x " * 100_000), (3, "X x x " * 9)],
                                 "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in near_copies(docs, 3, 90).collect())
    assert found == [("1", 2, 1), ("1", 2, 1), ("2", 1, 2), ("3", 1, 2), ("None", 2, None)]
    assert near_copies(docs.limit(0)).count() == 0

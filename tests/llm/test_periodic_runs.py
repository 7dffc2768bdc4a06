"""Runs against a brute-force search, alone and within texts."""

from __future__ import annotations

import random

from inboxlens.llm.periodic_runs import periodic_runs, run_summary, runs


def brute_force(words, shortest=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(2 * q, shortest):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def sequences():
    rng = random.Random(11)
    for n in range(200):
        yield [rng.randrange(1 + n % 4) for _ in range(rng.randint(0, 60))]
    for _ in range(100):  # repeated groups with a changed word here and there
        part = [rng.randrange(30) for _ in range(rng.randint(1, 15))]
        whole = [rng.randrange(30) for _ in range(10)] + part * rng.randint(2, 7) + part[:rng.randint(0, len(part))]
        if rng.random() < 0.5:
            whole[rng.randrange(len(whole))] = 99
        yield whole * rng.randint(1, 2)


def test_runs_match_brute_force():
    for sequence in sequences():
        assert runs(sequence) == brute_force(sequence), sequence
        assert runs(sequence, shortest=4) == brute_force(sequence, 4)


def test_texts_match_brute_force(spark):
    rng = random.Random(12)
    texts = [" \n".join(f"w{x}" for x in s) + " " * rng.randint(0, 1) for s in sequences()]
    texts += [None, "", "  ", "La la " * 6, "É " * 3000, " ".join(f"u{i}" for i in range(5000)), "x" * 100_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a b " * 9, ""), (0, "a b " * 9, ""), (0, "a b " * 9, "")]
    out = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        found, gone = brute_force(words), set()
        for start, length, period in found:
            gone |= set(range(start + period, start + length))
        want.append((repr(i), found, b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    assert sorted((repr(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in out) == sorted(want)


def test_summary_takes_the_longest_then_the_first_run(spark):
    text = "a b " * 7 + "x y z " + "c d " * 7 + "q " + "e " * 13
    rows = spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    first, *others = run_summary(periodic_runs(rows)).orderBy("doc_id").collect()
    assert first[1:6] == (3, 0, 14, 2, 7000)
    assert [r[1:6] for r in others] == [(0, None, None, None, None)] * 2
    assert others[0].runs_sha256 == others[1].runs_sha256 and others[0].collapsed_sha256 != others[1].collapsed_sha256
    assert run_summary(periodic_runs(rows.limit(0))).count() == 0

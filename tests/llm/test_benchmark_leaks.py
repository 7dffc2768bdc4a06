"""Planted test items, whole and edited, are found and clean documents are not."""

from __future__ import annotations

import random

import numpy as np

from inboxlens.llm.benchmark_leaks import alignment, benchmark_leaks

LETTERS = "abcdefghij"


def sentence(rng, n):
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def edited(rng, words, share):
    """The words with some of them changed, dropped or doubled."""
    out = []
    for w in words:
        kind = rng.choice(["change", "drop", "add"]) if rng.random() < share else ""
        out += {"change": ["zz" + w], "drop": [], "add": [w, "yy"]}.get(kind, [w])
    return out


def test_finds_whole_and_edited_items(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (4, 15, 30, 60, 200)]
    docs, planted = [], set()
    for i in range(300):
        body = sentence(rng, rng.randint(0, 400))
        if i % 3 == 0:
            item = rng.randrange(1, len(items))
            copy = items[item] if i % 2 or item == 1 else edited(rng, items[item], 0.08)
            at = rng.randint(0, len(body))
            body[at:at] = [copy[0].upper() + ","] + copy[1:]
            planted.add((i, item))
        docs.append((i, " ".join(body), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, " ".join(sentence(rng, 300_000)), "x"),
             (None, " ".join(items[2]), "x"), (1003, " ".join(items[0]), "x")]
    planted |= {(None, 2), (1003, 0)}
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, ""), (0, " ".join(items[0]))],
                                  "item_id long, text string")
    for chars in (10_000_000, 500):  # all items at once, and in several blocks
        found = benchmark_leaks(docs, bench, block_chars=chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == planted
        assert len(found) == len(planted)


def test_finds_the_only_copy_with_every_eighth_word_changed(spark):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (20, 38, 59, 100)]
    copies = [["zz" + w if k % 8 == 7 else w for k, w in enumerate(item)] for item in items]
    docs = spark.createDataFrame([(i, " ".join(sentence(rng, 50) + copy + sentence(rng, 50))) for i, copy in enumerate(copies)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()) == [(i, i) for i in range(4)]


def test_finds_what_aligning_all_pairs_finds(spark):
    """Copies with words added after every few, changed or missing ones, and short items, at both sides of the limit."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice(LETTERS) for _ in range(3)) for _ in range(60)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(n) for n in (1, 2, 3, 5, 8, 13, 21, 34, 55)]
    docs = []
    for i in range(400):
        copy = list(rng.choice(items))
        if i % 4 == 0:
            step = rng.randint(1, 6)
            copy = [x for k, w in enumerate(copy) for x in ([w, "new"] if k % step == 0 else [w])]
        elif i % 4 == 1:
            copy = edited(rng, copy, rng.choice([0.05, 0.15, 0.25]))
        docs.append((i, text(rng.randint(0, 60)) + copy + text(rng.randint(0, 60))))
    hashed = lambda ws: np.array([hash(w) for w in ws])
    want = {(d, i): score for d, doc in docs for i, item in enumerate(items)
            if (score := alignment(hashed(item), hashed(doc))) >= 0.8 - 1e-9}
    found = benchmark_leaks(spark.createDataFrame([(d, " ".join(w)) for d, w in docs], "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert len({i for _, i in want}) == len(items) and len(want) < len(docs) * len(items) / 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_leaks(docs, bench).count() == 1
    assert benchmark_leaks(docs.limit(0), bench).count() == 0
    assert benchmark_leaks(docs, bench.limit(0)).count() == 0

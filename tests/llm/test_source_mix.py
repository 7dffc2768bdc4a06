"""Source targets against a step-by-step resharing, and the words taken against the targets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from inboxlens.llm.source_mix import mix_sources


def reshared(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight; hold sources above their limit there and share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, total = {}, sum(sizes.values())
    while len(target) < len(sizes):
        free = [s for s in order if s not in target]
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        above = [s for s in free if level * weight[s] >= most * sizes[s]]
        target |= {s: most * sizes[s] for s in above} if above else {s: level * weight[s] for s in free}
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (i % 50 + 1), "abcde"[i % 5] if i % 5 != 2 or i % 3 == 0 else "a") for i in range(3000)]
    rows += [(5000 + i, "x y", "tiny") for i in range(3)]
    rows += [(6000, None, "none"), (6001, "", "none"), (6002, "a\tb\nc", None), (6002, "a\tb\nc", None), (None, "q", "b"),
             (6003, "z " * 100_000, "long")]
    docs = spark.createDataFrame([(i, t, s, 0) for i, t, s in rows], "doc_id long, text string, source string, size int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] * 2, "doc_id long, quality int")
    out = mix_sources(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.taken) for r in out) == sorted(
        (r.doc_id or 0, r.taken) for r in mix_sources(docs, labels).collect())
    assert len(out) == len(rows)

    sizes, source = defaultdict(int), {}
    for i, text, name in rows:
        sizes[name] += len((text or "").split())
        source[i] = name
    want, taken = reshared(sizes), defaultdict(int)
    for r in out:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_better_documents_are_taken_more_often(spark):
    docs = spark.createDataFrame([(i, "a b", "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, i // 2 % 2) for i in range(4000)], "doc_id long, quality int")
    taken = [0, 0]
    for r in mix_sources(docs, labels, weights=(1, 3)).filter("target < source_size").collect():
        taken[r.doc_id // 2 % 2] += r.taken
    assert taken[1] > 1.5 * taken[0]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_rows_with_one_id_are_taken_alike_in_any_order(spark):
    rows = [(7, "a " * n, "en", "s") for n in (1, 9, 9, 30, 4)] + [(i, "b " * 40, "en", "t") for i in range(20)]
    schema = "doc_id long, text string, lang string, source string"
    first, again = (sorted(tuple(r) for r in mix_sources(spark.createDataFrame(order, schema).repartition(parts)).collect())
                    for order, parts in ((rows, 1), (rows[::-1], 5)))
    assert first == again

"""Counts and base scores against brute force; the class model must beat them on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.llm.class_model import best_classes, score_texts


def test_scores(spark):
    # Made-up text in which kinds of words alternate: a word's kind tells the next one's.
    rng = random.Random(1)
    kinds = [[f"{a}{i}{'xyz'[k]}" for i in range(150)] for k, a in enumerate("pqr")]
    rows = []
    for i in range(600):
        start = rng.randrange(3)
        rows.append((i, " ".join(rng.choice(kinds[(start + j) % 3]) for j in range(rng.randint(0, 80)))))
    rows += [(1000, None), (1001, ""), (1002, "P1x  unseen\tword"), (1002, "P1x  unseen\tword"), (None, "p2x"),
             (1004, "é " * 100_000)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n_tokens int, token string")
    teaches = F.col("doc_id") % 4 != 2
    count = Counter()
    cut = lambda text: (text or "").lower().split() + [None]
    for i, text in rows:
        if i is not None and i % 4 != 2:
            count.update(cut(text))
    total, distinct = sum(count.values()), len(count)
    want = Counter((i, len(cut(t)), sum(count[w] > 0 for w in cut(t)),
                    round(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in cut(t)), 4)) for i, t in rows)
    for head in (1 << 18, 100):  # all counts in memory, and most of them joined
        out = score_texts(docs, teaches, head=head, clustered=90).collect()
        assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in out) == want
        assert {r.train_tokens for r in out} == {total}
        held_out = [r for r in out if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 4 == 2]
        if head > 1000:
            assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_words_outside_the_first_clustering_get_classes_from_their_neighbours(spark):
    # Made-up text in which kinds of words alternate, while all words end alike.
    rng = random.Random(4)
    kinds = [[f"{a}{i}xx" for i in range(150)] for a in "pqr"]
    rows = [(i, " ".join(kinds[(i + j) % 3][int(150 * rng.random() ** 2)] for j in range(80))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for head in (1 << 18, 100):
        held_out = score_texts(docs, F.col("doc_id") % 4 != 2, head=head, clustered=90).filter("doc_id % 4 = 2").collect()
        assert sum(r.score for r in held_out) > 0.85 * sum(r.base_score for r in held_out)


def test_best_class_makes_the_training_text_most_probable():
    rng = np.random.default_rng(6)
    pairs = rng.poisson(3, (12, 12)).astype(float)
    pairs += np.diag(pairs.sum(axis=1).max() + 10 - pairs.sum(axis=1))
    pairs = (pairs + pairs.T) / 2  # each word is followed as often as it follows
    of = np.arange(12) % 4
    entropy = lambda x: (x * np.log(np.maximum(x, 1))).sum()

    def fit(of):
        member = np.eye(4)[of]
        return entropy(member.T @ pairs @ member) - 2 * entropy(member.T @ pairs.sum(axis=0))

    member, own = np.eye(4)[of], np.diag(pairs)
    after, ahead = (pairs - np.diag(own)) @ member, (pairs - np.diag(own)).T @ member
    moved = [[fit(np.where(np.arange(12) == word, kind, of)) for kind in range(4)] for word in range(12)]
    assert best_classes(member.T @ pairs @ member, of, after, ahead, own).tolist() == np.argmax(moved, axis=1).tolist()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0

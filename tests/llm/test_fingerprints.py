"""Fingerprints: the window minima by brute force, and the guarantee on shared passages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from inboxlens.llm.fingerprints import GRAM, WINDOW, add_fingerprints, as_text, fingerprint, likeness, text_words


def made_up(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n))


def marks_of(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", fingerprint(F.col("text"), **options).alias("marks")).collect()
    return [[(m.hash, m.place) for m in r.marks] for r in sorted(rows)]


def test_least_of_every_window_rightmost_of_equals(spark):
    rng = random.Random(3)
    texts = [made_up(rng, n, "ab") for n in (1, 3, 5, 6, 8, 9, 40, 300)] + ["a " * 50]
    every = marks_of(spark, texts, window=1)  # all hashes
    for hashes, chosen in zip(every, marks_of(spark, texts)):
        hashes = [h for h, _ in hashes]
        want = []
        for i in range(max(len(hashes) - WINDOW, 0) + 1):
            part = hashes[i:i + WINDOW]
            place = i + max(j for j, h in enumerate(part) if h == min(part))
            if (hashes[place], place) not in want:
                want.append((hashes[place], place))
        assert chosen == want


def test_a_shared_passage_of_the_guaranteed_length_is_found(spark):
    rng = random.Random(4)
    pairs = []
    for _ in range(60):
        shared = made_up(rng, GRAM + WINDOW - 1)
        pairs += [f"{made_up(rng, rng.randint(0, 30))} {shared} {made_up(rng, rng.randint(0, 30))}" for _ in range(2)]
    marks = marks_of(spark, pairs)
    for left, right in zip(marks[::2], marks[1::2]):
        assert {h for h, _ in left} & {h for h, _ in right}


def test_odd_texts(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "One", 0), (4, "one", 0), (None, "x" * 40, 0), (7, "漢字 かな", 0),
            (8, "a b c d e f g", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    out = add_fingerprints(docs).select("doc_id", F.size(text_words(F.col("text"))).alias("words"),
                                        as_text(F.col("fingerprint")).alias("marks"),
                                        likeness(F.col("fingerprint"), F.col("fingerprint")).alias("same")).collect()
    assert [r.words for r in out] == [0, 0, 0, 1, 1, 3, 4, 7]
    assert [r.marks for r in out[:3]] == ["", "", ""] and out[3].marks == out[4].marks != ""
    assert all(r.same == 1.0 for r in out)
    assert add_fingerprints(docs.limit(0)).count() == 0


def test_half_a_text_gives_a_third_of_all_hashes(spark):
    rng = random.Random(5)
    first, second, third = (made_up(rng, 400) for _ in range(3))
    docs = spark.createDataFrame([(f"{first} {second}", f"{first} {third}")], "a string, b string")
    value = docs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0]
    assert 0.25 < value < 0.42

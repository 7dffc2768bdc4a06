"""Accuracy on held-out made-up texts of related and unrelated languages, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from inboxlens.llm.language_id import identify_languages

SYLLABLES = {
    "en": ["the", "ing", "and", "wh", "ea", "th", "on"], "de": ["sch", "ung", "ei", "und", "ch", "ä", "th"],
    "fr": ["eau", "é", "que", "ou", "ai", "on", "tion"], "es": ["ción", "ñ", "que", "os", "ue", "on", "ar"],
    "xx": ["zq", "qx", "kk", "vv", "on"],
}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy(spark):
    rng = random.Random(5)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(1500)]
    rows = [(i, text(rng, lang, rng.randint(5, 60)), lang, "x") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    out = identify_languages(docs, F.col("doc_id") % 5 != 0, 800).collect()
    assert len(out) == len(rows)
    right = [r.lang_pred == langs[r.doc_id] for r in out if r.doc_id % 5 == 0]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 34 !?", "de"), (4, "the thing", None), (4, "the thing", None),
            (None, "and the", "en"), (5, "the " * 300_000, "en"), (6, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {(r.doc_id, r.lang_pred) for r in identify_languages(docs, F.lit(True)).collect()}
    assert found == {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (None, "en"), (5, "en"), (6, "en")}
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0

"""Cuts between tokens by a plain regular expression, exact round trips, and chunks that are looked up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from inboxlens.llm import fill_in_middle as fim

TOKEN = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(7)
    texts = ["".join(rng.choice(["a", "é", "漢", " ", "\n", "word", "😀", "\x1c", "\xa0", "<P", "S>"]) for _ in range(n))
             for n in [*range(40), 500, 3000, 50_000]]
    shared = " ".join(rng.choice(["one", "two", "drei", "çinq"]) + str(rng.randint(0, 999)) for _ in range(5000))
    texts += [shared, "x" + shared, shared + " ", " " + shared, shared[7:], shared[:-3] * 2]
    return texts + [None, "", " ", "\t\n", "a <P> b", "a <M> b", "x" * 200_000, " " * 100_000]


def test_matches_a_plain_expression_and_restores_every_text(spark):
    rows = [(i, text, 0, "x") for i, text in enumerate(made_up_texts() * 3)] + [(None, "null id", 0, "x"), (5, "again 5", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, output string")
    out = fim.fill_in_middle(docs).withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    got = sorted((repr(r.doc_id), (r.n, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in out)
    assert got == sorted((repr(i), expected(i, text)) for i, text, *_ in rows)
    assert sorted((repr(r.doc_id), r.restored) for r in out) == sorted((repr(i), text or "") for i, text, *_ in rows)
    assert {r.form for r in out} == {"plain", "spm", "psm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_are_counted_once():
    rng = random.Random(8)
    shared = "".join(rng.choice("abcdef ") for _ in range(200_000)).encode()
    chunks = fim.Chunks()
    for text in (shared, b"some other beginning " + shared, shared + b" and an end"):
        fim.Tokens(text, fim.chunk_ends(np.frombuffer(text, np.uint8)), chunks)
    assert chunks.asked > 400 and chunks.counted < chunks.asked / 3 + 5


def test_forgotten_chunks_are_counted_again():
    text = b"one two three " * 500
    cuts = np.array([100, 2000, 5000])
    assert fim.Tokens(text, cuts, fim.Chunks(limit=0)).count == fim.Tokens(text, cuts, fim.Chunks()).count == 1501

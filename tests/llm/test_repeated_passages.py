"""Removal of repeated passages against a search for every 100-byte stretch."""

from __future__ import annotations

import random

from inboxlens.llm.repeated_passages import blind_trie, remove_repeated_passages


def brute_force(rows):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        spans = len([p for p in bytes(gone).split(b"\0") if p])
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randint(10, 60)) for _ in range(12)] + ["ab" * 120, "-" * 150]
    rows = []
    for i in range(250):
        parts = [rng.choice([text(rng.randint(0, 30)), rng.choice(passages)]) for _ in range(rng.randint(0, 6))]
        cut = [p[rng.randint(0, 20):] if rng.random() < 0.3 else p for p in parts]
        rows.append((i * 3, " ".join(cut)))
    rows += [(1000, None), (1001, ""), (1002, "x" * 99), (1003, "y" * 50_000), (1004, rows[5][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long").repartition(5)
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs).collect())
    assert found == brute_force(rows)


def test_blind_trie_groups_equal_strings():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(300)]
    groups = blind_trie(strings)
    assert sorted(i for g in groups for i in g) == list(range(300))
    assert len(groups) == len(set(strings)) and all(len({strings[i] for i in g}) == 1 for g in groups)


def test_odd_rows(spark):
    rows = [(1, "q" * 100), (1, "q" * 100), (None, "z" * 100), (2, "z" * 100), (3, "a" + "q" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert found == [("1", 0), ("1", 0), ("2", 100), ("3", 100), ("None", 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0

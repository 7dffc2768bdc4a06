"""Exact copies against a brute-force grouping, with colliding digests and a resumed state."""

from __future__ import annotations

from pyspark.sql import functions as F

from inboxlens.llm.exact_copies import exact_copies
from inboxlens.session import new_run_dir

ROWS = [(1, "Aa É"), (2, "bb é"), (3, "aA É"), (4, None), (5, ""), (5, ""), (None, "x"), (7, "y" * 300_000),
        (8, "Y" * 300_000), (9, "aa é")]
SCHEMA = "doc_id long, text string, digest string, id long"


def brute_force(rows):
    groups = {}
    for i, text in rows:
        body = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        groups.setdefault(body, []).append(i)
    return sorted((repr(i), repr(max(ids, key=lambda x: -1 if x is None else x)), len(ids))
                  for ids in groups.values() for i in ids)


def found(df):
    return sorted((repr(r.doc_id), repr(r.keep_id), r.group_size) for r in df.collect())


def table(spark, rows):
    return spark.createDataFrame([(i, t, "extra", 0) for i, t in rows], SCHEMA)


def test_matches_brute_force(spark):
    out = exact_copies(table(spark, ROWS))
    assert found(out) == brute_force(ROWS)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in out.collect())


def test_full_texts_decide_when_digests_collide(spark):
    assert found(exact_copies(table(spark, ROWS), digest=F.length)) == brute_force(ROWS)


def test_later_run_sees_earlier_documents(spark):
    state = new_run_dir(spark, "state")
    exact_copies(table(spark, [(1, "a"), (2, "b")]), state_dir=state).collect()
    later = exact_copies(table(spark, [(3, "A"), (4, "c")]), state_dir=state)
    assert found(later) == [("3", "3", 2), ("4", "4", 1)]


def test_empty_table(spark):
    assert exact_copies(table(spark, [])).count() == 0

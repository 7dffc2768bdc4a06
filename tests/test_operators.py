"""Operators against brute-force Python versions on small, awkward rows.

The rows hold NULL keys, NULL ordering values, exact duplicates, ties and
one hot key holding a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import merge
from inboxlens.operators.asof import asof_lookup
from inboxlens.operators.components import connected_components, link_components
from inboxlens.operators.dedup import first_per_key, latest_per_key
from inboxlens.operators.merge import merge_rows, upsert_located, upsert_table
from inboxlens.operators.neighbours import with_neighbours
from inboxlens.session import new_run_dir, shared_root
from tests.rows import normalise

T0 = dt.datetime(2025, 6, 1)


def _nulls_low(value):
    return (0,) if value is None else (1, value)


def _versions(seed: int, n: int = 60) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None, f"k{i % 7}"])
        ts = None if rnd.random() < 0.15 else T0 + dt.timedelta(hours=rnd.randint(0, 5))
        payload = rnd.choice(["x", "y", None])
        score = rnd.choice([1, 2, 3, None])
        rows.append((key, ts, payload, score))
    rows += rows[:5]
    return rows


SCHEMA = "key string, ts timestamp, payload string, score int"


def _expected_pick(rows, latest: bool):
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        rank = tuple(_nulls_low(v) for v in (r[1], r[2], r[3]))
        cur = best.get(r[0])
        if cur is None or (rank > cur[0] if latest else rank < cur[0]):
            best[r[0]] = (rank, r)
    return [r for _, r in best.values()]


def test_latest_and_first_per_key(spark):
    for seed in range(3):
        rows = _versions(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = latest_per_key(df, ["key"], ["ts"]).collect()
        assert normalise(got) == normalise(_expected_pick(rows, latest=True))
        got = first_per_key(df, ["key"], ["ts"]).collect()
        assert normalise(got) == normalise(_expected_pick(rows, latest=False))


def test_null_keys_pass_through_when_asked(spark):
    rows = _versions(11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = latest_per_key(df, ["key"], ["ts"], keep_null_keys=True).collect()
    expected = _expected_pick(rows, latest=True) + [r for r in rows if r[0] is None]
    assert normalise(got) == normalise(expected)


def test_merge_rows_replaces_matched_and_keeps_the_rest(spark):
    target = [("a", 1), ("b", 2), (None, 3), ("c", 4)]
    source = [("b", 20), ("d", 40), (None, 30)]
    t = spark.createDataFrame(target, "k string, v int")
    s = spark.createDataFrame(source, "k string, v int")
    got = merge_rows(t, s, ["k"]).collect()
    source_keys = {k for k, _ in source}
    expected = [r for r in target if r[0] not in source_keys] + source
    assert normalise(got) == normalise(expected)


def test_ordered_merge_keeps_the_better_version_on_either_side(spark):
    t = spark.createDataFrame([("a", 5, "old-but-later"), ("b", 1, "old")], "k string, n int, tag string")
    s = spark.createDataFrame([("a", 3, "new-but-earlier"), ("b", 2, "new")], "k string, n int, tag string")
    got = merge_rows(t, s, ["k"], order=["n"]).collect()
    assert normalise(got) == normalise([("a", 5, "old-but-later"), ("b", 2, "new")])


def test_upsert_twice_equals_upsert_once(spark):
    path = new_run_dir(spark, "upsert-test")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    day = spark.createDataFrame([("b", 3), ("c", 4), ("c", 5)], "k string, v int")
    upsert_table(spark, first, path, ["k"], order=["v"])
    once = normalise(upsert_table(spark, day, path, ["k"], order=["v"]).collect())
    twice = normalise(upsert_table(spark, day, path, ["k"], order=["v"]).collect())
    assert once == twice == normalise([("a", 1), ("b", 3), ("c", 5)])


def test_upsert_after_a_crash_loses_no_row(spark, monkeypatch):
    path = new_run_dir(spark, "crashed-upsert")
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    upsert_table(spark, rows(("a", 1), ("b", 2)), path, ["k"])
    write = merge.overwrite_table

    def stop_after_removing(df, target, partition_by=None):
        if target == path:
            os.rename(path.removeprefix("file:"), path.removeprefix("file:") + "-removed")
            raise OSError("stopped")
        write(df, target, partition_by)

    with monkeypatch.context() as patched:
        patched.setattr(merge, "overwrite_table", stop_after_removing)
        with pytest.raises(OSError):
            upsert_table(spark, rows(("b", 3)), path, ["k"])
    found = upsert_table(spark, rows(("c", 4)), path, ["k"])
    assert normalise(found.collect()) == normalise([("a", 1), ("b", 3), ("c", 4)])


def _expected_asof(events, reference):
    out = []
    for eid, key, t in events:
        best = None
        if key is not None and t is not None:
            for rk, rt, prio, val in reference:
                if rk == key and rt is not None and rt <= t:
                    rank = (rt, _nulls_low(prio), _nulls_low(val))
                    if best is None or rank > best[0]:
                        best = (rank, val)
        out.append((eid, key, t, None if best is None else best[1]))
    return out


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(5)
    reference = []
    for i in range(40):
        key = "hot" if i % 3 == 0 else rnd.choice(["s1", "s2", None])
        rt = None if rnd.random() < 0.1 else T0 + dt.timedelta(hours=rnd.randint(0, 24 * 6))
        reference.append((key, rt, rnd.choice([1, 2, None]), f"v{i}"))
    reference.append(reference[3][:3] + ("tie",))
    events = []
    for i in range(120):
        key = "hot" if i % 3 == 0 else rnd.choice(["s1", "s2", "s3", None])
        t = None if rnd.random() < 0.1 else T0 + dt.timedelta(hours=rnd.randint(-12, 24 * 8),
                                                             minutes=rnd.randint(0, 59))
        events.append((i, key, t))
    ev = spark.createDataFrame(events, "id long, key string, t timestamp")
    ref = spark.createDataFrame(reference, "rk string, rt timestamp, prio int, val string")
    got = asof_lookup(ev, "key", "t", ref, "rk", "rt", ["prio"], {"val": "val"}).collect()
    assert normalise(got) == normalise(_expected_asof(events, reference))


def _expected_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in edges:
        by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return [(n, min(g)) for g in groups.values() for n in g]


def test_connected_components_match_union_find(spark):
    shared_root(spark)
    rnd = random.Random(9)
    nodes = list(range(1, 61))
    edges = [(n, "hub") for n in nodes if n % 3 == 0]
    edges += [(n, f"a{rnd.randint(0, 25)}") for n in nodes for _ in range(rnd.randint(0, 2))]
    edges += [(10, "chain0"), (20, "chain0"), (20, "chain1"), (50, "chain1"), (50, "chain1")]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "node long, value string"),
                               "node", "value").collect()
    assert normalise(got) == normalise(_expected_components(edges, nodes))


def test_components_of_a_long_chain_settle(spark):
    shared_root(spark)
    nodes = list(range(12))
    edges = [(i, f"e{i}") for i in nodes] + [(i + 1, f"e{i}") for i in nodes[:-1]]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "node long, value string"),
                               "node", "value").select("component").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_partitioned_upsert_rewrites_touched_days_only(spark):
    path = new_run_dir(spark, "upsert-days")
    schema = "k string, v int, day string"
    upsert_table(spark, spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1"), ("c", 3, "d2")], schema),
                 path, ["k"], partition_by="day")
    got = upsert_table(spark, spark.createDataFrame([("b", 20, "d3"), ("e", 5, "d3")], schema),
                       path, ["k"], partition_by="day").collect()
    assert normalise(got) == normalise([("a", 1, "d1"), ("c", 3, "d2"), ("b", 20, "d3"), ("e", 5, "d3")])


def test_partitioned_upsert_that_empties_a_day(spark):
    path = new_run_dir(spark, "upsert-empty-day")
    schema = "k string, v int, day string"
    upsert_table(spark, spark.createDataFrame([("a", 1, "d1"), ("c", 3, "d2")], schema),
                 path, ["k"], partition_by="day")
    got = upsert_table(spark, spark.createDataFrame([("c", 30, "d3")], schema),
                       path, ["k"], partition_by="day").collect()
    assert normalise(got) == normalise([("a", 1, "d1"), ("c", 30, "d3")])


def test_located_upsert_equals_general_upsert(spark):
    schema = "k string, v int, day string"
    start = [("a", 1, "d1"), ("b", 2, "d1"), ("c", 3, "d2"), ("f", 6, "d3")]
    day = [("b", 20, "d3"), ("e", 5, "d3"), ("g", 7, "d4")]
    general = new_run_dir(spark, "upsert-general")
    located = new_run_dir(spark, "upsert-located")
    for path in (general, located):
        upsert_table(spark, spark.createDataFrame(start, schema), path, ["k"], partition_by="day")
    want = upsert_table(spark, spark.createDataFrame(day, schema), general, ["k"],
                        partition_by="day").collect()
    upsert_located(spark, spark.createDataFrame(day, schema), located, ["k"], "day", ["d1"])
    got = spark.read.parquet(located).select("k", "v", "day").collect()
    assert normalise(got) == normalise(want)
    assert normalise(got) == normalise([("a", 1, "d1"), ("c", 3, "d2"), ("f", 6, "d3"),
                                        ("b", 20, "d3"), ("e", 5, "d3"), ("g", 7, "d4")])


def _neighbour_rows(seed: int, n: int = 300) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else rnd.choice(["a", "b", None, f"k{i % 11}"])
        rows.append((key, i, rnd.choice(["up", "down", None])))
    rnd.shuffle(rows)
    return rows


def test_neighbours_match_brute_force(spark):
    for seed in range(2):
        rows = _neighbour_rows(seed)
        # Five positions fall on each day, so neighbours lie on the same day and on others.
        df = spark.createDataFrame(rows, "key string, pos int, state string").repartition(7).withColumn(
            "t", F.when(F.col("pos") > 0, F.timestamp_seconds(F.col("pos") * 17_280)))
        got = with_neighbours(df, ["key"], "t", ["pos"], ["state", "pos"], previous=True, following=True,
                              rank_in_key=True).drop("t")
        groups = {}
        for r in sorted(rows, key=lambda r: r[1]):
            groups.setdefault(r[0], []).append(r)
        want = []
        for members in groups.values():
            for j, r in enumerate(members):
                prev = members[j - 1] if j > 0 else None
                nxt = members[j + 1] if j + 1 < len(members) else None
                want.append((*r, prev and prev[2], prev and prev[1], prev is not None,
                             nxt and nxt[2], nxt and nxt[1], nxt is not None, j + 1))
        assert got.columns == ["key", "pos", "state", "prev_state", "prev_pos", "has_prev",
                               "next_state", "next_pos", "has_next", "rank_in_key"]
        assert normalise(got.collect()) == normalise(want)


def test_components_of_a_long_chain_and_a_hot_value(spark):
    chain = spark.range(300).select((F.col("id") * 37 % 300).alias("a"), ((F.col("id") * 37 + 37) % 300).alias("b"))
    star = spark.range(1000, 3000).select(F.lit(1500).cast("long").alias("a"), F.col("id").alias("b"))
    found = link_components(chain.union(star), "a", "b").groupBy("component").count().collect()
    assert {(r[0], r[1]) for r in found} == {(0, 300), (1000, 2000)}

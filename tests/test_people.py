"""Profiles of people, and sends held in quarantine, against plain readings of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from inboxlens.plans import medallion, messaging, people
from inboxlens.plans.silver import clean_forms, unique_interactions
from inboxlens.sources.messages import decode_sends
from inboxlens.sources.schemas import SEND_FIELDS
from inboxlens.sources.tables import Feeds
from tests.rows import differences, duckdb_rows, same_rows

AS_OF = dt.datetime(2025, 9, 1)


def norm(address):
    return (address or "").strip().lower() or None


def profiles(subscribers, interactions, forms):
    """People found by following shared addresses, one record after another."""
    of, person = {}, {}
    def root(x):
        while of.setdefault(x, x) != x:
            x = of[x]
        return x
    for r in subscribers:
        if r.subscriber_id is not None:
            a = root(("id", r.subscriber_id))
            if norm(r.email):
                of[a] = root(("at", norm(r.email)))
    groups = defaultdict(list)
    for r in subscribers:
        if r.subscriber_id is not None:
            groups[root(("id", r.subscriber_id))].append(r)
    out = []
    for records in groups.values():
        addresses = {norm(r.email) for r in records} - {None}
        acts = [i for a in addresses for i in interactions[a]]
        posts = sorted((p for a in addresses for p in forms[a]),
                       key=lambda p: (p.event_time is not None, p.event_time or AS_OF, p.submission_id))
        last = lambda c: next((p[c] for p in reversed(posts) if p[c] is not None), None)
        ids = {r.subscriber_id for r in records}
        out.append((min(ids), len(ids), len(addresses), len({r.account_id for r in records} - {None}), len(acts),
                    len({i.send_id for i in acts} - {None}),
                    max((i.interaction_time for i in acts if i.interaction_time), default=None), len(posts),
                    last("name"), last("company")))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profiles_hold_all_a_person_did(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    f = Feeds(spark, tables_dir)
    by_address = [defaultdict(list), defaultdict(list)]
    for held, rows, column in ((by_address[0], unique_interactions(f.interactions), "recipient_email"),
                               (by_address[1], clean_forms(f.forms, AS_OF), "email")):
        for r in rows.collect():
            held[norm(r[column])].append(r)
    want = profiles(f.subscribers.collect(), *by_address)
    got = [tuple(r) for r in people.person_profiles(spark, tables_dir).collect()]
    assert same_rows(got, want), differences(got, want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_backlog_counts_all_held_messages(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    f = Feeds(spark, tables_dir)
    landed = {r.send_id for r in messaging.validate_bronze_sends(spark, tables_dir).filter("is_valid").collect()}
    checked = messaging.validate_sends(decode_sends(f.messages)).filter("send_id IS NOT NULL").collect()
    streamed = {r.send_id for r in checked if r.is_valid}
    held = defaultdict(list)
    for r in checked:
        if not r.is_valid:
            held[r.send_id].append(r)
    want = [(s, len(rows), min(r.broker_time for r in rows), sorted({n for r in rows for n in r.failed_rules}),
             "stream" if s in streamed else "batch" if s in landed else None) for s, rows in held.items()]
    got = [tuple(r) for r in messaging.quarantine_backlog(spark, tables_dir).collect()]
    assert want and same_rows(got, want), differences(got, want)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_seeded_warehouse_keeps_every_row(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = medallion.seeded_tables(spark, tables_dir).collect()
    again = medallion.seeded_tables(spark, tables_dir).collect()
    assert rows == again
    per_layer = {layer: [r for r in rows if r.layer == layer] for layer in ("bronze", "silver", "gold")}
    assert [len(v) for v in per_layer.values()] == [40, 47, 54]
    assert not any(r.filled_rows for r in per_layer["silver"] + per_layer["gold"])
    names = {"email_send_stream": "email_sends", "email_delivery_servers": "delivery_servers"}
    for r in per_layer["bronze"]:
        if r.column_name != "blacklist_status":
            _, filled = duckdb_rows(tables_dir, f"SELECT count({r.column_name}) FROM {names.get(r.table_name, r.table_name)}")
            assert r.filled_rows == filled[0][0], r
    assert [r.column_name for r in rows if r.table_name == "email_send_stream"] == list(SEND_FIELDS)
    assert {(r.column_name, r.data_type) for r in rows if r.table_name == "email_delivery_servers"} >= {
        ("blacklist_status", "array<string>"), ("current_score", "double")}
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith("seeded")]

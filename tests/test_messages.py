"""Jobs around the send stream against a plain reading of the stored messages."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest

from inboxlens.plans import messaging, reports
from inboxlens.sources.messages import decode_sends
from inboxlens.sources.schemas import SEND_FIELDS
from inboxlens.sources.tables import Feeds
from inboxlens.streaming import runs
from tests.rows import differences, duckdb_rows, same_rows

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _number(text):
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


def _time(text):
    try:
        return dt.datetime.fromisoformat(text) if text else None
    except ValueError:
        return None


def _decode(payload):
    """The ten send fields of a payload; all None where it is not a JSON object."""
    try:
        fields = json.loads(payload)
    except (TypeError, ValueError):
        fields = {}
    fields = {name: _text(fields.get(name)) for name in SEND_FIELDS}
    return fields | {n: _number(fields[n]) for n in ("recipient_count", "message_size_kb")} | {
        n: _time(fields[n]) for n in ("event_time", "ingestion_time")}


def _failed(s):
    """Sorted names of the tests that a send does not pass."""
    passed = {
        "valid_send_id": s["send_id"] is not None, "valid_account_id": s["account_id"] is not None,
        "valid_sender_email": bool(EMAIL.fullmatch(s["sender_email"] or "")),
        "valid_reply_to_email": bool(EMAIL.fullmatch(s["reply_to_email"] or "")),
        "valid_recipient_count": 1 <= (s["recipient_count"] or 0) <= 100_000,
        "valid_message_size": 1 <= (s["message_size_kb"] or 0) <= 10_240,
        "valid_event_skew": bool(s["event_time"] and s["ingestion_time"]
                                 and s["event_time"] <= s["ingestion_time"] + dt.timedelta(hours=48)),
    }
    return tuple(sorted(name for name, good in passed.items() if not good))


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def messages(request):
    """The folder of the tables, and its messages as dicts with decoded fields."""
    folder = request.getfixturevalue(request.param)
    names, rows = duckdb_rows(folder, "SELECT * REPLACE (timezone('UTC', broker_time) AS broker_time) FROM send_messages")
    return folder, [m | _decode(m["payload"]) for m in (dict(zip(names, row)) for row in rows)]


def _same(df, want):
    got = [tuple(r) for r in df.collect()]
    assert same_rows(got, want), differences(got, want)


def _pick(message, *names):
    return tuple(message[n] for n in names)


def test_every_message_is_decoded(spark, messages):
    folder, all_messages = messages
    place = ("partition_no", "msg_offset")
    _same(runs.stream_sends_raw(spark, folder, tap_format=None), [_pick(m, *place, *SEND_FIELDS) for m in all_messages])
    _same(messaging.replay_send_messages_batch(spark, folder),
          [_pick(m, *place, "broker_time", *SEND_FIELDS) for m in all_messages])
    together = messaging.all_bronze_sends(spark, folder)
    _same(together.filter("source = 'stream'").select("send_id", "event_date"),
          [(m["send_id"], m["event_time"] and m["event_time"].date()) for m in all_messages])
    _same(together.filter("source = 'batch'").select(*SEND_FIELDS), Feeds(spark, folder).sends.collect())


def test_messages_that_fail_a_test_are_set_aside(spark, messages):
    folder, all_messages = messages
    want, per_day = [], Counter()
    for m in all_messages:
        failed = _failed(m)
        want.append((*_pick(m, "partition_no", "msg_offset"), "quarantine" if failed else "bronze", m["send_id"],
                     "ROW_FAILED_VALIDATION" if failed else None, failed or None, m["payload"] if failed else None))
        per_day.update((m["broker_time"].date(), rule) for rule in failed)
    _same(runs.stream_sends_validated(spark, folder).select(
        "partition_no", "msg_offset", "sink", "send_id", "error_flag", "failed_rules", "raw_value"), want)
    _same(reports.quarantine_reason_summary(spark, folder), [(*key, n) for key, n in per_day.items()])


def test_first_and_last_messages_of_a_send(spark, messages):
    folder, all_messages = messages
    order = ("broker_time", "partition_no", "msg_offset")
    in_order = sorted(all_messages, key=lambda m: _pick(m, *order))
    first = {m["send_id"]: m for m in reversed(in_order) if m["send_id"] is not None}
    _same(runs.stream_dedup_sends(spark, folder), [_pick(
        m, "send_id", "partition_no", "msg_offset", "account_id", "recipient_count", "message_size_kb", "event_time",
        "ingestion_time") for m in first.values()])
    valid = [m for m in in_order if not _failed(m)]
    _same(runs.stream_upsert_campaign_base(spark, folder), [_pick(
        m, "send_id", "partition_no", "msg_offset", "account_id", "sender_email", "message_subject", "event_time",
        "ingestion_time") for m in {m["send_id"]: m for m in valid}.values()])
    sends, recipients = Counter(), Counter()
    for m in {m["send_id"]: m for m in reversed(valid)}.values():
        key = (m["account_id"], m["event_time"].date())
        sends[key] += 1
        recipients[key] += m["recipient_count"]
    _same(runs.stream_account_send_volume(spark, folder), [(*key, n, recipients[key]) for key, n in sends.items()])


def test_published_sends_decode_to_the_rows_they_came_from(spark, odd_dir):
    published = messaging.publish_send_messages(spark, odd_dir)
    assert {(r.topic_name, r.msg_key) for r in published.select("topic_name", "msg_key").distinct().collect()} == {
        ("email_send_stream", None)}
    fields = json.loads(published.first().payload)
    assert set(fields) == set(SEND_FIELDS) and all(v is None or isinstance(v, str) for v in fields.values())
    _same(decode_sends(published).select(*SEND_FIELDS), Feeds(spark, odd_dir).sends.collect())


def test_rows_are_routed_by_their_first_usable_id(spark, odd_dir):
    names, rows = duckdb_rows(odd_dir, "SELECT * FROM router_feed")
    topics = {"event_id": "sales-events", "update_id": "inventory-updates", "metric_id": "equipment-metrics"}
    want = []
    for row in (dict(zip(names, r)) for r in rows):
        topic = next((t for key, t in topics.items() if row[key]), None)
        if topic:
            want.append((row.pop("row_id"), topic, tuple(sorted((k, v) for k, v in row.items() if v is not None))))
    got = [(r.row_id, r.topic_name, tuple(sorted((k, v) for k, v in json.loads(r.payload).items() if v is not None)))
           for r in messaging.route_feed_records(spark, odd_dir).collect()]
    assert same_rows(got, want), differences(got, want)

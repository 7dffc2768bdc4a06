"""Jobs that go on from what earlier runs left, and reports with a look-back, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from inboxlens.operators.merge import upsert_table
from inboxlens.plans import arrivals, retention
from inboxlens.plans.attribution import last_clicks
from inboxlens.plans.silver import latest_sends, unique_interactions
from inboxlens.session import new_run_dir
from inboxlens.sources.schemas import BRONZE_FORMS, BRONZE_INTERACTIONS, BRONZE_SENDS, BRONZE_SUBSCRIBERS
from inboxlens.sources.tables import Feeds, path_exists, table_path
from tests.rows import differences, same_rows

AS_OF = dt.datetime(2025, 9, 1)
NOON = dt.datetime(2025, 6, 10, 12)


def _hours(n: float) -> dt.datetime:
    return NOON + dt.timedelta(hours=n)


def _send(send_id, subject, event, ingested):
    return (send_id, "a", "from@x.org", None, 1, 1, subject, "body", event, ingested)


def _silver(spark, root, target):
    return spark.read.parquet(table_path(root, "silver", target.table))


def test_late_rows_reach_silver_and_runs_go_on_where_the_last_one_stopped(spark):
    first = [_send("s1", "one", _hours(0), None), _send("s1", "two", _hours(0), _hours(1)),
             _send("s2", "new", None, _hours(2)), _send(None, "none", _hours(0), _hours(2))]
    later = [_send("s1", "moved", _hours(-200), _hours(24)), _send("s3", "late", _hours(-400), _hours(25))]
    root = new_run_dir(spark, "arrivals")
    subjects = lambda: {(r.send_id, r.subject) for r in _silver(spark, root, arrivals.CAMPAIGNS).collect()}
    arrivals.merge_arrivals(spark, spark.createDataFrame(first, BRONZE_SENDS), root, arrivals.CAMPAIGNS, AS_OF)
    assert subjects() == {("s1", "two"), ("s2", "new")}
    feed = spark.createDataFrame(first + later, BRONZE_SENDS)
    for _ in range(2):  # the second run finds nothing new
        arrivals.merge_arrivals(spark, feed, root, arrivals.CAMPAIGNS, AS_OF)
        assert subjects() == {("s1", "moved"), ("s2", "new"), ("s3", "late")}
    record = [tuple(r) for r in spark.read.parquet(table_path(root, "silver", "arrivals"))
              .orderBy(F.col("arrival_date").asc_nulls_first()).collect()]
    day = NOON.date()
    name = "campaign_base"
    assert record == [(name, None, 1, 1, 0, 1), (name, day, 2, 1, 1, 1), (name, day + dt.timedelta(1), 2, 1, 1, 2)]
    last = feed.filter(arrivals.arrived_on([day + dt.timedelta(1)]) & F.col("send_id").isNotNull())
    arrivals.merge_days(spark, last, root, arrivals.CAMPAIGNS, AS_OF)
    assert subjects() == {("s1", "moved"), ("s2", "new"), ("s3", "late")}


def test_silver_by_arrival_holds_the_latest_version_of_every_id(spark, odd_dir):
    f, root = Feeds(spark, odd_dir), new_run_dir(spark, "arrivals")
    for target, feed, latest in ((arrivals.CAMPAIGNS, f.sends, latest_sends(f.sends)),
                                 (arrivals.INTERACTIONS, f.interactions, unique_interactions(f.interactions))):
        arrivals.merge_arrivals(spark, feed, root, target, AS_OF, days_at_once=45)
        want = target.columns(latest, AS_OF)
        got = _silver(spark, root, target).select(*want.columns).collect()
        assert same_rows(got, want.collect()), differences(got, want.collect())


def test_merging_arrivals_reads_their_rows_once(spark):
    rows = [_send(f"s{i % 7}", "x", _hours(i), _hours(i) if i % 5 else None) for i in range(40)]
    read = spark.sparkContext.accumulator(0)
    counted = spark.sparkContext.parallelize(rows, 2).map(lambda row: (read.add(1), row)[1])
    root = new_run_dir(spark, "arrivals")
    brought = arrivals.merge_days(spark, spark.createDataFrame(counted, BRONZE_SENDS), root, arrivals.CAMPAIGNS, AS_OF)
    assert read.value == len(rows)
    day = NOON.date()  # every id comes first without a time of arrival
    assert {tuple(r) for r in brought} == {(None, 7, 7), (day, 6, 0), (day + dt.timedelta(1), 7, 0), (day + dt.timedelta(2), 4, 0)}


def test_touched_days_are_merged_in_place(spark):
    path = new_run_dir(spark, "in-place") + "/table"
    schema = "id long, v string, day date"
    day = NOON.date()
    upsert_table(spark, spark.createDataFrame([(1, "a", day), (2, "b", day), (3, "c", None)], schema), path, ["id"], partition_by="day")
    table = upsert_table(spark, spark.createDataFrame([(2, "new", day), (4, None, None)], schema), path, ["id"], partition_by="day")
    assert {tuple(r) for r in table.collect()} == {(1, "a", day), (2, "new", day), (3, "c", None), (4, None, None)}
    assert not path_exists(spark, f"{path}__staging")  # no second copy of the merged rows was written


def test_merged_partitions_have_few_files(spark):
    rows = spark.range(4000).repartition(8).selectExpr("id", "date_add(DATE'2025-06-01', cast(id % 5 as int)) AS day")
    path = new_run_dir(spark, "files") + "/table"
    for _ in range(2):
        table = upsert_table(spark, rows, path, ["id"], partition_by="day")
        assert table.count() == 4000 and len(table.inputFiles()) == 5


def test_last_click_against_all_pairs(spark):
    rnd = random.Random(5)
    people = ["hot@x.org"] * 6 + ["a@x.org", "B@x.org ", "b@X.org", "", None]
    posts = [(f"f{i}", rnd.choice(people), None if i % 17 == 0 else _hours(rnd.randint(-200, 200))) for i in range(150)]
    clicks = [(f"i{i}", rnd.choice(["s1", "s2", None]), rnd.choice(people), rnd.choice(["click", "click", "open"]),
               None if i % 13 == 0 else _hours(rnd.randint(-400, 200))) for i in range(300)]
    posts.append(("edge", "edge@x.org", _hours(0)))
    clicks += [("week", "s1", "edge@x.org", "click", _hours(-168)), ("older", "s1", "edge@x.org", "click", _hours(-168.1))]
    person = lambda email: (email or "").strip().lower()
    want = []
    for form, email, posted in posts:
        found = [(at, i, send) for i, send, to, kind, at in clicks
                 if kind == "click" and send and at and posted and person(email) and person(to) == person(email)
                 and dt.timedelta(0) <= posted - at <= dt.timedelta(hours=168)]
        at, i, send = max(found, default=(None, None, None))
        want.append((form, i, send, int((posted - at).total_seconds()) if at else None))
    got = last_clicks(spark.createDataFrame(posts, "submission_id string, email string, event_time timestamp"),
                      spark.createDataFrame(clicks, "interaction_id string, send_id string, recipient_email string, "
                                            "interaction_type string, interaction_time timestamp")).collect()
    assert ("edge", "week", "s1", 168 * 3600) in want
    assert same_rows(got, want), differences(got, want)


def test_erasing_twice_changes_nothing_more(spark):
    # People, addresses and form texts are made up for this test.
    f = Feeds(spark, "")
    old, new = dt.datetime(2025, 1, 5), dt.datetime(2025, 8, 1)
    f.subscribers = spark.createDataFrame([
        ("gone", "a", "Gone@x.org", "active", dt.datetime(2024, 12, 1)), ("gone", "a", "gone@x.org ", "unsubscribed", old),
        ("gone2", "a", "shared@x.org", "unsubscribed", old), ("stays", "b", "SHARED@x.org", "active", old),
        ("recent", "b", "recent@x.org", "unsubscribed", new), (None, None, None, "unsubscribed", old),
        ("dateless", "b", "d@x.org", "unsubscribed", None)], BRONZE_SUBSCRIBERS)
    interaction = lambda i, to: (i, "s", to, "open", NOON, f"details of {i}", NOON)
    f.interactions = spark.createDataFrame(
        [interaction("1", "GONE@x.org"), interaction("1", "GONE@x.org"), interaction("2", "shared@x.org"), interaction("3", None)],
        BRONZE_INTERACTIONS)
    form = lambda i, text: (i, "l", NOON, "10.0.0.1", None, None, None, 1, text, NOON)
    f.forms = spark.createDataFrame([form("1", "name=G&email=gone%40x.org"), form("2", "email=recent%40x.org"), form("3", None)],
                                    BRONZE_FORMS)
    root = new_run_dir(spark, "erased")
    report = {tuple(r) for r in retention.erase_lapsed(f, root, AS_OF).collect()}
    assert report == {("subscribers", 7, 3, 0), ("email_interactions", 4, 0, 2), ("form_submissions", 3, 0, 1)}
    cleaned = Feeds(spark, "")
    read = lambda name: spark.read.parquet(table_path(root, "cleaned", name))
    cleaned.subscribers, cleaned.interactions, cleaned.forms = read("subscribers"), read("email_interactions"), read("form_submissions")
    assert {(r.interaction_id, r.recipient_email, r.details) for r in cleaned.interactions.collect()} == {
        ("1", None, None), ("2", "shared@x.org", "details of 2"), ("3", None, "details of 3")}
    assert {(r.submission_id, r.form_data, r.visitor_ip) for r in cleaned.forms.collect()} == {
        ("1", None, None), ("2", "email=recent%40x.org", "10.0.0.1"), ("3", None, "10.0.0.1")}
    again = {tuple(r) for r in retention.erase_lapsed(cleaned, new_run_dir(spark, "erased"), AS_OF).collect()}
    assert again == {("subscribers", 4, 0, 0), ("email_interactions", 4, 0, 0), ("form_submissions", 3, 0, 0)}

"""Named tables, and the layers built on them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.plans import gold, medallion, silver
from inboxlens.plans.messaging import all_sends
from inboxlens.session import new_run_dir
from inboxlens.sources.schemas import SEND_FIELDS
from inboxlens.sources.tables import Feeds
from inboxlens.sources.warehouse import LAYERS, create_tables, read_table, replace_table, table_name
from tests.rows import differences, duckdb_rows, same_rows

AS_OF = dt.datetime(2025, 9, 1)


def test_creating_tables_twice_keeps_their_rows(spark):
    root = new_run_dir(spark, "named")
    names = create_tables(spark, root, "twice_")
    assert len(names) == 15 and all(spark.catalog.tableExists(n) for n in names)
    for layer, tables in LAYERS.items():
        for name, (schema, _) in tables.items():
            assert read_table(spark, layer, name, "twice_").select(*schema.names).schema.simpleString() == schema.simpleString()
    rows = spark.createDataFrame([("s1", dt.datetime(2025, 6, 1, 5)), ("s2", None)], "send_id string, event_time timestamp")
    missing = [F.lit(None).alias(c) for c in SEND_FIELDS if c not in rows.columns]
    replace_table(rows.select("*", *missing), "bronze", "email_send_stream", "twice_")
    create_tables(spark, new_run_dir(spark, "elsewhere"), "twice_")
    held = lambda: {(r.send_id, r.event_date) for r in read_table(spark, "bronze", "email_send_stream", "twice_").collect()}
    assert held() == {("s1", dt.date(2025, 6, 1)), ("s2", None)}
    # A catalog that starts empty finds the rows again under the same root.
    for name in names:
        spark.sql(f"DROP TABLE {name}")
    create_tables(spark, root, "twice_")
    assert held() == {("s1", dt.date(2025, 6, 1)), ("s2", None)}
    replace_table(rows.select("*", *missing).filter("send_id = 's2'"), "bronze", "email_send_stream", "twice_")
    assert held() == {("s2", None)}


COUNTS = """
SELECT 'bronze' AS layer, 'email_interactions' AS table_name, count(*), count(DISTINCT interaction_id) FROM email_interactions
UNION ALL SELECT 'bronze', 'email_delivery_servers', count(*), count(DISTINCT server_id) FROM delivery_servers
UNION ALL SELECT 'bronze', 'form_submissions', count(*), count(DISTINCT submission_id) FROM form_submissions
UNION ALL SELECT 'bronze', 'subscribers', count(*), count(DISTINCT subscriber_id) FROM subscribers
UNION ALL SELECT 'silver', 'email_interactions_cleaned', count(DISTINCT interaction_id), count(DISTINCT interaction_id) FROM email_interactions
UNION ALL SELECT 'silver', 'form_submissions_cleaned', count(DISTINCT submission_id), count(DISTINCT submission_id) FROM form_submissions
UNION ALL SELECT 'silver', 'server_status_enriched', count(DISTINCT server_id), count(DISTINCT server_id) FROM delivery_servers WHERE event_time <= '2025-09-01'
UNION ALL SELECT 'silver', 'subscriber_base', count(DISTINCT subscriber_id), count(DISTINCT subscriber_id) FROM subscribers WHERE date_added < '2025-09-02'
"""


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_layers_hold_what_the_marts_compute_from_the_feeds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    first = [tuple(r) for r in medallion.medallion_build(spark, tables_dir, AS_OF).collect()]
    again = [tuple(r) for r in medallion.medallion_build(spark, tables_dir, AS_OF).collect()]
    assert len(first) == 15 and same_rows(first, again), differences(first, again)
    counts = {(r[0], r[1]): r[2:] for r in first}
    for layer, name, rows, ids in duckdb_rows(tables_dir, COUNTS)[1]:
        assert counts[layer, name] == (rows, ids), name
    assert counts["silver", "campaign_base"] == counts["gold", "campaign_content_insights"]

    f = Feeds(spark, tables_dir)
    assert counts["bronze", "email_send_stream"][0] == f.sends.count() + f.messages.count()
    f.sends = all_sends(f.sends, f.messages).select(*SEND_FIELDS)
    engagement = gold.engagement_rows(f.subscribers, f.interactions, AS_OF)
    for name, want in (("campaign_content_insights", gold.campaign_insight_rows(f.sends, f.interactions, AS_OF)),
                       ("subscriber_engagement_score", engagement),
                       ("subscriber_churn_risk_prediction", gold.churn_rows(engagement))):
        got = read_table(spark, "gold", name).collect()
        assert same_rows(got, want.collect()), name


def test_marts_are_rebuilt_from_silver(spark, tiny_dir):
    got = {r.mart_name: r.row_count for r in medallion.gold_refresh(spark, tiny_dir, AS_OF).collect()}
    want = {"campaign_content_insights": gold.campaign_insights, "subscriber_engagement_score": gold.subscriber_engagement,
            "subscriber_churn_risk_prediction": gold.churn_risk, "server_profile_recommendation": gold.server_recommendation,
            "account_score_summary": gold.account_summary}
    assert got == {name: query(spark, tiny_dir, AS_OF).count() for name, query in want.items()}
    summary = read_table(spark, "gold", "account_score_summary", "marts_").collect()
    assert same_rows(summary, gold.account_summary(spark, tiny_dir, AS_OF).collect())
    assert spark.catalog.tableExists(table_name("silver", "campaign_base", "marts_"))


def test_account_rates_add_up_from_sends(spark):
    types = ["open", "click", "spam", "bounce", "OPEN", None]
    rows = spark.createDataFrame([(f"s{i % 5}" if i % 7 else None, types[i % 6]) for i in range(60)],
                                 "send_id string, interaction_type string")
    sends = spark.createDataFrame([("s0", "a"), ("s1", "a"), ("s2", None), ("s3", "b"), ("unread", "c")],
                                  "send_id string, account_id string")
    want = gold.account_rates(silver.with_account(rows, sends))
    got = gold.add_up_rates(silver.with_account(gold.send_rates(rows), sends))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()} and want.count() == 2

"""Values of streaming queries and table-writing jobs, on tables of one file and of many."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inboxlens.plans import estimates, jobs, silver, star
from inboxlens.plans.silver import latest_server_status
from inboxlens.session import new_run_dir
from inboxlens.sources.tables import Feeds
from inboxlens.streaming import runs
from tests.rows import differences, duckdb_rows, normalise, same_rows

FIRST_COUNTED = """
SELECT date_trunc('hour', interaction_time) AS window_start, interaction_type, count(*) AS interactions
FROM (SELECT * FROM email_interactions
      WHERE interaction_id IS NOT NULL AND ingestion_time <= interaction_time + INTERVAL 24 HOUR
      QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY ingestion_time, send_id DESC NULLS LAST,
          recipient_email DESC NULLS LAST, interaction_type DESC NULLS LAST, interaction_time DESC NULLS LAST,
          details DESC NULLS LAST) = 1)
GROUP BY ALL
"""


def test_hourly_counts_use_the_row_ingested_first(spark, odd_dir):
    got = [tuple(r) for r in runs.stream_hourly_interaction_counts(spark, odd_dir).collect()]
    _, want = duckdb_rows(odd_dir, FIRST_COUNTED)
    assert same_rows(got, want), differences(got, want)


@pytest.mark.parametrize("query", [runs.stream_dedup_sends, runs.stream_account_send_volume])
def test_streams_read_tables_in_part_files(spark, tiny_dir, query):
    parts = new_run_dir(spark, "parts")
    spark.read.parquet(f"{tiny_dir}/send_messages.parquet").repartition(3).write.parquet(f"{parts}/send_messages.parquet")
    rows = normalise(query(spark, parts).collect())
    assert rows and rows == normalise(query(spark, tiny_dir).collect())


def test_rejects_of_all_tables_are_kept_and_replaced_per_day(spark, tiny_dir):
    root, day, as_of = new_run_dir(spark, "silver"), dt.date(2025, 6, 16), dt.datetime(2025, 9, 1)
    feeds = Feeds(spark, tiny_dir)
    noon = F.lit(dt.datetime(2025, 6, 16, 12))
    nameless = Feeds(spark, tiny_dir)
    nameless.sends = feeds.sends.union(feeds.sends.limit(2).withColumn("send_id", F.lit(None)).withColumn("event_time", noon))
    nameless.interactions = feeds.interactions.union(
        feeds.interactions.limit(1).withColumn("interaction_id", F.lit(None)).withColumn("interaction_time", noon))
    jobs.run_silver(spark, nameless, root, day, as_of)
    schema = "table_name string, record string, process_date date"
    rejects = lambda: {(r[0], r[1]) for r in spark.read.schema(schema).parquet(f"{root}/silver/rejects")
                       .groupBy("table_name").count().collect()}
    assert rejects() == {("campaign_base", 2), ("email_interactions_cleaned", 1)}
    jobs.run_silver(spark, nameless, root, day + dt.timedelta(days=1), as_of)
    assert rejects() == {("campaign_base", 2), ("email_interactions_cleaned", 1)}
    jobs.run_silver(spark, feeds, root, day, as_of)
    assert rejects() == set()


def test_one_current_version_without_a_date(spark):
    subscribers = spark.createDataFrame([("s", "a", "x@y.org", "active", None), ("s", "b", "x@y.org", "active", None)],
                                        "subscriber_id string, account_id string, email string, subscription_status string, date_added timestamp")
    interactions = spark.createDataFrame([], "interaction_id string, send_id string, recipient_email string, "
                                         "interaction_type string, interaction_time timestamp, details string, ingestion_time timestamp")
    versions = star.subscriber_history(subscribers, interactions).orderBy("version_no").collect()
    assert [r.is_current for r in versions] == [False, True]


def test_no_blacklist_counts_zero_without_ansi(spark, tiny_dir):
    servers = Feeds(spark, tiny_dir).servers.withColumn("blacklist_status", F.lit(None).cast("string"))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        counts = latest_server_status(servers, dt.datetime(2025, 9, 1)).select("blacklist_count").distinct().collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [r[0] for r in counts] == [0]


def test_star_tables_have_the_rows_of_their_queries(spark, tiny_dir):
    got = {r.table_name: r.row_count for r in jobs.star_schema_build(spark, tiny_dir).collect()}
    want = {"dim_subscriber": star.dim_subscriber_history, "dim_campaign": star.dim_campaign, "dim_server": star.dim_server,
            "dim_account": star.dim_account, "fact_campaign_interactions": star.fact_campaign_interactions,
            "fact_subscriber_engagement": jobs.fact_subscriber_engagement, "fact_server_health": jobs.fact_server_health,
            "fact_account_performance": jobs.fact_account_performance}
    assert got == {name: query(spark, tiny_dir).count() for name, query in want.items()}


def test_star_reads_its_large_feeds_once(spark, tiny_dir):
    f, reads = Feeds(spark, tiny_dir), {}
    for name in ("sends", "interactions"):
        rows = reads[name] = spark.sparkContext.accumulator(0)
        count = F.udf(lambda _, rows=rows: rows.add(1) or True, "boolean").asNondeterministic()
        feed = getattr(f, name)
        setattr(f, name, feed.filter(count(feed.columns[0])))
    jobs.build_star(spark, f, new_run_dir(spark, "star"), dt.datetime(2025, 9, 1))
    plain = Feeds(spark, tiny_dir)
    assert {name: rows.value for name, rows in reads.items()} == {
        "sends": plain.sends.count(), "interactions": plain.interactions.count()}


def test_delay_quantiles_are_near_their_rank(spark, small_dir):
    delays: dict[str, list[int]] = {}
    rows = silver.response_delay(spark, small_dir).join(
        silver.interactions_with_account(spark, small_dir).select("interaction_id", "account_id"), "interaction_id")
    for r in rows.filter("account_id IS NOT NULL AND response_delay_sec IS NOT NULL").collect():
        delays.setdefault(r.account_id, []).append(r.response_delay_sec)
    got = estimates.approx_response_delay_quantiles(spark, small_dir).collect()
    assert {r.account_id: r.n for r in got} == {account: len(values) for account, values in delays.items()}
    for r in got:
        values = sorted(delays[r.account_id])
        for q, value in ((0.5, r.p50_sec), (0.9, r.p90_sec), (0.99, r.p99_sec)):
            first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
            target = -(-q * len(values) // 1)
            assert first - 0.01 * r.n <= target <= last + 0.01 * r.n


@pytest.mark.parametrize("query", [jobs.silver_backfill
                                   ])
def test_empty_tables_give_an_empty_result(spark, tiny_dir, query):
    empty = new_run_dir(spark, "empty")
    for name in ("email_sends", "email_interactions", "subscribers", "delivery_servers", "send_server"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    result = query(spark, empty)
    assert result.columns and result.count() == 0

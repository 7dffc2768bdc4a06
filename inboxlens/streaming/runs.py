"""Run the streaming jobs once over a folder of feed files.

Each function starts its queries with ``availableNow`` (process everything
present, then stop), waits for them, and returns what the sinks hold, read
back in batch.  The sinks and checkpoints live in a fresh folder under the
shared root (``spark.checkpoint.dir``).  In production the same ``start_*``
functions run with a processing-time trigger against Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.sources.schemas import BRONZE_INTERACTIONS, SEND_MESSAGES
from inboxlens.sources.tables import Feeds, path_exists, stream_feed
from inboxlens.session import new_run_dir, prepare
from inboxlens.plans.silver import latest_sends
from inboxlens.streaming import sends as S
from inboxlens.streaming.alerts import start_spam_alerts
from inboxlens.streaming.interactions import start_hourly_counts

ONCE = {"availableNow": True}


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_feed(spark, tables_dir, "send_messages", SEND_MESSAGES)


def stream_sends_raw(spark: SparkSession, tables_dir: str, tap_format: str | None = "console") -> DataFrame:
    """Decode the send stream into bronze rows with no validation; console tap."""
    prepare(spark)
    run = new_run_dir(spark, "stream_sends_raw")
    qs = S.start_raw(_messages(spark, tables_dir), f"{run}/bronze", f"{run}/checkpoint",
                     trigger=ONCE, tap_format=tap_format)
    S.await_all(qs)
    return spark.read.parquet(f"{run}/bronze")


def stream_sends_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated send stream: bronze and quarantine sinks, labelled by sink."""
    prepare(spark)
    run = new_run_dir(spark, "stream_sends_validated")
    qs = S.start_validated(_messages(spark, tables_dir), f"{run}/bronze", f"{run}/quarantine",
                           f"{run}/checkpoints", trigger=ONCE)
    S.await_all(qs)
    good = (spark.read.parquet(f"{run}/bronze")
            .withColumn("sink", F.lit("bronze"))
            .withColumn("error_flag", F.lit(None).cast("string"))
            .withColumn("failed_rules", F.lit(None).cast("array<string>"))
            .withColumn("raw_value", F.lit(None).cast("string")))
    bad = spark.read.parquet(f"{run}/quarantine").withColumn("sink", F.lit("quarantine"))
    cols = ["partition_no", "msg_offset", "sink", *S.SEND_FIELDS, "ingest_ts", "error_flag",
            "failed_rules", "raw_value"]
    return good.select(*cols).unionByName(bad.select(*cols))


def stream_dedup_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First message of each send_id from the send stream."""
    prepare(spark)
    run = new_run_dir(spark, "stream_dedup_sends")
    q = S.start_append_new(S.dedup_rows(_messages(spark, tables_dir)), f"{run}/sends",
                           f"{run}/checkpoint", ["send_id"], order=list(S.FIRST_MESSAGE), trigger=ONCE)
    S.await_all([q])
    return spark.read.parquet(f"{run}/sends").select(
        "send_id", "partition_no", "msg_offset", "account_id", "recipient_count",
        "message_size_kb", "event_time", "ingestion_time")


def stream_upsert_campaign_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each micro-batch of valid stream sends into the campaign table."""
    prepare(spark)
    run = new_run_dir(spark, "stream_upsert_campaign_base")
    q = S.start_merge(S.valid_rows_for_merge(_messages(spark, tables_dir)), f"{run}/campaign_base",
                      f"{run}/checkpoint", ["send_id"], order=list(S.FIRST_MESSAGE),
                      keep_latest=True, trigger=ONCE)
    S.await_all([q])
    return spark.read.parquet(f"{run}/campaign_base").select(
        "send_id", "partition_no", "msg_offset", "account_id", "sender_email",
        F.col("message_subject").alias("subject"), "event_time", "ingestion_time")


def stream_account_send_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-account, per-day totals of distinct valid sends and recipients."""
    prepare(spark)
    run = new_run_dir(spark, "stream_account_send_volume")
    firsts, totals = f"{run}/first_sends", f"{run}/totals"

    def refresh_totals(session: SparkSession) -> None:
        S.account_volume(session.read.parquet(firsts)).write.mode("overwrite").parquet(totals)

    q = S.start_merge(S.valid_rows_for_merge(_messages(spark, tables_dir)), firsts,
                      f"{run}/checkpoint", ["send_id"], order=list(S.FIRST_MESSAGE),
                      keep_latest=False, trigger=ONCE, after=refresh_totals)
    S.await_all([q])
    return spark.read.parquet(totals)


def stream_hourly_interaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly interaction counts by type with a 24-hour lateness limit."""
    prepare(spark)
    run = new_run_dir(spark, "stream_hourly_interaction_counts")
    src = stream_feed(spark, tables_dir, "email_interactions", BRONZE_INTERACTIONS)
    q = start_hourly_counts(src, f"{run}/interactions", f"{run}/counts", f"{run}/checkpoint", trigger=ONCE)
    S.await_all([q])
    return spark.read.parquet(f"{run}/counts")


def stream_spam_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per campaign at the time of its fifth spam report, with the campaign's account."""
    prepare(spark)
    run = new_run_dir(spark, "stream_spam_alerts")
    source = stream_feed(spark, tables_dir, "email_interactions", BRONZE_INTERACTIONS)
    S.await_all([start_spam_alerts(source, f"{run}/alerts", f"{run}/checkpoint", trigger=ONCE)])
    schema = "send_id string, alert_time timestamp"
    alerts = (spark.read.schema(schema).parquet(f"{run}/alerts") if path_exists(spark, f"{run}/alerts")
              else spark.createDataFrame([], schema))
    accounts = latest_sends(Feeds(spark, tables_dir).sends, columns=["account_id"])
    return alerts.join(accounts, "send_id", "left").select("send_id", "account_id", "alert_time")

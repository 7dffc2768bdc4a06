"""Batch jobs around the send stream: replay stored messages, publish sends
as messages, route the combined feed by topic, validate landed sends and
view batch and stream sends together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.quality import validate_sends
from inboxlens.sources.messages import decode_sends, encode_sends, route_rows, write_messages
from inboxlens.sources.schemas import SEND_FIELDS
from inboxlens.session import new_run_dir, prepare
from inboxlens.sources.tables import Feeds


def replay_send_messages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every stored send message in one batch run."""
    prepare(spark)
    frames = Feeds(spark, tables_dir).messages
    return decode_sends(frames).select("partition_no", "msg_offset", "broker_time", *SEND_FIELDS)


def publish_send_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode bronze sends as send-topic messages and write them to a text sink."""
    prepare(spark)
    run = new_run_dir(spark, "publish_send_messages")
    write_messages(encode_sends(Feeds(spark, tables_dir).sends), f"{run}/topics")
    return (spark.read.schema("msg_key string, payload string, topic_name string")
            .json(f"{run}/topics").select("topic_name", "msg_key", "payload"))


def route_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route combined feed rows to topics by the id they carry."""
    prepare(spark)
    run = new_run_dir(spark, "route_feed_records")
    write_messages(route_rows(Feeds(spark, tables_dir).router_feed), f"{run}/topics")
    return (spark.read.schema("row_id long, payload string, topic_name string")
            .json(f"{run}/topics").select("row_id", "topic_name", "payload"))


def split_sends(sends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and quarantined rows of landed sends, by the stream's rules."""
    checked = validate_sends(sends)
    accepted = checked.filter(F.col("is_valid")).select(*SEND_FIELDS)
    quarantined = checked.filter(~F.col("is_valid")).select(*SEND_FIELDS, "error_flag", "failed_rules")
    return accepted, quarantined


def validate_bronze_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed sends and write accepted and quarantined rows apart."""
    prepare(spark)
    run = new_run_dir(spark, "validate_bronze_sends")
    accepted, quarantined = split_sends(Feeds(spark, tables_dir).sends)
    accepted.write.parquet(f"{run}/accepted")
    quarantined.write.parquet(f"{run}/quarantine")
    ok = spark.read.parquet(f"{run}/accepted").select(
        "send_id", "account_id", "ingestion_time", F.lit(True).alias("is_valid"),
        F.array().cast("array<string>").alias("failed_rules"),
        F.lit(None).cast("string").alias("error_flag"))
    bad = spark.read.parquet(f"{run}/quarantine").select(
        "send_id", "account_id", "ingestion_time", F.lit(False).alias("is_valid"),
        "failed_rules", "error_flag")
    return ok.unionByName(bad)


def backlog_rows(messages: DataFrame, sends: DataFrame) -> DataFrame:
    """Sends with quarantined messages: how many, since when, why, and where a valid copy was found.

    ``found_in`` is ``stream`` or else ``batch`` (a landed send), NULL where
    the send is still missing.  Messages without a send id can't be matched.
    """
    checked = validate_sends(decode_sends(messages)).filter(F.col("send_id").isNotNull())
    held = ~F.col("is_valid")
    per_send = checked.groupBy("send_id").agg(
        F.count_if(held).alias("held_messages"), F.min(F.when(held, F.col("broker_time"))).alias("first_held_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("failed_rules")))).alias("failed_rules"),
        F.max("is_valid").alias("streamed"))
    landed = (validate_sends(sends).filter(F.col("is_valid")).select("send_id").distinct()
              .withColumn("landed", F.lit(True)))
    found = F.when(F.col("streamed"), "stream").when(F.col("landed"), "batch")
    return per_send.filter("held_messages > 0").join(landed, "send_id", "left").select(
        "send_id", "held_messages", "first_held_at", "failed_rules", found.alias("found_in"))


def quarantine_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends set aside by validation, and whether a valid copy exists elsewhere."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return backlog_rows(f.messages, f.sends)


def all_sends(sends: DataFrame, frames: DataFrame) -> DataFrame:
    batch = sends.select(F.lit("batch").alias("source"), *SEND_FIELDS)
    stream = decode_sends(frames).select(F.lit("stream").alias("source"), *SEND_FIELDS)
    return batch.unionByName(stream).withColumn("event_date", F.to_date("event_time"))


def all_bronze_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze send from the batch feed and the decoded stream, by source."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return all_sends(f.sends, f.messages)

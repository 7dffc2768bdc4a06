"""Silver tables kept complete by arrival: whatever was ingested is merged, whatever day it tells of.

A job that picks rows by event day misses those that arrive after their day
has run.  This one picks them by the day they were ingested, and keeps a record
of the days already merged, so that each run reads only what is new.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import ts_lit
from inboxlens.operators.dedup import latest_per_key
from inboxlens.operators.merge import upsert_table
from inboxlens.plans.silver import campaign_columns, interaction_columns
from inboxlens.session import DEFAULT_AS_OF, materialise, new_run_dir, prepare
from inboxlens.sources.tables import Feeds, append_table, path_exists, table_path

ARRIVALS = "table_name string, arrival_date date, arrived_ids long, inserted_ids long, replaced_ids long, event_days long"
DAYS_AT_ONCE = 31


@dataclass(frozen=True)
class Target:
    """A silver table that is fed by arrival."""

    table: str
    key: str
    event_time: str
    columns: Callable[[DataFrame, dt.datetime, Sequence[str]], DataFrame]


CAMPAIGNS = Target("campaign_base", "send_id", "event_time", campaign_columns)
INTERACTIONS = Target("email_interactions_cleaned", "interaction_id", "interaction_time", interaction_columns)


def arrived_on(days: list[dt.date | None]) -> Column:
    """Rows ingested on one of some neighbouring days; None stands for rows without a time of arrival."""
    dated = [d for d in days if d is not None]
    test = F.lit(False)
    if dated:
        test = (F.col("ingestion_time") >= ts_lit(dated[0])) & (
            F.col("ingestion_time") < ts_lit(dated[-1] + dt.timedelta(days=1)))
    return test | F.col("ingestion_time").isNull() if None in days else test


def count_arrivals(ids: DataFrame, held: DataFrame | None, key: str) -> DataFrame:
    """Per day of arrival: its ids, and those never seen before; ``ids`` has a row per id with its days."""
    if held is None:
        ids = ids.withColumn("held", F.lit(None).cast("boolean"))
    else:
        ids = ids.join(held.select(key, F.lit(True).alias("held")), key, "left")
    return (ids.select("held", F.posexplode(F.sort_array("days")).alias("place", "day"))
            .groupBy(F.col("day.arrival_date").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("arrived_ids"),
                 F.count_if((F.col("place") == 0) & F.col("held").isNull()).alias("inserted_ids")))


def merge_days(spark: SparkSession, rows: DataFrame, root: str, target: Target, as_of: dt.datetime) -> list[Row]:
    """Merge rows of neighbouring arrival days; returns each day's ids and how many of them are new.

    Of several rows of an id the latest ingested stays, which is what merging
    the days one after another leaves.  Merging the last days again changes
    nothing.  The rows are read once, for the merge and the counts.
    """
    path = table_path(root, "silver", target.table)
    days = F.collect_set(F.struct(F.to_date("ingestion_time").alias("arrival_date")))  # a struct, so that NULL is a day too
    picked = latest_per_key(rows, [target.key], ["ingestion_time"], measures={"days": days})
    picked = materialise(target.columns(picked, as_of, ["days"]).withColumn("event_date", F.to_date("event_time")))
    source = picked.drop("days")
    held = spark.read.schema(source.schema).parquet(path) if path_exists(spark, path) else None
    brought = count_arrivals(picked.select(target.key, "days"), held, target.key).collect()  # one row per day
    upsert_table(spark, source, path, [target.key], partition_by="event_date")
    return brought


def merge_arrivals(spark: SparkSession, feed: DataFrame, root: str, target: Target, as_of: dt.datetime,
                   days_at_once: int = DAYS_AT_ONCE) -> None:
    """Merge every arrival day after the last recorded one, in ascending order.

    Each step takes up to ``days_at_once`` days and records them when they are
    merged, so a run that stops goes on where it was.  Rows without an id are
    left out.  Rows without a time of arrival go before all others, so they
    are merged by the first run only.
    """
    feed = feed.filter(F.col(target.key).isNotNull())
    record = table_path(root, "silver", "arrivals")
    if path_exists(spark, record):
        done = [r[0] for r in spark.read.schema(ARRIVALS).parquet(record)
                .filter(F.col("table_name") == target.table).select("arrival_date").collect()]
        if done:
            last = max((d for d in done if d is not None), default=None)
            feed = feed.filter(F.col("ingestion_time") >= ts_lit(last + dt.timedelta(days=1)) if last else
                               F.col("ingestion_time").isNotNull())
    event_days = dict(feed.groupBy(F.to_date("ingestion_time"))
                      .agg(F.count_distinct(F.to_date(target.event_time))).collect())  # one row per day of arrival
    days = sorted(event_days, key=lambda day: (day is not None, day))
    for start in range(0, len(days), days_at_once):
        some = days[start:start + days_at_once]
        brought = [(target.table, day, ids, new, ids - new, event_days[day])
                   for day, ids, new in merge_days(spark, feed.filter(arrived_on(some)), root, target, as_of)]
        append_table(spark.createDataFrame(brought, ARRIVALS).coalesce(1), record)


def silver_catchup_by_arrival(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge all sends and interactions into silver by the day they arrived; what each day brought."""
    prepare(spark)
    f, root = Feeds(spark, tables_dir), new_run_dir(spark, "silver_catchup_by_arrival")
    merge_arrivals(spark, f.sends, root, CAMPAIGNS, as_of)
    merge_arrivals(spark, f.interactions, root, INTERACTIONS, as_of)
    record = table_path(root, "silver", "arrivals")
    return spark.read.schema(ARRIVALS).parquet(record) if path_exists(spark, record) else spark.createDataFrame([], ARRIVALS)

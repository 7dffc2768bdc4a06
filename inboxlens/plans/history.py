"""The engagement fact for past days, as it would have stood each evening.

Running the daily snapshot once per past day would read all interactions once
per day.  Here running totals per address give the standing of all days in one
pass: a subscriber's snapshot and an address's totals both hold for a stretch
of days, and each overlap of the two gives the rows of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from inboxlens.functions.columns import date_lit, weighted_score
from inboxlens.operators.dedup import latest_per_key
from inboxlens.plans.gold import ENGAGEMENT_WEIGHTS, churn_level, type_count
from inboxlens.plans.silver import INTERACTION_FIELDS, unique_interactions
from inboxlens.session import new_run_dir, prepare
from inboxlens.sources.tables import Feeds, overwrite_partitions, overwrite_table, table_path

TYPES = ("open", "click", "spam", "unsubscribe")
# Days of one subscriber that move to their partitions as one row.
DAYS_TOGETHER = 14


def _stretches(rows: DataFrame, key: str, last: dt.date) -> DataFrame:
    """Each row of a key and day (``since``) holds until the key's next one; ``until`` is its last day."""
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return rows.withColumn("until", F.coalesce(F.date_sub(following, 1), date_lit(last)))


def address_totals(interactions: DataFrame, last: dt.date) -> DataFrame:
    """Interactions per address up to the end of each stretch of days, from its first one on."""
    daily = (interactions.filter(F.col("recipient_email").isNotNull())
             .groupBy("recipient_email", F.to_date("interaction_time").alias("since"))
             .agg(F.count(F.lit(1)).alias("total"), *[type_count(t).alias(t) for t in TYPES]))
    so_far = Window.partitionBy("recipient_email").orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    return _stretches(daily.withColumns({c: F.sum(c).over(so_far) for c in ("total", *TYPES)}), "recipient_email", last)


def engagement_history(subscribers: DataFrame, interactions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the engagement fact for every day from ``first`` to ``last``, with ``evaluation_date``.

    ``interactions`` are deduplicated.  A day counts what took place until its
    end, however late that was ingested.
    """
    until_last = F.to_date("date_added") <= date_lit(last)
    dated = subscribers.filter(until_last).withColumn("since", F.to_date("date_added"))
    snapshots = _stretches(latest_per_key(dated, ["subscriber_id", "since"], ["date_added"]), "subscriber_id", last)
    totals = address_totals(interactions.filter(F.to_date("interaction_time") <= date_lit(last)), last)
    # Before its first interaction an address has no totals.
    before = totals.groupBy("recipient_email").agg(F.date_sub(F.min("since"), 1).alias("until")).select(
        "recipient_email", F.lit("0001-01-01").cast("date").alias("since"), "until")
    totals = totals.unionByName(before, allowMissingColumns=True).withColumnsRenamed(
        {"since": "total_since", "until": "total_until"})
    both = snapshots.join(totals, (F.col("email") == F.col("recipient_email"))
                          & (F.col("total_since") <= F.col("until")) & (F.col("since") <= F.col("total_until")), "left")
    start = F.greatest("since", "total_since", date_lit(first))
    end = F.least("until", "total_until")
    # A row moves once per block of days and becomes one row per day where it is written.
    block_of = lambda day: F.floor(F.date_diff(day, date_lit(first)) / DAYS_TOGETHER).cast("int")
    blocks = (both.filter(start <= end)
              .select("subscriber_id", "account_id", "total", *TYPES, start.alias("start"), end.alias("end"),
                      F.explode(F.sequence(block_of(start), block_of(end))).alias("block"))
              .hint("rebalance", F.col("block")))
    opens = F.date_add(date_lit(first), F.col("block") * DAYS_TOGETHER)
    days = F.sequence(F.greatest("start", opens), F.least("end", F.date_add(opens, DAYS_TOGETHER - 1)))
    rates = {f"{t}_rate": F.col(t) / F.col("total") for t in TYPES}
    return (blocks.withColumns(rates)
            .select("subscriber_id", "account_id", F.col("total").alias("total_interactions"), *rates,
                    weighted_score(ENGAGEMENT_WEIGHTS).alias("engagement_score"), F.explode(days).alias("evaluation_date"))
            .withColumn("evaluation_time", F.expr("timestamp(evaluation_date) + INTERVAL '1' DAY - INTERVAL '0.000001' SECOND")))


def interaction_days(interactions: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The first and the last UTC day with an interaction."""
    span = interactions.agg(F.min("interaction_time").cast("date"), F.max("interaction_time").cast("date")).first()
    return None if span[0] is None else (span[0], span[1])


def write_engagement_days(subscribers: DataFrame, interactions: DataFrame, path: str, first: dt.date,
                          last: dt.date) -> StructType:
    """Write the fact's partitions of some days, leaving those of other days; returns the table's columns."""
    rows = engagement_history(subscribers, interactions, first, last)
    # With a file open for each of its days, a task need not sort its rows by day.
    conf, open_files = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(open_files)
    conf.set(open_files, str(2 * DAYS_TOGETHER))
    try:
        overwrite_partitions(rows, path, "evaluation_date")
    finally:
        conf.set(open_files, before)
    return rows.schema


def daily_standing(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day from ``first`` to ``last``: subscribers, those with a score, its mean, and those at high risk."""
    days = fact.sparkSession.range((last - first).days + 1).select(
        F.date_add(date_lit(first), F.col("id").cast("int")).alias("evaluation_date"))
    standing = fact.groupBy("evaluation_date").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count("engagement_score").alias("engaged_subscribers"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        F.count_if(churn_level() == "High").alias("high_risk_subscribers"))
    return days.join(standing, "evaluation_date", "left").fillna(
        0, ["subscribers", "engaged_subscribers", "high_risk_subscribers"])


def engagement_fact_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the engagement fact of every day from the first interaction to the last; returns a summary per day."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    root = new_run_dir(spark, "engagement_fact_backfill")
    unique = unique_interactions(f.interactions, INTERACTION_FIELDS).filter(F.col("interaction_time").isNotNull()).select(
        "recipient_email", "interaction_type", "interaction_time")
    # Read for the span of days and for the totals, so deduplicated once.
    overwrite_table(unique, table_path(root, "staging", "interactions"))
    interactions = spark.read.schema(unique.schema).parquet(table_path(root, "staging", "interactions"))
    # Without interactions there is no day to fill.
    first, last = interaction_days(interactions) or (dt.date(1970, 1, 2), dt.date(1970, 1, 1))
    path = table_path(root, "star", "fact_subscriber_engagement")
    schema = write_engagement_days(f.subscribers, interactions, path, first, last)
    return daily_standing(spark.read.schema(schema).parquet(path), first, last)

"""Hourly interaction counts from the interaction feed read as a stream.

A row counts when it was ingested at most 24 hours after the interaction.
Each interaction id counts once, by its on-time row that was ingested first.
Such a row may come in a later micro-batch than another row of the same id, so
the rows that count are kept in a keyed table, which every batch is merged
into, and the counts are taken from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inboxlens.streaming.sends import start_merge


def on_time(interactions: DataFrame, hours: int = 24) -> DataFrame:
    """Rows ingested no later than ``hours`` after the interaction, with an id."""
    bound = F.col("interaction_time") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return interactions.filter(F.col("interaction_id").isNotNull()
                               & F.col("ingestion_time").isNotNull()
                               & (F.col("ingestion_time") <= bound))


def hourly_counts(interactions: DataFrame) -> DataFrame:
    """Interactions per UTC hour and type."""
    return (interactions.groupBy(F.date_trunc("hour", "interaction_time").alias("window_start"), "interaction_type")
            .agg(F.count(F.lit(1)).alias("interactions")))


def start_hourly_counts(interactions: DataFrame, counted: str, counts: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the rows that count under ``counted`` and their hourly counts under ``counts``."""
    def refresh(session: SparkSession) -> None:
        hourly_counts(session.read.parquet(counted)).write.mode("overwrite").parquet(counts)

    # The greatest version of an id is the one ingested first, then the one with the greatest other values.
    rows = on_time(interactions).withColumn("age", -F.unix_micros("ingestion_time"))
    return start_merge(rows, counted, checkpoint, ["interaction_id"], order=["age"], keep_latest=True,
                       trigger=trigger, after=refresh)

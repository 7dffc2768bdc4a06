"""Erasing the personal data of people who left long ago, in every feed that names them.

Subscribers go; interactions and form posts stay, so that campaign statistics
keep their counts, but lose what tells who the person was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import date_lit, normalise_address, through_day
from inboxlens.operators.dedup import latest_per_key
from inboxlens.plans.silver import form_field
from inboxlens.session import DEFAULT_AS_OF, materialise, new_run_dir, prepare
from inboxlens.sources.tables import Feeds, overwrite_table, table_path

KEEP_DAYS = 180


def address_digest(address: str | Column) -> Column:
    """What the job remembers of an address, so that it does not store the addresses it erases."""
    return F.sha2(normalise_address(address), 256)


def lapsed_subscribers(subscribers: DataFrame, as_of: dt.datetime, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Ids whose latest snapshot is exactly ``unsubscribed`` and at least ``keep_days`` days old."""
    latest = latest_per_key(subscribers.filter(through_day("date_added", as_of.date())), ["subscriber_id"], ["date_added"])
    return latest.filter((F.col("subscription_status") == "unsubscribed")
                         & (F.datediff(date_lit(as_of), F.to_date("date_added")) >= keep_days)).select("subscriber_id")


def mark_lapsed(subscribers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All rows, with ``erase`` true on every row of a lapsed subscriber."""
    lapsed = lapsed_subscribers(subscribers, as_of).withColumn("erase", F.lit(True))
    return subscribers.join(lapsed, "subscriber_id", "left").withColumn("erase", F.col("erase").isNotNull())


def erased_addresses(marked: DataFrame) -> DataFrame:
    """Digests of addresses that only lapsed subscribers have."""
    return (marked.select(address_digest("email").alias("digest"), "erase").filter(F.col("digest").isNotNull())
            .groupBy("digest").agg(F.min("erase").alias("erase")).filter("erase"))


def mark_named(rows: DataFrame, address: Column, erased: DataFrame) -> DataFrame:
    """All rows, with ``erase`` true on those that name an erased address."""
    rows = rows.withColumn("digest", address_digest(address))
    return rows.join(erased, "digest", "left").withColumn("erase", F.col("erase").isNotNull()).drop("digest")


def blank(marked: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The marked rows with some columns emptied."""
    return marked.withColumns({c: F.when(~F.col("erase"), F.col(c)) for c in columns})


def erase_lapsed(f: Feeds, root: str, as_of: dt.datetime) -> DataFrame:
    """Write the cleaned tables under ``root``; rows before, rows deleted and rows emptied per table.

    Stops with an error if a cleaned table still names an erased address.
    """
    spark = f.spark
    marked = mark_lapsed(f.subscribers, as_of)
    erased = materialise(erased_addresses(marked))
    named = {"email_interactions": (f.interactions, F.col("recipient_email"), ("recipient_email", "details")),
             "form_submissions": (f.forms, form_field("form_data", "email", keep_plus=True), ("form_data", "visitor_ip"))}
    count = (F.count(F.lit(1)), F.count_if("erase"))
    rows, deleted = marked.agg(*count).first()
    report = [("subscribers", rows, deleted, 0)]
    overwrite_table(marked.filter(~F.col("erase")).select(*f.subscribers.columns), table_path(root, "cleaned", "subscribers"))
    for name, (feed, address, columns) in named.items():
        path = table_path(root, "cleaned", name)
        matches = mark_named(feed, address, erased)
        rows, blanked = matches.agg(*count).first()
        report.append((name, rows, 0, blanked))
        overwrite_table(blank(matches, columns).select(*feed.columns), path)
        if not mark_named(spark.read.schema(feed.schema).parquet(path), address, erased).filter("erase").isEmpty():
            raise RuntimeError(f"{name} still names an erased address")
    return spark.createDataFrame(report, "table_name string, row_count long, deleted_rows long, blanked_rows long")


def personal_data_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Erase the personal data of people who unsubscribed at least 180 days ago; rows touched per table."""
    prepare(spark)
    return erase_lapsed(Feeds(spark, tables_dir), new_run_dir(spark, "personal_data_retention"), as_of)

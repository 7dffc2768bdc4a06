"""How many of each month's new subscribers still open or click in later months.

The months in which an address is active are kept as bits of a number, so that
an address is one row, however often it is active.  Subscribers are counted by
(month of signup, bits) before the bits are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import through_day, ts_lit
from inboxlens.plans.silver import INTERACTION_FIELDS, unique_interactions
from inboxlens.session import DEFAULT_AS_OF, prepare
from inboxlens.sources.tables import Feeds

SPAN = 60  # months in one number


def month_number(time: str | Column) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def month_start(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"), F.lit(1))


def retention(subscribers: DataFrame, activity: DataFrame, last_month: Column) -> DataFrame:
    """Per month of signup and month of activity: subscribers, and those of them who were active.

    ``subscribers`` has one row each with email and joined (a time);
    ``activity`` has recipient_email and interaction_time.  A month in which
    nobody at all was active has no row.
    """
    dated = activity.select("recipient_email", month_number("interaction_time").alias("month"))
    bits = (dated.filter(F.col("recipient_email").isNotNull())
            .groupBy(F.col("recipient_email").alias("email"), F.floor(F.col("month") / SPAN).alias("span"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("month") % SPAN).cast("int"))).alias("bits")))
    joined = subscribers.select("email", month_number("joined").alias("cohort"))
    active = (joined.join(bits, "email").groupBy("cohort", "span", "bits").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(SPAN - 1))))
              .filter(F.getbit("bits", F.col("bit")) == 1)
              .groupBy("cohort", (F.col("span") * SPAN + F.col("bit")).alias("month")).agg(F.sum("n").alias("active")))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")).filter(F.col("cohort") <= last_month)
    grid = (sizes.withColumn("month", F.explode(F.sequence("cohort", last_month)))
            .join(dated.select("month").distinct(), "month"))
    return grid.join(active, ["cohort", "month"], "left").select(
        month_start("cohort").alias("cohort_month"), month_start("month").alias("activity_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active_subscribers"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention_rate"))


def signup_cohort_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of each month's new subscribers who open or click in later months."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    # The latest snapshot gives the address, the earliest one the month of signup.
    snapshot = F.struct("date_added", "account_id", "email", "subscription_status")
    subscribers = (f.subscribers.filter(F.col("subscriber_id").isNotNull() & through_day("date_added", as_of.date()))
                   .groupBy("subscriber_id").agg(F.max(snapshot)["email"].alias("email"), F.min("date_added").alias("joined")))
    activity = unique_interactions(f.interactions, INTERACTION_FIELDS).filter(
        F.col("interaction_type").isin("open", "click") & (F.col("interaction_time") <= ts_lit(as_of)))
    return retention(subscribers, activity, month_number(ts_lit(as_of)))

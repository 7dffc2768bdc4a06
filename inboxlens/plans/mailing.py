"""Mailing lists: whom each account may write to next, and why others were left out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import first_match, is_email, normalise_address, normalise_label
from inboxlens.plans.audience import suppressed_addresses
from inboxlens.plans.silver import subscriber_rows
from inboxlens.session import DEFAULT_AS_OF, materialise, new_run_dir, prepare
from inboxlens.sources.tables import Feeds, overwrite_table


def judged_addresses(subscribers: DataFrame, suppressed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every account's addresses, once each, with the first reason not to mail them (NULL: mail them).

    Case and white space around an address don't tell two apart.  An address
    counts as active if any of the account's subscribers with it is.
    """
    base = subscriber_rows(subscribers, as_of.date(), as_of).select(
        "account_id", normalise_address("email").alias("email"), "subscriber_id",
        F.coalesce(normalise_label("subscription_status") == "active", F.lit(False)).alias("active"))
    held = (base.filter(F.col("account_id").isNotNull() & F.col("email").isNotNull()).groupBy("account_id", "email")
            .agg(F.min("subscriber_id").alias("subscriber_id"), F.max("active").alias("active")))
    reason = first_match([(~is_email("email"), "malformed"), (F.col("suppressed").isNotNull(), "suppressed"),
                          (~F.col("active"), "inactive")], None)
    return (held.join(suppressed.select("email", F.lit(True).alias("suppressed")), "email", "left")
            .select("account_id", "email", "subscriber_id", reason.alias("excluded_for")))


def write_mailing_lists(judged: DataFrame, suppressed: DataFrame, path: str) -> None:
    """Write the addresses to be mailed, each account's together; fails if a suppressed one is among them."""
    lists = judged.filter(F.col("excluded_for").isNull()).select("account_id", "email", "subscriber_id")
    overwrite_table(lists.repartitionByRange("account_id", "email").sortWithinPartitions("account_id", "email"), path)
    written = judged.sparkSession.read.schema(lists.schema).parquet(path)
    if not written.join(suppressed, "email", "left_semi").isEmpty():
        raise ValueError(f"the mailing lists in {path} hold suppressed addresses")


def mailing_list_build(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write each account's mailing list; returns all addresses, those left out with the reason."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    suppressed = materialise(suppressed_addresses(f.interactions, f.subscribers, as_of).select("email"))
    judged = materialise(judged_addresses(f.subscribers, suppressed, as_of))
    write_mailing_lists(judged, suppressed, f"{new_run_dir(spark, 'mailing_list_build')}/lists")
    return judged

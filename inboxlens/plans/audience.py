"""Audience reports: who may be mailed, who is dormant, who is the same person,
where form traffic comes from and how subscribers split by status.

Addresses are compared normalised (trimmed, lower-cased) where a report is
about people, and exactly as written where it mirrors the marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import normalise_address, normalise_label
from inboxlens.operators.components import connected_components
from inboxlens.operators.neighbours import with_neighbours
from inboxlens.plans.gold import engagement_rows
from inboxlens.plans.silver import INTERACTION_FIELDS, clean_forms, subscriber_rows, unique_interactions
from inboxlens.session import DEFAULT_AS_OF, DEFAULT_DAY, prepare
from inboxlens.sources.tables import Feeds

SUPPRESSING_TYPES = ("spam", "unsubscribe", "bounce")
SUPPRESSING_STATUSES = ("unsubscribed", "bounced")


def suppressed_addresses(interactions: DataFrame, subscribers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Addresses that must not be mailed, with the strongest reason."""
    ints = (unique_interactions(interactions, INTERACTION_FIELDS)
            .filter(F.col("interaction_type").isin(*SUPPRESSING_TYPES))
            .select(normalise_address("recipient_email").alias("email"),
                    F.col("interaction_type").alias("kind"), F.lit(1).alias("n")))
    status = (subscriber_rows(subscribers, as_of.date(), as_of)
              .filter(F.col("subscription_status").isin(*SUPPRESSING_STATUSES))
              .select(normalise_address("email").alias("email"), F.lit("status").alias("kind"),
                      F.lit(0).alias("n")))
    both = ints.unionByName(status).filter(F.col("email").isNotNull())
    flags = {k: F.max((F.col("kind") == k).cast("int")) for k in (*SUPPRESSING_TYPES, "status")}
    agg = both.groupBy("email").agg(*[v.alias(f"has_{k}") for k, v in flags.items()],
                                    F.sum("n").cast("long").alias("events"))
    reason = F.when(F.col("has_spam") == 1, "spam").when(F.col("has_unsubscribe") == 1, "unsubscribe") \
              .when(F.col("has_bounce") == 1, "bounce").otherwise("status")
    return agg.select("email", reason.alias("reason"), "events")


def dormant_rows(subscribers: DataFrame, interactions: DataFrame, as_of: dt.datetime,
                 days: int = 30) -> DataFrame:
    eng = engagement_rows(subscribers, interactions, as_of, keep_status=True)
    return (eng.filter((F.col("subscription_status") == "active")
                       & (F.col("total_interactions").isNull()
                          | (F.col("days_since_last_event") >= days)))
            .select("subscriber_id", "account_id", "days_since_last_event"))


def reactivations(subscribers: DataFrame, interactions: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Interactions that end a pause of at least ``days`` days, per subscriber of the address.

    Pauses are found once per address; subscribers that share it share them.
    An address's first interaction ends no pause.
    """
    events = unique_interactions(interactions, INTERACTION_FIELDS).filter(
        F.col("recipient_email").isNotNull() & F.col("interaction_time").isNotNull())
    gap = F.date_diff(F.to_date("interaction_time"), F.to_date("prev_interaction_time"))
    returned = (with_neighbours(events, ["recipient_email"], "interaction_time", ["interaction_id"], ["interaction_time"])
                .withColumn("gap_days", gap).filter(F.col("gap_days") >= days))
    base = subscriber_rows(subscribers, as_of.date(), as_of).select("subscriber_id", "account_id", "email")
    return base.join(returned, base["email"] == returned["recipient_email"]).select(
        "subscriber_id", "account_id", "interaction_id", "interaction_type", "send_id",
        F.col("interaction_time").alias("returned_at"), "gap_days")


def identity_clusters(subscribers: DataFrame) -> DataFrame:
    """Subscribers linked through shared normalised addresses, transitively."""
    nodes = subscribers.filter(F.col("subscriber_id").isNotNull()).select("subscriber_id").distinct()
    edges = (subscribers.filter(F.col("subscriber_id").isNotNull())
             .select("subscriber_id", normalise_address("email").alias("address"))
             .filter(F.col("address").isNotNull()))
    comp = connected_components(nodes, edges, "subscriber_id", "address")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "subscriber_id", F.col("component").alias("cluster_id"), "cluster_size")


def form_funnel(forms: DataFrame, subscribers: DataFrame, as_of: dt.datetime) -> DataFrame:
    cleaned = clean_forms(forms, as_of)
    known = (subscribers.select(normalise_address("email").alias("__addr"))
             .filter(F.col("__addr").isNotNull()).distinct()
             .withColumn("__known", F.lit(1)))
    rows = (cleaned.withColumn("__addr", normalise_address("email"))
            .join(known, "__addr", "left"))
    t = F.col("time_to_submit_sec")
    return (rows.groupBy(normalise_label("utm_source").alias("utm_source"),
                         normalise_label("utm_medium").alias("utm_medium"),
                         normalise_label("utm_campaign").alias("utm_campaign"))
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_if(F.col("email").isNotNull()).alias("with_email"),
                 F.count_if(F.col("__known") == 1).alias("known_subscribers"),
                 F.avg(F.when(t >= 0, t)).alias("avg_time_to_submit_sec")))


# ---------------------------------------------------------------- reports

def suppression_list(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Addresses that reported spam, unsubscribed, bounced or whose status says so."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return suppressed_addresses(f.interactions, f.subscribers, as_of)


def dormant_subscribers(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active subscribers without an interaction in the last 30 days."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return dormant_rows(f.subscribers, f.interactions, as_of)


def subscriber_reactivation(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Subscribers who came back after 30 days or more, with the campaign that won them back."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return reactivations(f.subscribers, f.interactions, as_of)


def subscriber_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber records grouped into people through shared addresses."""
    prepare(spark)
    return identity_clusters(Feeds(spark, tables_dir).subscribers)


def utm_form_funnel(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Form submissions by traffic source, medium and campaign."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return form_funnel(f.forms, f.subscribers, as_of)


def subscriber_status_by_account(spark: SparkSession, tables_dir: str,
                                 day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Subscribers per account and normalised status as of a day."""
    prepare(spark)
    base = subscriber_rows(Feeds(spark, tables_dir).subscribers, day, DEFAULT_AS_OF)
    return (base.groupBy("account_id", normalise_label("subscription_status").alias("status"))
            .agg(F.count(F.lit(1)).alias("subscribers")))

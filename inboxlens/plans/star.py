"""Reporting star schema: four dimensions and four facts.

Dimensions: subscriber history (type 2), campaign, server, account.  Facts:
campaign interactions (one row per interaction), and daily snapshots of
subscriber engagement, server health and account performance, each written
into the partition of its evaluation date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators.neighbours import with_neighbours
from inboxlens.plans.gold import account_rows, account_rows_of, engagement_of, engagement_rows, recommendation_rows
from inboxlens.plans.silver import (
    INTERACTION_FIELDS,
    delay_since, latest_sends, latest_server_status, server_at_send, subscriber_rows, unique_interactions,
)
from inboxlens.session import DEFAULT_AS_OF, prepare
from inboxlens.sources.tables import Feeds

VERSIONED = ("account_id", "email", "subscription_status")
# What the star reads of each send.
STAR_SENDS = ["account_id", "sender_email", "message_subject", "event_time"]


def subscriber_history(subscribers: DataFrame, interactions: DataFrame) -> DataFrame:
    """Type-2 versions: a new version whenever account, email or status changes."""
    return versions_with_activity(subscribers, unique_interactions(interactions, INTERACTION_FIELDS))


def versions_with_activity(subscribers: DataFrame, interactions: DataFrame) -> DataFrame:
    """The subscriber history from deduplicated interactions."""
    snaps = subscribers.filter(F.col("subscriber_id").isNotNull()).distinct()
    order = [F.col(c).asc_nulls_first() for c in VERSIONED]
    values = F.struct(*[F.col(c) for c in VERSIONED])
    prev = F.struct(*[F.col(f"prev_{c}").alias(c) for c in VERSIONED])
    starts = (with_neighbours(snaps, ["subscriber_id"], "date_added", order, list(VERSIONED))
              .filter(~F.col("has_prev") | ~values.eqNullSafe(prev))
              .select(*snaps.columns))
    ends = with_neighbours(starts, ["subscriber_id"], "date_added", order, ["date_added"], previous=False,
                           following=True, rank_in_key=True)
    versions = (ends
                .select("subscriber_id", F.col("rank_in_key").cast("int").alias("version_no"),
                        *VERSIONED, F.col("date_added").alias("valid_from"),
                        F.col("next_date_added").alias("valid_to"),
                        (~F.col("has_next")).alias("is_current")))
    activity = (interactions.filter(F.col("recipient_email").isNotNull())
                .groupBy("recipient_email")
                .agg(F.min("interaction_time").alias("first_event_time"),
                     F.max("interaction_time").alias("last_event_time")))
    joined = versions.join(activity, versions["email"] == activity["recipient_email"], "left")
    return joined.select("subscriber_id", "version_no", *VERSIONED, "first_event_time",
                         "last_event_time", "valid_from", "valid_to", "is_current")


def campaign_dimension(sends: DataFrame, send_server: DataFrame, servers: DataFrame) -> DataFrame:
    """One row per campaign; ``sends`` must be unique by send_id."""
    camp = sends.filter(F.col("event_time").isNotNull())
    status = server_at_send(camp, send_server, servers).select("send_id", "status")
    return camp.join(status, "send_id", "left").select(
        "send_id", "account_id", F.col("message_subject").alias("subject"), "sender_email",
        "event_time", "status")


def server_dimension(servers: DataFrame, as_of: dt.datetime) -> DataFrame:
    return latest_server_status(servers, as_of).select(
        "server_id", "ip_address", "current_score", "status", "blacklist_count", "blacklist_status")


def account_dimension(accounts: DataFrame, sends: DataFrame) -> DataFrame:
    """One row per account; ``sends`` must be unique by send_id."""
    last = sends.groupBy("account_id").agg(F.max("event_time").alias("last_activity"))
    return accounts.join(last, "account_id", "left").select(
        "account_id", "account_name", "industry", "region", "created_at", "last_activity")


def resolved_interactions(interactions: DataFrame, sends: DataFrame, subscribers: DataFrame,
                          as_of: dt.datetime) -> DataFrame:
    """Deduplicated interactions with their campaign's account, their subscriber and response delay.

    A shared address resolves to the least subscriber of the campaign's
    account, else the least subscriber overall.  Both come from one row per
    address, so the interaction grain is kept and the rows move once for both.
    ``sends`` must be unique by send_id.
    """
    # One join brings both the account and the send time, so a mass send's rows move once.
    sent = sends.select("send_id", "account_id", F.col("event_time").alias("__sent"))
    ints = (interactions.join(sent, "send_id", "left")
            .withColumn("response_delay_sec", delay_since("__sent", "interaction_time")).drop("__sent"))
    base = subscriber_rows(subscribers, as_of.date(), as_of).filter(F.col("email").isNotNull())
    in_account = F.when(F.col("account_id").isNotNull(), F.struct("account_id", "least"))
    known = (base.groupBy("email", "account_id").agg(F.min("subscriber_id").alias("least"))
             .groupBy("email").agg(F.min("least").alias("__any"),
                                   F.map_from_entries(F.collect_list(in_account)).alias("__by_account")))
    return ints.join(known, ints["recipient_email"] == known["email"], "left").select(
        "interaction_id", "send_id", "recipient_email", "interaction_type", "interaction_time", "account_id",
        F.coalesce(F.try_element_at("__by_account", "account_id"), "__any").alias("subscriber_id"), "response_delay_sec")


def interaction_fact(resolved: DataFrame) -> DataFrame:
    """One row per interaction with its campaign, subscriber and response delay."""
    return resolved.select("interaction_id", "send_id", "subscriber_id", "interaction_type",
                           F.col("interaction_time").alias("event_time"), "response_delay_sec")


NOT_IN_ENGAGEMENT_FACT = ("avg_response_delay_sec", "days_since_last_event")
NOT_IN_ACCOUNT_FACT = ("landing_conversion_rate", "improvement_suggestion")


def engagement_fact(subscribers: DataFrame, interactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    return engagement_rows(subscribers, interactions, as_of).drop(*NOT_IN_ENGAGEMENT_FACT)


def engagement_fact_of(subscribers: DataFrame, interactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The engagement fact from deduplicated interactions."""
    return engagement_of(subscriber_rows(subscribers, as_of.date(), as_of), interactions, as_of).drop(*NOT_IN_ENGAGEMENT_FACT)


def server_health_fact(servers: DataFrame, as_of: dt.datetime) -> DataFrame:
    return recommendation_rows(latest_server_status(servers, as_of), as_of).select(
        "server_id", "current_score", "blacklist_count", "recommended_action", "evaluation_time")


def account_performance_fact(f: Feeds, as_of: dt.datetime) -> DataFrame:
    return account_rows(f, as_of).drop(*NOT_IN_ACCOUNT_FACT)


def account_performance_fact_of(f: Feeds, sends: DataFrame, interactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The account fact from deduplicated sends, and deduplicated interactions with the account of their send."""
    return account_rows_of(f, sends, interactions, as_of).drop(*NOT_IN_ACCOUNT_FACT)


# ---------------------------------------------------------------- queries

def dim_subscriber_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 subscriber dimension with validity intervals and a current flag."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return subscriber_history(f.subscribers, f.interactions)


def dim_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign dimension with the delivery server's status at send time."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return campaign_dimension(latest_sends(f.sends, columns=STAR_SENDS), f.send_server, f.servers)


def dim_server(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Server dimension: each server's latest address, score, status and blacklists."""
    prepare(spark)
    return server_dimension(Feeds(spark, tables_dir).servers, as_of)


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account dimension with the time of each account's latest campaign."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return account_dimension(f.accounts, latest_sends(f.sends, columns=["account_id", "event_time"]))


def fact_campaign_interactions(spark: SparkSession, tables_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Interaction fact with campaign, resolved subscriber and response delay."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return interaction_fact(resolved_interactions(
        unique_interactions(f.interactions, INTERACTION_FIELDS),
        latest_sends(f.sends, columns=["account_id", "event_time"]), f.subscribers, as_of))

"""Profiles of people: subscriber records that share addresses, with all that was done from these.

Interactions are summed per address and campaign before they meet a person,
so that neither a busy address nor a mass send is gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import normalise_address
from inboxlens.plans.audience import identity_clusters
from inboxlens.plans.silver import INTERACTION_FIELDS, clean_forms, unique_interactions
from inboxlens.session import DEFAULT_AS_OF, materialise, prepare
from inboxlens.sources.tables import Feeds


def _latest(column: str) -> Column:
    """The column's value in the latest submission that has one."""
    version = F.struct("event_time", "submission_id", column)
    return F.max(F.when(F.col(column).isNotNull(), version))[column].alias(column)


def profile_rows(subscribers: DataFrame, interactions: DataFrame, forms: DataFrame) -> DataFrame:
    """One row per person; ``forms`` are cleaned submissions, the others as they landed.

    Every address belongs to one person at most, since sharing it is what
    makes two records one person.  What came from unknown addresses is left out.
    """
    clusters = identity_clusters(subscribers).select("subscriber_id", "cluster_id")
    records = materialise(subscribers.join(clusters, "subscriber_id").select(
        "cluster_id", "subscriber_id", "account_id", normalise_address("email").alias("address")).distinct())
    people = records.groupBy("cluster_id").agg(
        F.count_distinct("subscriber_id").alias("subscribers"), F.count_distinct("address").alias("addresses"),
        F.count_distinct("account_id").alias("accounts"))
    owners = records.filter(F.col("address").isNotNull()).select("address", "cluster_id").distinct()

    per_send = (unique_interactions(interactions, INTERACTION_FIELDS)
                .groupBy(normalise_address("recipient_email").alias("address"), "send_id")
                .agg(F.count(F.lit(1)).alias("n"), F.max("interaction_time").alias("last")))
    activity = (per_send.join(owners, "address").groupBy("cluster_id", "send_id")
                .agg(F.sum("n").alias("n"), F.max("last").alias("last"))
                .groupBy("cluster_id").agg(F.sum("n").alias("interactions"), F.count("send_id").alias("campaigns"),
                                           F.max("last").alias("last_interaction_at")))
    posts = (forms.withColumn("address", normalise_address("email")).join(owners, "address").groupBy("cluster_id")
             .agg(F.count(F.lit(1)).alias("submissions"), _latest("name"), _latest("company")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return people.join(activity, "cluster_id", "left").join(posts, "cluster_id", "left").select(
        "cluster_id", "subscribers", "addresses", "accounts", count("interactions"), count("campaigns"),
        "last_interaction_at", count("submissions"), "name", "company")


def person_profiles(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Who each person is across accounts and addresses, and all they did."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return profile_rows(f.subscribers, f.interactions, clean_forms(f.forms, as_of))

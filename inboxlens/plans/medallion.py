"""The whole warehouse, layer by layer: each is filled only from the one before.

Bronze takes the feeds as they landed.  Silver deduplicates bronze, once for
all that follows.  Gold summarises silver, with the two small link tables that
tell which send a landing page and which account a server profile belongs to.
Every table is replaced whole, so a second run over the same feeds leaves the
same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import parse_list_text
from inboxlens.plans.gold import (
    account_marks, add_up_rates, churn_rows, engagement_of, insight_rows, recommendation_rows, send_rates,
)
from inboxlens.plans.messaging import all_sends
from inboxlens.plans.silver import (
    campaign_columns, campaigns, clean_forms, interaction_rows, latest_server_status, subscriber_rows, with_account,
)
from inboxlens.session import DEFAULT_AS_OF, materialise, new_run_dir, prepare
from inboxlens.sources.tables import Feeds
from inboxlens.sources.warehouse import (
    LAYERS, append_rows, create_tables, describe_tables, drop_tables, read_table, replace_table,
)


def landed_rows(f: Feeds, sends: DataFrame) -> dict[str, DataFrame]:
    """Rows of each bronze table as the feeds bring them."""
    servers = f.servers.withColumn("blacklist_status", parse_list_text("blacklist_status"))
    return {"email_send_stream": sends, "email_interactions": f.interactions, "email_delivery_servers": servers,
            "form_submissions": f.forms, "subscribers": f.subscribers}


def fill_bronze(f: Feeds, prefix: str = "") -> None:
    """Every row of the feeds and every message of the send stream, decoded."""
    for name, rows in landed_rows(f, all_sends(f.sends, f.messages)).items():
        replace_table(rows, "bronze", name, prefix)


def fill_silver(sends: DataFrame, interactions: DataFrame, servers: DataFrame, forms: DataFrame,
                subscribers: DataFrame, as_of: dt.datetime, prefix: str = "") -> None:
    """The latest version of every id, over all days, with quality flags and decoded fields."""
    for name, rows in (("campaign_base", campaign_columns(campaigns(sends), as_of)),
                       ("email_interactions_cleaned", interaction_rows(interactions, as_of)),
                       ("subscriber_base", subscriber_rows(subscribers, as_of.date(), as_of)),
                       ("form_submissions_cleaned", clean_forms(forms, as_of)),
                       ("server_status_enriched", latest_server_status(servers, as_of))):
        replace_table(rows, "silver", name, prefix)


def fill_gold(spark: SparkSession, landing_send: DataFrame, profile_account: DataFrame, as_of: dt.datetime,
              prefix: str = "") -> None:
    """The five marts; churn reads the engagement mart just written.

    Campaigns and accounts share one summary of the interactions per send.
    """
    camp = read_table(spark, "silver", "campaign_base", prefix)
    interactions = read_table(spark, "silver", "email_interactions_cleaned", prefix).select(
        "interaction_id", "send_id", "recipient_email", "interaction_type", F.col("event_time").alias("interaction_time"))
    forms = read_table(spark, "silver", "form_submissions_cleaned", prefix)
    servers = read_table(spark, "silver", "server_status_enriched", prefix)
    rates = materialise(send_rates(interactions))
    replace_table(insight_rows(camp, rates, as_of), "gold", "campaign_content_insights", prefix)
    base = read_table(spark, "silver", "subscriber_base", prefix)
    replace_table(engagement_of(base, interactions, as_of), "gold", "subscriber_engagement_score", prefix)
    engagement = read_table(spark, "gold", "subscriber_engagement_score", prefix)
    replace_table(churn_rows(engagement), "gold", "subscriber_churn_risk_prediction", prefix)
    replace_table(recommendation_rows(servers, as_of), "gold", "server_profile_recommendation", prefix)
    accounts = account_marks(
        camp, add_up_rates(with_account(rates, camp)), with_account(forms.join(landing_send, "landing_id", "left"), camp),
        servers.join(profile_account, "profile_id", "left"), as_of)
    replace_table(accounts, "gold", "account_score_summary", prefix)


def table_counts(spark: SparkSession, layers: tuple[str, ...] = tuple(LAYERS), prefix: str = "") -> DataFrame:
    """Per table: its rows and the distinct values of its first column, counted in one job."""
    counts = [read_table(spark, layer, name, prefix).agg(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(schema.names[0]).alias("distinct_ids"))
        for layer in layers for name, (schema, _) in LAYERS[layer].items()]
    report = reduce(DataFrame.unionByName, counts)
    return spark.createDataFrame(report.collect(), report.schema)  # one row per table


def build(f: Feeds, as_of: dt.datetime, root: str, prefix: str = "") -> None:
    """Create the tables where they are missing, and fill all three layers."""
    spark = f.spark
    create_tables(spark, root, prefix)
    fill_bronze(f, prefix)
    sends, interactions, servers, forms, subscribers = (
        read_table(spark, "bronze", name, prefix).select(*schema.names) for name, (schema, _) in LAYERS["bronze"].items())
    fill_silver(sends, interactions, servers, forms, subscribers, as_of, prefix)
    fill_gold(spark, f.landing_send, f.profile_account, as_of, prefix)


def medallion_build(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build all fifteen tables from the feeds; rows and distinct ids per table."""
    prepare(spark)
    build(Feeds(spark, tables_dir), as_of, new_run_dir(spark, "warehouse"))
    return table_counts(spark)


def seeded_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up a new warehouse with bronze rows from the feeds, and list its columns as read back by name.

    The tables are created once more after they are filled, which must keep
    every row.  This warehouse leaves the catalog afterwards.
    """
    prepare(spark)
    f, root = Feeds(spark, tables_dir), new_run_dir(spark, "seeded")
    prefix = f"{root.rpartition('/')[2].replace('-', '_')}_"
    try:
        create_tables(spark, root, prefix)
        for name, rows in landed_rows(f, f.sends).items():
            append_rows(rows, "bronze", name, prefix)
        create_tables(spark, root, prefix)
        return describe_tables(spark, prefix)
    finally:
        drop_tables(spark, prefix)


def gold_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the five marts from silver tables, each replaced whole, and report their rows.

    Silver is built from the landed feeds first, in a warehouse of its own.
    """
    prepare(spark)
    f, prefix = Feeds(spark, tables_dir), "marts_"
    create_tables(spark, new_run_dir(spark, "gold_refresh"), prefix)
    fill_silver(f.sends, f.interactions, f.servers, f.forms, f.subscribers, as_of, prefix)
    fill_gold(spark, f.landing_send, f.profile_account, as_of, prefix)
    return table_counts(spark, ("gold",), prefix).select(F.col("table_name").alias("mart_name"), "row_count")

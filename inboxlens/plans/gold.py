"""Gold marts: campaign insights, subscriber engagement, churn risk, server
recommendations and account health.

Every mart aggregates the large feed (interactions) by its own key first and
joins the small per-key result afterwards, so a hot send or a hot recipient
is combined map-side and never multiplies rows.  Rates are shares of all of
a group's interactions, bounces and odd types included; a group with no
interactions keeps NULL measures rather than 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import (
    days_since, first_match, text_length, ts_lit, weighted_score,
)
from inboxlens.plans.silver import (
    INTERACTION_FIELDS,
    campaigns, forms_accounts, interactions_accounts, latest_sends, latest_server_status, servers_accounts,
    subscriber_rows, unique_forms, unique_interactions, with_account,
)
from inboxlens.session import DEFAULT_AS_OF, prepare
from inboxlens.sources.tables import Feeds


def share(type_name: str, type_col: str = "interaction_type") -> Column:
    """Share of the group's rows whose type is exactly ``type_name``."""
    return F.count_if(F.col(type_col) == F.lit(type_name)) / F.count(F.lit(1))


def type_count(type_name: str, type_col: str = "interaction_type") -> Column:
    return F.count_if(F.col(type_col) == F.lit(type_name))


# ---------------------------------------------------------------- campaigns

def send_rates(interactions: DataFrame) -> DataFrame:
    """Per send_id: interaction total, open and click shares, and the counts that accounts add up."""
    return (interactions.groupBy("send_id")
            .agg(F.count(F.lit(1)).alias("total_interactions"),
                 share("open").alias("open_rate"),
                 share("click").alias("click_rate"),
                 type_count("open").alias("opens"),
                 type_count("click").alias("clicks"),
                 type_count("spam").alias("spam_reports")))


def campaign_insight_rows(sends: DataFrame, interactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per campaign: interaction rates and subject length, from sends and interactions as they landed."""
    camp = campaigns(sends).withColumnRenamed("message_subject", "subject")
    return insight_rows(camp, send_rates(unique_interactions(interactions, INTERACTION_FIELDS)), as_of)


def insight_rows(camp: DataFrame, rates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The campaign mart from deduplicated campaigns and their ``send_rates``; content columns as placeholders."""
    return camp.join(rates, "send_id", "left").select(
        "send_id", "account_id", "subject",
        text_length("subject").cast("int").alias("subject_length"),
        F.lit(None).cast("int").alias("body_length"),
        F.lit(None).cast("string").alias("template_name"),
        F.lit(None).cast("int").alias("element_count"),
        F.lit(False).alias("has_cta_button"),
        F.lit(True).alias("is_text_only"),
        "total_interactions", "open_rate", "click_rate",
        F.lit(None).cast("string").alias("content_style"),
        F.lit(None).cast("string").alias("recommendation"),
        ts_lit(as_of).alias("evaluation_time"),
    )


def content_features(body: str = "message_body", subject_length: str = "subject_length") -> dict[str, Column]:
    """Content columns derived from an HTML or text body."""
    b = F.col(body)
    elements = F.regexp_count(b, F.lit("<[A-Za-z]")).cast("int")
    has_cta = F.lower(b).contains("<button")
    template = F.when(b.rlike('data-template="[^"]*"'),
                      F.regexp_extract(b, 'data-template="([^"]*)"', 1))
    return {
        "body_length": F.length(b).cast("int"),
        "template_name": template,
        "element_count": elements,
        "has_cta_button": has_cta,
        "is_text_only": elements == 0,
        "content_style": first_match([(elements == 0, "text"), (elements <= 10, "light"),
                                      (elements > 10, "rich")], None),
        "recommendation": first_match([(~has_cta, "Add a call to action"),
                                       (F.col(subject_length) > 60, "Shorten subject")], None),
    }


def campaign_content_rows(sends: DataFrame, interactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    camp = campaigns(sends)
    rates = send_rates(unique_interactions(interactions, INTERACTION_FIELDS))
    feats = content_features()
    return (camp.join(rates, "send_id", "left")
            .withColumn("subject_length", text_length("message_subject").cast("int"))
            .select("send_id", "subject_length",
                    feats["body_length"].alias("body_length"),
                    feats["template_name"].alias("template_name"),
                    feats["element_count"].alias("element_count"),
                    feats["has_cta_button"].alias("has_cta_button"),
                    feats["is_text_only"].alias("is_text_only"),
                    "total_interactions", "open_rate", "click_rate",
                    feats["content_style"].alias("content_style"),
                    feats["recommendation"].alias("recommendation"),
                    ts_lit(as_of).alias("evaluation_time")))


# ---------------------------------------------------------------- subscribers

ENGAGEMENT_WEIGHTS = (("open_rate", 0.4), ("click_rate", 0.4), ("spam_rate", -0.1),
                      ("unsubscribe_rate", -0.1))


def recipient_rates(interactions: DataFrame) -> DataFrame:
    """Per recipient address: total, four type shares and the latest time."""
    return (interactions.filter(F.col("recipient_email").isNotNull())
            .groupBy("recipient_email")
            .agg(F.count(F.lit(1)).alias("total_interactions"),
                 share("open").alias("open_rate"),
                 share("click").alias("click_rate"),
                 share("spam").alias("spam_rate"),
                 share("unsubscribe").alias("unsubscribe_rate"),
                 F.max("interaction_time").alias("last_time")))


def engagement_rows(subscribers: DataFrame, interactions: DataFrame, as_of: dt.datetime,
                    keep_status: bool = False) -> DataFrame:
    """Per subscriber of the base through the day of ``as_of``: engagement."""
    return engagement_of(subscriber_rows(subscribers, as_of.date(), as_of),
                         unique_interactions(interactions, INTERACTION_FIELDS), as_of, keep_status)


def engagement_of(base: DataFrame, interactions: DataFrame, as_of: dt.datetime,
                  keep_status: bool = False) -> DataFrame:
    """The engagement mart from the subscriber base and deduplicated interactions."""
    base = base.select("subscriber_id", "account_id", "email", "subscription_status")
    rates = recipient_rates(interactions)
    joined = base.join(rates, base["email"] == rates["recipient_email"], "left")
    cols = [
        "subscriber_id", "account_id", "total_interactions", "open_rate", "click_rate",
        "spam_rate", "unsubscribe_rate",
        F.lit(None).cast("double").alias("avg_response_delay_sec"),
        days_since("last_time", as_of).cast("int").alias("days_since_last_event"),
        weighted_score(ENGAGEMENT_WEIGHTS).alias("engagement_score"),
        ts_lit(as_of).alias("evaluation_time"),
    ]
    if keep_status:
        cols.append("subscription_status")
    return joined.select(*cols)


def churn_score() -> Column:
    return F.lit(1.0) - F.col("engagement_score")


def churn_level(high: float = 0.7, medium: float = 0.4, no_data_label: str = "Low") -> Column:
    return first_match([(churn_score() > high, "High"), (churn_score() > medium, "Medium")], no_data_label)


def churn_rows(engagement: DataFrame, high: float = 0.7, medium: float = 0.4,
               no_data_label: str = "Low") -> DataFrame:
    """Churn risk as one minus engagement, banded High / Medium / Low."""
    return engagement.select(
        "subscriber_id", "account_id",
        churn_score().alias("churn_risk_score"),
        churn_level(high, medium, no_data_label).alias("churn_risk_level"),
        "days_since_last_event", "total_interactions", "unsubscribe_rate", "spam_rate",
        "evaluation_time",
    )


# ---------------------------------------------------------------- servers

def recommendation_rows(status: DataFrame, as_of: dt.datetime) -> DataFrame:
    """An action and a reason per server status row."""
    action = first_match([(F.col("blacklist_count") > 1, "Investigate Blacklist"),
                          (F.col("current_score") < 50, "Review Server Health")], "No Action")
    reason = first_match([(F.col("blacklist_count") > 1, "Multiple blacklists detected"),
                          (F.col("current_score") < 50, "Low server score")], "All metrics normal")
    return status.select(
        "server_id", "ip_address", "current_score", "status", "blacklist_count",
        action.alias("recommended_action"), reason.alias("recommendation_reason"),
        ts_lit(as_of).alias("evaluation_time"),
    )


# ---------------------------------------------------------------- accounts

def conversion_by_account(attributed_interactions: DataFrame, attributed_forms: DataFrame) -> DataFrame:
    """Per account: clicks, submissions and submissions per click.

    One union and one aggregation instead of a full outer join of two
    aggregates.  0 with clicks but no forms; NULL with no clicks.
    """
    marks = (attributed_interactions
             .select("account_id", (F.col("interaction_type") == F.lit("click")).cast("long").alias("c"),
                     F.lit(0).cast("long").alias("f"))
             .unionByName(attributed_forms.select("account_id", F.lit(0).cast("long").alias("c"),
                                                  F.lit(1).cast("long").alias("f"))))
    agg = (marks.filter(F.col("account_id").isNotNull())
           .groupBy("account_id")
           .agg(F.sum(F.coalesce("c", F.lit(0))).alias("clicks"), F.sum("f").alias("form_submissions")))
    return agg.withColumn("landing_conversion_rate",
                          F.when(F.col("clicks") > 0, F.col("form_submissions") / F.col("clicks")))


def account_rows(f: Feeds, as_of: dt.datetime, with_conversion: bool = False) -> DataFrame:
    """The account mart from the feeds; sends and interactions are deduplicated once."""
    sends = latest_sends(f.sends, columns=["account_id", "event_time"])
    interactions = with_account(unique_interactions(f.interactions, INTERACTION_FIELDS), sends)
    return account_rows_of(f, sends, interactions, as_of, with_conversion)


def account_rows_of(f: Feeds, sends: DataFrame, interactions: DataFrame, as_of: dt.datetime,
                    with_conversion: bool = False) -> DataFrame:
    """The account mart from deduplicated sends, and deduplicated interactions with the account of their send."""
    return account_marks(sends.filter(F.col("event_time").isNotNull()), account_rates(interactions),
                         with_account(unique_forms(f.forms, ["landing_id"]).join(f.landing_send, "landing_id", "left"), sends),
                         servers_accounts(f.servers, f.profile_account, as_of), as_of, with_conversion)


def account_rates(interactions: DataFrame) -> DataFrame:
    """Per account: interaction total, clicks, open and spam shares, from interactions that carry their account."""
    return (interactions.filter(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("total_interactions"), type_count("click").alias("clicks"),
                 share("open").alias("open_rate"), share("spam").alias("spam_rate")))


def add_up_rates(rates: DataFrame) -> DataFrame:
    """The same as ``account_rates``, from ``send_rates`` that carry the account of their send."""
    total = F.sum("total_interactions")
    return (rates.filter(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(total.alias("total_interactions"), F.sum("clicks").alias("clicks"),
                 (F.sum("opens") / total).alias("open_rate"), (F.sum("spam_reports") / total).alias("spam_rate")))


def account_marks(camp: DataFrame, rates: DataFrame, forms: DataFrame, servers: DataFrame,
                  as_of: dt.datetime, with_conversion: bool = False) -> DataFrame:
    """Per sending account (NULL included): campaigns, rates, forms, server score.

    ``camp`` holds one row per campaign and ``rates`` one per account; forms
    and servers carry the account they are attributed to.
    """
    base = camp.groupBy("account_id").agg(F.count(F.lit(1)).alias("total_campaigns_sent"))
    f_agg = (forms.filter(F.col("account_id").isNotNull()).groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("total_form_submissions")))
    s_agg = (servers.filter(F.col("account_id").isNotNull()).groupBy("account_id")
             .agg(F.avg("current_score").alias("avg_server_score")))
    out = base.join(rates, "account_id", "left").join(f_agg, "account_id", "left") \
              .join(s_agg, "account_id", "left")
    rate = F.lit(None).cast("double")
    if with_conversion:
        rate = F.when(F.col("clicks") > 0, F.coalesce("total_form_submissions", F.lit(0)) / F.col("clicks"))
    spam = F.col("spam_rate")
    return out.select(
        "account_id", "total_campaigns_sent", "total_interactions", "open_rate", "spam_rate",
        "total_form_submissions", rate.alias("landing_conversion_rate"), "avg_server_score",
        first_match([(spam < 0.05, "Good")], "Risk").alias("account_health"),
        first_match([(spam >= 0.05, "Reduce spam reports")], None).alias("improvement_suggestion"),
        ts_lit(as_of).alias("evaluation_time"),
    )


# ---------------------------------------------------------------- reports

def campaign_insights(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per campaign: interaction total, open and click rates and subject length."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return campaign_insight_rows(f.sends, f.interactions, as_of)


def campaign_content_insights(spark: SparkSession, tables_dir: str,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Campaign mart with content features of the body and a recommendation."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return campaign_content_rows(f.sends, f.interactions, as_of)


def subscriber_engagement(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per subscriber: rates by address, recency and a weighted engagement score."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return engagement_rows(f.subscribers, f.interactions, as_of)


def churn_risk(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per subscriber: churn risk as one minus engagement, banded High/Medium/Low."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return churn_rows(engagement_rows(f.subscribers, f.interactions, as_of))


def server_recommendation(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per delivery server: an action and a reason from blacklists and score."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return recommendation_rows(latest_server_status(f.servers, as_of), as_of)


def account_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per sending account: campaigns, rates, forms, server score and health."""
    prepare(spark)
    return account_rows(Feeds(spark, tables_dir), as_of)


def account_summary_enriched(spark: SparkSession, tables_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account mart with the landing conversion proxy filled in."""
    prepare(spark)
    return account_rows(Feeds(spark, tables_dir), as_of, with_conversion=True)


def landing_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: form submissions divided by clicks."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return conversion_by_account(interactions_accounts(f.interactions, f.sends),
                                 forms_accounts(f.forms, f.landing_send, f.sends))

"""Data-quality and operations reports over the bronze feeds.

Each report aggregates first and reshapes the small result afterwards:
per-rule counts are ``count_if`` columns of one aggregation that are then
unpivoted, rather than one exploded row per rule and record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.functions.columns import EMAIL_PATTERN, list_size, parse_list_text, whole_seconds_between
from inboxlens.functions.quality import interaction_rules, send_rules, send_validation_rules, validate_sends
from inboxlens.operators.dedup import latest_per_key
from inboxlens.operators.neighbours import with_neighbours
from inboxlens.plans.gold import churn_rows, engagement_rows
from inboxlens.plans.silver import campaign_rows, interaction_rows, risk_level
from inboxlens.session import DEFAULT_AS_OF, prepare
from inboxlens.sources.messages import decode_sends
from inboxlens.sources.tables import Feeds


def _unpivot_counts(agg: DataFrame, ids: Sequence[str], names: Sequence[str], value: str,
                    name_col: str = "rule_name") -> DataFrame:
    """Long form of one count column per name."""
    return agg.unpivot(list(ids), [f"__n_{n}" for n in names], name_col, value) \
              .withColumn(name_col, F.regexp_replace(F.col(name_col), "^__n_", ""))


def quality_by_day(rows: DataFrame, feed: str, rule_names: Sequence[str]) -> DataFrame:
    """Per event day and rule: rows, failing rows and the mean quality score."""
    agg = rows.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("data_quality_score").alias("avg_quality_score"),
        *[F.count_if(~F.coalesce(F.col(f"dq_check_{n}"), F.lit(False))).alias(f"__n_{n}")
          for n in rule_names])
    long = _unpivot_counts(agg, ["event_date", "row_count", "avg_quality_score"], rule_names,
                           "failed_rows")
    return long.select(F.lit(feed).alias("feed"), "event_date", "rule_name", "row_count",
                       F.col("failed_rows").cast("long"), "avg_quality_score")


def address_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Valid, invalid and missing addresses per column of one table."""
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [F.count_if(v.rlike(EMAIL_PATTERN)).alias(f"{c}__valid"),
                 F.count_if(v.isNotNull() & ~v.rlike(EMAIL_PATTERN)).alias(f"{c}__invalid"),
                 F.count_if(v.isNull()).alias(f"{c}__null")]
    one = df.agg(*aggs)
    parts = [one.select(F.lit(f"{table}.{c}").alias("source_column"),
                        F.col(f"{c}__valid").alias("valid"), F.col(f"{c}__invalid").alias("invalid"),
                        F.col(f"{c}__null").alias("null_values")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_column", (F.col("valid") + F.col("invalid") + F.col("null_values"))
                      .alias("total_rows"), "valid", "invalid", "null_values")


def replay_profile(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct rows, NULL-key rows, distinct keys and multi-version keys.

    Whole rows are grouped first (exact replays collapse map-side), then the
    distinct rows are grouped by key; the result is one row.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    key_null = None
    for k in keys:
        t = F.col(k).isNull()
        key_null = t if key_null is None else key_null | t
    totals = distinct_rows.agg(
        F.sum("__n").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(key_null, F.col("__n"))), F.lit(0)).alias("null_key_rows"))
    versions = (distinct_rows.filter(~key_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("__v"))
                .agg(F.count(F.lit(1)).alias("distinct_keys"),
                     F.count_if(F.col("__v") >= 2).alias("multi_version_keys")))
    both = totals.unionByName(versions, allowMissingColumns=True)
    names = ["total_rows", "distinct_rows", "null_key_rows", "distinct_keys", "multi_version_keys"]
    return both.agg(*[F.max(n).cast("long").alias(n) for n in names]) \
               .select(F.lit(table).alias("table_name"), *names)


def lag_profile(df: DataFrame, feed: str, event_col: str) -> DataFrame:
    """Per event day: rows, late rows, rows dated ahead and the largest lag."""
    ev, ing = F.col(event_col), F.col("ingestion_time")
    lag = whole_seconds_between(ev, ing)
    has_ing = ing.isNotNull()
    return (df.filter(ev.isNotNull())
            .groupBy(F.to_date(ev).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(has_ing & (ing > ev + F.make_dt_interval(F.lit(0), F.lit(24)))).alias("late_rows"),
                 F.count_if(has_ing & (ev > ing + F.make_dt_interval(F.lit(0), F.lit(48)))).alias("ahead_rows"),
                 F.max(F.when(has_ing, lag)).alias("max_lag_sec"))
            .select(F.lit(feed).alias("feed"), "*"))


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Per broker day and failed rule: quarantined messages."""
    checked = validate_sends(decode_sends(messages)).filter(~F.col("is_valid"))
    names = [r.name for r in send_validation_rules()]
    agg = checked.groupBy(F.to_date("broker_time").alias("broker_date")).agg(
        *[F.count_if(F.array_contains("failed_rules", n)).alias(f"__n_{n}") for n in names])
    return (_unpivot_counts(agg, ["broker_date"], names, "quarantined_messages")
            .filter(F.col("quarantined_messages") > 0)
            .select("broker_date", "rule_name", F.col("quarantined_messages").cast("long")))


def status_transitions(servers: DataFrame) -> DataFrame:
    """Each change of a server's reported status, in report order.

    Reports are compared with their predecessor among the server's distinct
    reports; windows cover one day, so a server with very many reports is
    spread over many tasks.
    """
    reports = servers.filter(F.col("server_id").isNotNull()).distinct()
    rest = [c for c in reports.columns if c not in ("server_id", "event_time", "ingestion_time")]
    order = [F.col(c).asc_nulls_first() for c in ("ingestion_time", *rest)]
    paired = with_neighbours(reports, ["server_id"], "event_time", order, ["status"])
    return (paired.filter(F.col("has_prev") & ~F.col("prev_status").eqNullSafe(F.col("status")))
            .select("server_id", "event_time", F.col("prev_status").alias("from_status"),
                    F.col("status").alias("to_status")))


RISK_LEVELS = ("High", "Medium", "Low")


def daily_risk_levels(servers: DataFrame) -> DataFrame:
    """Servers per risk level at the end of each day of the report span.

    Each server's last report of a day sets its level until the day of its
    next report.  Levels become +1/-1 changes on the days they start and
    stop, summed per (day, level) and accumulated over a calendar of days,
    so no server is repeated for every day it stays unchanged.
    """
    dated = servers.filter(F.col("server_id").isNotNull() & F.col("event_time").isNotNull()) \
                   .withColumn("__day", F.to_date("event_time"))
    last_of_day = latest_per_key(dated, ["server_id", "__day"], ["event_time", "ingestion_time"])
    bl = last_of_day.schema["blacklist_status"].dataType
    items = F.col("blacklist_status") if bl.typeName() == "array" else parse_list_text("blacklist_status")
    levels = (last_of_day.withColumn("blacklist_count", list_size(items))
              .withColumn("risk_level", risk_level())
              .select("server_id", "__day", "risk_level"))
    w = Window.partitionBy("server_id").orderBy("__day")
    spans = levels.withColumn("__next", F.lead("__day").over(w))
    changes = (spans.select(F.col("__day").alias("status_date"), "risk_level", F.lit(1).alias("d"))
               .unionByName(spans.filter(F.col("__next").isNotNull())
                            .select(F.col("__next").alias("status_date"), "risk_level",
                                    F.lit(-1).alias("d")))
               .groupBy("status_date", "risk_level").agg(F.sum("d").alias("d")))
    bounds = servers.filter(F.col("event_time").isNotNull()).agg(
        F.min(F.to_date("event_time")).alias("lo"), F.max(F.to_date("event_time")).alias("hi"))
    calendar = (bounds.select(F.explode(F.sequence("lo", "hi")).alias("status_date"))
                .select("status_date",
                        F.explode(F.array(*[F.lit(x) for x in RISK_LEVELS])).alias("risk_level")))
    run = Window.partitionBy("risk_level").orderBy("status_date") \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(changes, ["status_date", "risk_level"], "left")
            .withColumn("servers", F.sum(F.coalesce("d", F.lit(0))).over(run).cast("long"))
            .filter(F.col("servers") > 0)
            .select("status_date", "risk_level", "servers"))


# ---------------------------------------------------------------- reports

def data_quality_daily_report(spark: SparkSession, tables_dir: str,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per feed, event day and quality rule: rows, failures and mean score."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    s = campaign_rows(f.sends, as_of, day=None)
    i = interaction_rows(f.interactions, as_of, per_day=True)
    return (quality_by_day(s, "sends", [r.name for r in send_rules()])
            .unionByName(quality_by_day(i, "interactions", [r.name for r in interaction_rules()])))


def address_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, invalid and missing addresses in each address column of the feeds."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return (address_counts(f.sends, "email_sends", ["sender_email", "reply_to_email"])
            .unionByName(address_counts(f.subscribers, "subscribers", ["email"]))
            .unionByName(address_counts(f.interactions, "email_interactions", ["recipient_email"])))


def duplicate_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays and conflicting versions in each bronze feed."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    parts = [replay_profile(f.sends, "email_sends", ["send_id"]),
             replay_profile(f.interactions, "email_interactions", ["interaction_id"]),
             replay_profile(f.subscribers, "subscribers", ["subscriber_id"]),
             replay_profile(f.forms, "form_submissions", ["submission_id"]),
             replay_profile(f.servers, "delivery_servers", ["server_id", "event_time"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and event day: late rows, rows dated ahead and the largest lag."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return (lag_profile(f.sends, "email_sends", "event_time")
            .unionByName(lag_profile(f.interactions, "email_interactions", "interaction_time"))
            .unionByName(lag_profile(f.forms, "form_submissions", "event_time"))
            .unionByName(lag_profile(f.servers, "delivery_servers", "event_time")))


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined stream messages per broker day and failed rule."""
    prepare(spark)
    return quarantine_summary(Feeds(spark, tables_dir).messages)


def server_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a delivery server's reported status."""
    prepare(spark)
    return status_transitions(Feeds(spark, tables_dir).servers)


def server_risk_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Servers per risk level as of each day's end."""
    prepare(spark)
    return daily_risk_levels(Feeds(spark, tables_dir).servers)


def churn_level_by_account(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per account and churn level: subscribers and their mean churn score."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    churn = churn_rows(engagement_rows(f.subscribers, f.interactions, as_of))
    return (churn.groupBy("account_id", "churn_risk_level")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.avg("churn_risk_score").alias("avg_churn_risk_score")))

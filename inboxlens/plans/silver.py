"""Silver layer: deduplicated, scored and enriched records.

Pure functions take bronze DataFrames; the functions named after a report
(``campaign_base_day``, ``forms_cleaned`` ...) take ``(spark, tables_dir)``
and read the feeds themselves.

Deduplication keeps, per id, the version with the greatest ingestion time
and then the greatest other values in column order (``latest_per_key``), so
replays and late corrections collapse deterministically.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import (
    list_size, first_match, on_day, parse_list_text, through_day, ts_lit, whole_seconds_between,
)
from inboxlens.functions.quality import interaction_rules, quality_columns, send_rules
from inboxlens.operators.asof import asof_lookup
from inboxlens.operators.dedup import latest_per_key
from inboxlens.session import DEFAULT_AS_OF, DEFAULT_DAY, end_of_day, prepare
from inboxlens.sources.tables import Feeds


# ---------------------------------------------------------------- versions

def latest_sends(sends: DataFrame, keep_null_keys: bool = False,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of each send; NULL send_id rows optionally pass through.

    ``columns`` keeps only those columns (plus send_id) and reads no more.
    """
    return latest_per_key(sends, ["send_id"], ["ingestion_time"], keep_null_keys=keep_null_keys,
                          columns=columns)


def campaigns(sends: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest send versions that have both an id and an event time."""
    if columns is not None and "event_time" not in columns:
        columns = [*columns, "event_time"]
    return latest_sends(sends, columns=columns).filter(F.col("event_time").isNotNull())


# Every interaction column the reports read: all but the free-text details,
# which is last in table order and so never decides which version wins.
INTERACTION_FIELDS = ["send_id", "recipient_email", "interaction_type", "interaction_time"]


def unique_interactions(interactions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL interaction_id: its latest ingested version."""
    return latest_per_key(interactions, ["interaction_id"], ["ingestion_time"], columns=columns)


def unique_forms(forms: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL submission_id: its latest ingested version."""
    return latest_per_key(forms, ["submission_id"], ["ingestion_time"], columns=columns)


# ---------------------------------------------------------------- day slices

def campaign_rows(sends: DataFrame, as_of: dt.datetime, day: dt.date | None = None) -> DataFrame:
    """Silver campaign rows of one event day (all days, keyed by day, if None).

    With ``day=None`` every event day is built at once: the key becomes
    ``(send_id, event day)``, which is what running each day separately gives.
    """
    if day is not None:
        picked = latest_per_key(sends.filter(on_day("event_time", day)), ["send_id"], ["ingestion_time"])
    else:
        dated = sends.filter(F.col("event_time").isNotNull()).withColumn("__day", F.to_date("event_time"))
        picked = latest_per_key(dated, ["send_id", "__day"], ["ingestion_time"]).drop("__day")
    return campaign_columns(picked, as_of)


def campaign_columns(picked: DataFrame, as_of: dt.datetime, more: Sequence[str] = ()) -> DataFrame:
    """Silver columns, quality flags and score of picked send versions, and ``more`` columns as they are."""
    q = quality_columns(send_rules())
    return picked.select(
        "send_id", "account_id", "sender_email",
        F.col("message_subject").alias("subject"),
        F.lit(None).cast("string").alias("server_id"),
        F.lit(None).cast("string").alias("server_ip"),
        F.lit(None).cast("string").alias("status"),
        "event_time",
        ts_lit(as_of).alias("ingestion_time"),
        *[v.alias(k) for k, v in q.items()],
        *more,
    )


def interaction_rows(interactions: DataFrame, as_of: dt.datetime,
                     day: dt.date | None = None, per_day: bool = False) -> DataFrame:
    """Silver interaction rows of one day, or of all days when ``day`` is None.

    With ``per_day`` every interaction day is built at once, keyed by
    ``(interaction_id, day)`` as separate daily runs would key it.
    """
    if day is not None:
        picked = unique_interactions(interactions.filter(on_day("interaction_time", day)))
    elif per_day:
        dated = (interactions.filter(F.col("interaction_time").isNotNull())
                 .withColumn("__day", F.to_date("interaction_time")))
        picked = latest_per_key(dated, ["interaction_id", "__day"], ["ingestion_time"]).drop("__day")
    else:
        picked = unique_interactions(interactions)
    return interaction_columns(picked, as_of)


def interaction_columns(picked: DataFrame, as_of: dt.datetime, more: Sequence[str] = ()) -> DataFrame:
    """Silver columns, quality flags and score of picked interaction versions, and ``more`` columns as they are."""
    q = quality_columns(interaction_rules())
    return picked.select(
        "interaction_id", "send_id", "recipient_email", "interaction_type",
        F.col("interaction_time").alias("event_time"),
        F.lit(None).cast("int").alias("response_delay_sec"),
        "details",
        ts_lit(as_of).alias("ingestion_time"),
        *[v.alias(k) for k, v in q.items()],
        *more,
    )


def subscriber_rows(subscribers: DataFrame, day: dt.date, as_of: dt.datetime) -> DataFrame:
    """Latest snapshot of every subscriber added up to ``day``, activity empty."""
    picked = latest_per_key(subscribers.filter(through_day("date_added", day)),
                            ["subscriber_id"], ["date_added"])
    return picked.select(
        "subscriber_id", "account_id", "email", "subscription_status",
        F.lit(0).cast("int").alias("total_interactions"),
        F.lit(None).cast("string").alias("last_event_type"),
        F.lit(None).cast("timestamp").alias("first_event_time"),
        F.lit(None).cast("timestamp").alias("last_event_time"),
        ts_lit(as_of).alias("ingestion_time"),
    )


# ---------------------------------------------------------------- forms

def form_field(form_data: str, key: str, keep_plus: bool = False):
    """Value of the first ``key=`` pair of url-encoded form text, decoded.

    An absent key or empty value gives NULL; ``%XX`` decodes as UTF-8 and
    ``+`` as a space (kept as ``+`` with ``keep_plus``); a value that does
    not decode stays exactly as written.
    """
    pairs = F.split(F.col(form_data), "&")
    pair = F.try_element_at(F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(key)), F.lit(1))
    value = F.substring(pair, F.instr(pair, "=") + 1, F.lit(1 << 30))
    raw = F.when((F.instr(pair, "=") > 0) & (value != F.lit("")), value)
    to_decode = F.regexp_replace(raw, r"\+", "%2B") if keep_plus else raw
    return F.coalesce(F.try_url_decode(to_decode), raw)


def clean_forms(forms: DataFrame, as_of: dt.datetime, day: dt.date | None = None) -> DataFrame:
    """Deduplicated submissions with name, email and company decoded."""
    picked = unique_forms(forms)
    if day is not None:
        picked = picked.filter(on_day("event_time", day))
    return picked.select(
        "submission_id", "landing_id", "visitor_ip", "utm_source", "utm_medium", "utm_campaign",
        "time_to_submit_sec",
        form_field("form_data", "name").alias("name"),
        form_field("form_data", "email", keep_plus=True).alias("email"),
        form_field("form_data", "company").alias("company"),
        "event_time",
        ts_lit(as_of).alias("ingestion_time"),
    )


# ---------------------------------------------------------------- servers

def risk_level(count_col: str = "blacklist_count", score_col: str = "current_score"):
    return first_match([
        (F.col(count_col) > 1, "High"),
        ((F.col(count_col) == 1) | (F.col(score_col) < 50), "Medium"),
    ], "Low")


def latest_server_status(servers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest report per server up to ``as_of`` with blacklist count and risk.

    ``blacklist_status`` may be list text (feed files) or an array (bronze).
    """
    upto = servers.filter(F.col("event_time") <= ts_lit(as_of))
    picked = latest_per_key(upto, ["server_id"], ["event_time", "ingestion_time"])
    bl = picked.schema["blacklist_status"].dataType
    items = F.col("blacklist_status") if bl.typeName() == "array" else parse_list_text("blacklist_status")
    return (picked.withColumn("__items", items)
                  .select(
                      "server_id", "ip_address", "profile_id", "current_score", "status",
                      F.array_join("__items", ",").alias("blacklist_status"),
                      list_size(F.col("__items")).cast("int").alias("blacklist_count"),
                      "event_time",
                  )
                  .withColumn("risk_level", risk_level())
                  .select("server_id", "ip_address", "profile_id", "current_score", "status",
                          "blacklist_status", "risk_level", "blacklist_count", "event_time",
                          ts_lit(as_of).alias("ingestion_time")))


# ---------------------------------------------------------------- enrichments

def delay_since(sent: str, responded: str) -> Column:
    """Whole seconds from one time to another; NULL if either is NULL or the second comes first."""
    return F.when(F.col(responded) >= F.col(sent), whole_seconds_between(sent, responded).cast("int"))


def add_response_delay(interactions: DataFrame, sends: DataFrame,
                       time_col: str = "interaction_time") -> DataFrame:
    """Adds ``response_delay_sec``: whole seconds from the send to the interaction.

    NULL when the send is unknown, either time is NULL or the interaction
    precedes the send.  ``sends`` must be unique by send_id.
    """
    s = sends.select("send_id", F.col("event_time").alias("__send_time"))
    return (interactions.join(s, "send_id", "left")
                        .withColumn("response_delay_sec", delay_since("__send_time", time_col))
                        .drop("__send_time"))


def activity_by_address(interactions: DataFrame) -> DataFrame:
    """Per recipient address: count, first and last time, type of the last one."""
    return (interactions.filter(F.col("recipient_email").isNotNull())
            .groupBy("recipient_email")
            .agg(F.count(F.lit(1)).alias("total_interactions"),
                 F.min("interaction_time").alias("first_event_time"),
                 F.max("interaction_time").alias("last_event_time"),
                 F.max(F.struct("interaction_time", "interaction_id", "interaction_type"))
                  .getField("interaction_type").alias("last_event_type")))


def fill_activity(subscribers: DataFrame, interactions: DataFrame) -> DataFrame:
    """Subscribers with their address's activity filled in (0 and NULLs if none)."""
    act = activity_by_address(interactions)
    joined = subscribers.join(act, subscribers["email"] == act["recipient_email"], "left")
    return joined.select(
        "subscriber_id", "account_id", "email", "subscription_status",
        F.coalesce(act["total_interactions"], F.lit(0)).cast("long").alias("total_interactions"),
        act["first_event_time"], act["last_event_time"], act["last_event_type"],
    )


def server_at_send(campaign_rows_: DataFrame, send_server: DataFrame, servers: DataFrame) -> DataFrame:
    """Each campaign's server and that server's address and status at send time."""
    linked = campaign_rows_.select("send_id", "event_time").join(send_server, "send_id", "left")
    out = asof_lookup(
        linked, "server_id", "event_time",
        servers, "server_id", "event_time", ["ingestion_time"],
        {"server_ip": "ip_address", "status": "status", "server_event_time": "event_time"},
    )
    return out.select("send_id", "server_id", "server_ip", "status", "server_event_time")


def interactions_accounts(interactions: DataFrame, sends: DataFrame) -> DataFrame:
    """Deduplicated interactions with the account of their send."""
    return with_account(unique_interactions(interactions, INTERACTION_FIELDS),
                        latest_sends(sends, columns=["account_id"]))


def with_account(rows: DataFrame, sends: DataFrame) -> DataFrame:
    """``rows`` with the account of their send; ``sends`` must be unique by send_id."""
    return rows.join(sends.select("send_id", "account_id"), "send_id", "left")


def forms_accounts(forms: DataFrame, landing_send: DataFrame, sends: DataFrame) -> DataFrame:
    """Deduplicated submissions with the send of their landing page and its account."""
    acct = latest_sends(sends, columns=["account_id"])
    return (unique_forms(forms, columns=["landing_id"])
            .join(landing_send, "landing_id", "left")
            .join(acct, "send_id", "left")
            .select("submission_id", "landing_id", "send_id", "account_id"))


def servers_accounts(servers: DataFrame, profile_account: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest status per server with the account of its sending profile."""
    return (latest_server_status(servers, as_of)
            .join(profile_account, "profile_id", "left")
            .select("server_id", "profile_id", "account_id", "current_score"))


# ---------------------------------------------------------------- reports

def latest_send_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed and corrected sends collapsed to the latest version of each send."""
    prepare(spark)
    return latest_sends(Feeds(spark, tables_dir).sends, keep_null_keys=True)


def campaign_base_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver campaign rows for one event day with quality flags and score."""
    prepare(spark)
    return campaign_rows(Feeds(spark, tables_dir).sends, as_of, day)


def interactions_cleaned_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver interaction rows for one day with quality flags and score."""
    prepare(spark)
    return interaction_rows(Feeds(spark, tables_dir).interactions, as_of, day)


def subscriber_base_through_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY,
                                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest snapshot of every subscriber added up to a day."""
    prepare(spark)
    return subscriber_rows(Feeds(spark, tables_dir).subscribers, day, as_of)


def forms_cleaned(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Deduplicated form submissions with name, email and company decoded."""
    prepare(spark)
    return clean_forms(Feeds(spark, tables_dir).forms, as_of)


def server_status_latest(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest report of each delivery server with blacklist count and risk level."""
    prepare(spark)
    return latest_server_status(Feeds(spark, tables_dir).servers, as_of)


def response_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each campaign send to each of its interactions."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    ints = unique_interactions(f.interactions, columns=["send_id", "interaction_time"])
    return add_response_delay(ints, latest_sends(f.sends, columns=["event_time"])).select(
        "interaction_id", "send_id", "response_delay_sec")


def subscriber_activity(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Each silver subscriber's interaction count, first/last time and last type."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    subs = subscriber_rows(f.subscribers, day, DEFAULT_AS_OF)
    ints = unique_interactions(
        f.interactions, columns=["recipient_email", "interaction_type", "interaction_time"],
    ).filter(F.col("interaction_time") <= ts_lit(end_of_day(day)))
    return fill_activity(subs, ints)


def campaign_server_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's delivery server and that server's address and status at send time."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return server_at_send(latest_sends(f.sends, columns=["event_time"]), f.send_server, f.servers)


def interactions_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interaction attributed to an account through its send."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return interactions_accounts(f.interactions, f.sends).select(
        "interaction_id", "send_id", "interaction_type", "account_id")


def forms_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every form submission attributed to an account via its landing page's send."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return forms_accounts(f.forms, f.landing_send, f.sends)


def servers_with_account(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each server's latest status attributed to an account via its sending profile."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return servers_accounts(f.servers, f.profile_account, as_of)

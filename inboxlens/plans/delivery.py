"""Deliverability and engagement breakdowns by domain, server, account, day
and hour.

Interactions are first reduced to one row per send (counts per type), and
only that per-send summary is joined to campaigns, so the mass send's
interactions never travel to a join as individual rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.functions.columns import parse_list_text, ts_lit, whole_seconds_between
from inboxlens.operators.asof import asof_lookup
from inboxlens.operators.dedup import latest_per_key
from inboxlens.plans.gold import account_rows, share
from inboxlens.plans.silver import INTERACTION_FIELDS, campaigns, latest_sends, unique_interactions
from inboxlens.session import DEFAULT_AS_OF, prepare
from inboxlens.sources.tables import Feeds


def per_send_counts(interactions: DataFrame) -> DataFrame:
    """Per send_id: interactions and counts of the types the breakdowns use."""
    t = F.col("interaction_type")
    return (unique_interactions(interactions, INTERACTION_FIELDS).filter(F.col("send_id").isNotNull())
            .groupBy("send_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.count_if(t == F.lit(x)).alias(f"n_{x}") for x in ("open", "click", "spam", "bounce")]))


def _ratio(part: str) -> Column:
    return F.when(F.col("interactions") > 0, F.col(part) / F.col("interactions"))


def breakdown(camps: DataFrame, counts: DataFrame, keys: list[Column], rates: list[str]) -> DataFrame:
    """Campaigns, recipients, interactions and type shares per group of campaigns."""
    joined = camps.join(counts, "send_id", "left")
    agg = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum(F.col("recipient_count").cast("long")).alias("recipients"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("interactions"),
        *[F.coalesce(F.sum(f"n_{r}"), F.lit(0)).alias(f"n_{r}") for r in rates])
    return agg.select(*agg.columns[:len(keys)], "campaigns", "recipients", "interactions",
                      *[_ratio(f"n_{r}").alias(f"{r}_rate") for r in rates])


def domain_rows(interactions: DataFrame) -> DataFrame:
    rcpt = F.col("recipient_email")
    domain = F.lower(F.regexp_replace(F.substring_index(rcpt, "@", -1), r"^\s+|\s+$", ""))
    return (unique_interactions(interactions, INTERACTION_FIELDS)
            .filter(rcpt.contains("@"))
            .withColumn("domain", domain)
            .filter(F.col("domain") != F.lit(""))
            .groupBy("domain")
            .agg(F.count(F.lit(1)).alias("interactions"),
                 share("bounce").alias("bounce_rate"), share("spam").alias("spam_rate"),
                 share("open").alias("open_rate")))


def recipient_domain_deliverability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipient mail domain: interactions and bounce, spam and open shares."""
    prepare(spark)
    return domain_rows(Feeds(spark, tables_dir).interactions)


def server_daily_deliverability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery server and send day: campaigns, recipients, bounce and spam shares."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    camps = campaigns(f.sends).join(f.send_server, "send_id")
    return breakdown(camps, per_send_counts(f.interactions),
                     [F.col("server_id"), F.to_date("event_time").alias("send_date")],
                     ["bounce", "spam"])


def account_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and send day: campaigns, recipients and open, click, spam shares."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    camps = campaigns(f.sends).filter(F.col("account_id").isNotNull())
    return breakdown(camps, per_send_counts(f.interactions),
                     [F.col("account_id"), F.to_date("event_time").alias("send_date")],
                     ["open", "click", "spam"])


def send_hour_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC sending hour: campaigns, interactions, open and click shares."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    camps = campaigns(f.sends).filter(F.col("account_id").isNotNull())
    out = breakdown(camps, per_send_counts(f.interactions),
                    [F.col("account_id"), F.hour("event_time").alias("send_hour")],
                    ["open", "click"])
    return out.drop("recipients")


def account_health_rollup(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Account health by region and industry with region subtotals and a total."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    summary = account_rows(f, as_of).join(
        f.accounts.select("account_id", "region", "industry"), "account_id")
    level = (F.when(F.grouping_id() == 0, "region_industry")
             .when(F.grouping_id() == 1, "region").otherwise("total"))
    return (summary.rollup("region", "industry")
            .agg(level.alias("grouping_level"),
                 F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("account_health") == "Good").alias("good_accounts"),
                 F.count_if(F.col("account_health") == "Risk").alias("risk_accounts"),
                 F.avg("spam_rate").alias("avg_spam_rate"))
            .select("grouping_level", "region", "industry", "accounts", "good_accounts",
                    "risk_accounts", "avg_spam_rate"))


def weekly_reputation(camps: DataFrame, counts: DataFrame) -> DataFrame:
    """Per account and UTC week (Monday start): bounce and spam shares and their change.

    The previous week is the calendar week before, found by joining the
    per-week rows to themselves shifted by seven days; a week after a week
    without campaigns has no previous shares.
    """
    week = F.to_date(F.date_trunc("week", "event_time")).alias("week_start")
    weeks = breakdown(camps, counts, [F.col("account_id"), week], ["bounce", "spam"])
    prev = weeks.select("account_id", F.date_add("week_start", 7).alias("week_start"),
                        F.col("bounce_rate").alias("prev_bounce_rate"),
                        F.col("spam_rate").alias("prev_spam_rate"))
    return (weeks.join(prev, ["account_id", "week_start"], "left")
            .select("account_id", "week_start", "campaigns", "recipients", "interactions",
                    "bounce_rate", "spam_rate", "prev_bounce_rate", "prev_spam_rate",
                    (F.col("bounce_rate") - F.col("prev_bounce_rate")).alias("bounce_rate_change"),
                    (F.col("spam_rate") - F.col("prev_spam_rate")).alias("spam_rate_change")))


def account_weekly_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and week: bounce and spam shares and the change from the week before.

    A sender going bad shows as rising shares week on week, before the
    delivery servers get listed.
    """
    prepare(spark)
    f = Feeds(spark, tables_dir)
    camps = campaigns(f.sends, ["account_id", "recipient_count"]).filter(F.col("account_id").isNotNull())
    return weekly_reputation(camps, per_send_counts(f.interactions))


# Response delay bands: label and exclusive upper bound in seconds (None: no bound).
DELAY_BANDS = [
    ("under 1 hour", 3600),
    ("1 to 6 hours", 6 * 3600),
    ("6 to 24 hours", 24 * 3600),
    ("1 to 3 days", 3 * 86400),
    ("3 to 7 days", 7 * 86400),
    ("7 days or more", None),
]


def band_of(value: Column, bands: list[tuple[str, int | None]]) -> tuple[Column, Column]:
    """Band label and its position (1 = lowest) for a value, from (label, upper bound) pairs."""
    label, pos = None, None
    for i, (name, upper) in enumerate(bands, start=1):
        cond = value < F.lit(upper) if upper is not None else F.lit(True)
        label = (F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name)))
        pos = (F.when(cond, F.lit(i)) if pos is None else pos.when(cond, F.lit(i)))
    return label, pos


def delay_band(delay: Column) -> tuple[Column, Column]:
    """Band label and its position (1 = fastest) for a delay in seconds."""
    return band_of(delay, DELAY_BANDS)


def delay_histogram(interactions: DataFrame, sends: DataFrame) -> DataFrame:
    """Per account and delay band: interactions and their share of the account's."""
    # One join brings both the account and the send time of each interaction.
    sent = latest_sends(sends, columns=["account_id", "event_time"]).select(
        "send_id", "account_id", F.col("event_time").alias("__sent"))
    timed = (unique_interactions(interactions, INTERACTION_FIELDS).join(sent, "send_id")
             .filter(F.col("account_id").isNotNull() & (F.col("interaction_time") >= F.col("__sent"))))
    label, pos = delay_band(whole_seconds_between("__sent", "interaction_time"))
    counts = (timed.groupBy("account_id", label.alias("delay_band"), pos.alias("band_order"))
              .agg(F.count(F.lit(1)).alias("interactions")))
    # At most one row per band and account, so this window stays small per key.
    total = F.sum("interactions").over(Window.partitionBy("account_id"))
    return counts.select("account_id", "delay_band", F.col("band_order").cast("int"), "interactions",
                         (F.col("interactions") / total).alias("share"))


def response_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: interactions bucketed by time from send to response.

    Sizes follow-up and resend windows: how much of an account's response
    arrives within an hour, a day or a week of sending.
    """
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return delay_histogram(f.interactions, f.sends)


def _list_names(c: str) -> Column:
    return F.explode(F.array_distinct(parse_list_text(c)))


def exposure_rows(sends: DataFrame, send_server: DataFrame, servers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per blacklist name: servers on it now, and campaigns sent through a listed server.

    "Now" is each server's latest report up to ``as_of``.  A campaign counts
    for a list when the report its server had at send time (the as-of
    lookup) names that list.  Only list names ever reported appear.
    """
    upto = servers.filter(F.col("event_time") <= ts_lit(as_of))
    latest = latest_per_key(upto, ["server_id"], ["event_time", "ingestion_time"])
    now = (latest.select("server_id", _list_names("blacklist_status").alias("blacklist"))
           .groupBy("blacklist").agg(F.count(F.lit(1)).alias("servers_listed_now")))
    linked = campaigns(sends, ["event_time"]).select("send_id", "event_time").join(send_server, "send_id")
    at_send = asof_lookup(linked, "server_id", "event_time",
                          servers, "server_id", "event_time", ["ingestion_time"],
                          {"__lists": "blacklist_status"})
    sent = (at_send.select("send_id", "server_id", _list_names("__lists").alias("blacklist"))
            .groupBy("blacklist")
            .agg(F.count_distinct("send_id").alias("campaigns_sent_listed"),
                 F.count_distinct("server_id").alias("servers_used_listed")))
    return (now.join(sent, "blacklist", "full")
            .select("blacklist",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                      ("servers_listed_now", "campaigns_sent_listed", "servers_used_listed")]))


def blacklist_exposure(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per blacklist: how many servers stand on it and how much mail went out while listed.

    Tells which list to work on first: one that holds few servers but saw
    many campaigns sent through them matters more than its size suggests.
    """
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return exposure_rows(f.sends, f.send_server, f.servers, as_of)


# Subject length bands: label and exclusive upper bound in characters (None: no bound).
SUBJECT_BANDS = [
    ("under 20", 20),
    ("20 to 39", 40),
    ("40 to 59", 60),
    ("60 or more", None),
]


def subject_length_rows(sends: DataFrame, interactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Open and click shares per account industry and subject-length band.

    Campaigns without a subject are left out; campaigns of accounts missing
    from the account table fall under a NULL industry.
    """
    camps = (campaigns(sends, ["account_id", "recipient_count", "message_subject"])
             .filter(F.col("message_subject").isNotNull())
             .join(accounts.select("account_id", "industry"), "account_id", "left"))
    label, pos = band_of(F.length("message_subject"), SUBJECT_BANDS)
    camps = camps.withColumn("subject_band", label).withColumn("band_order", pos.cast("int"))
    return breakdown(camps, per_send_counts(interactions),
                     [F.col("industry"), F.col("subject_band"), F.col("band_order")], ["open", "click"])


def campaign_subject_length_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and click shares by subject-length band and account industry, to guide subject writing."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return subject_length_rows(f.sends, f.interactions, f.accounts)


def link_rows(links: DataFrame, clicked: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per link: the campaigns that carry it, their interactions, and its clicks and clickers.

    Clicks are counted per link, campaign and person before they meet the
    campaigns that carry the link, so a mass send's clicks are few rows there.
    """
    unique = unique_interactions(interactions, INTERACTION_FIELDS).filter(F.col("send_id").isNotNull())
    carried = links.select("link_id", "send_id").distinct()
    reach = (carried.join(unique.groupBy("send_id").agg(F.count(F.lit(1)).alias("n")), "send_id", "left")
             .groupBy("link_id")
             .agg(F.count(F.lit(1)).alias("campaigns"), F.coalesce(F.sum("n"), F.lit(0)).alias("interactions")))
    person = F.lower(F.trim("recipient_email"))
    clicks = (unique.filter(F.col("interaction_type") == F.lit("click")).join(clicked, "interaction_id")
              .groupBy("link_id", "send_id", F.when(person != F.lit(""), person).alias("person"))
              .agg(F.count(F.lit(1)).alias("n"))
              .join(carried, ["link_id", "send_id"], "left_semi")
              .groupBy("link_id", "person").agg(F.sum("n").alias("n"))
              .groupBy("link_id").agg(F.sum("n").alias("clicks"), F.count("person").alias("clickers")))
    return (links.groupBy("link_id").agg(F.min("link_url").alias("link_url"))
            .join(reach, "link_id").join(clicks, "link_id", "left")
            .select("link_id", "link_url", "campaigns", "interactions",
                    F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("clickers", F.lit(0)).alias("clickers"),
                    F.when(F.col("interactions") > 0, F.coalesce("clicks", F.lit(0)) / F.col("interactions")).alias("click_rate")))


def link_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through of each link over all campaigns that carry it, to see which destinations draw readers."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return link_rows(f.campaign_links, f.click_link, f.interactions)

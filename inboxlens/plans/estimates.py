"""Bounded-memory estimates: distinct recipients, delay quantiles, top domains,
daily unique openers.

* Daily unique openers: few groups of very many addresses, so a
  HyperLogLog sketch per day replaces an exact distinct that would shuffle
  every address.  The sketch is the DataSketches one (``hll_sketch_agg``,
  2^16 buckets, about 0.4% standard error, exact while a day is small): it
  is a compact binary buffer merged map-side, where ``approx_count_distinct``
  at the same accuracy carries thousands of long fields per group through
  the aggregation and runs several times slower.
* Distinct recipients per campaign: very many groups, most small.  A sketch
  per group would cost a fixed-size register array for every campaign, so
  the count is exact and two-phase instead: (send, recipient) pairs are
  deduplicated with the shuffle keyed on both columns, which spreads even
  the mass send over all tasks, and then counted per send.
* Delay quantiles: Greenwald-Khanna summaries (``percentile_approx`` with
  accuracy 10000, rank error at most n/10000), merged map-side.
* Top domains: a frequent-items sketch (``approx_top_k``), which holds a fixed
  number of domains per task however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.columns import normalise_address
from inboxlens.plans.silver import INTERACTION_FIELDS, delay_since, latest_sends, unique_interactions
from inboxlens.session import prepare
from inboxlens.sources.tables import Feeds

QUANTILE_ACCURACY = 10000
TRACKED_DOMAINS = 10000  # keeps every count within a thousandth of all interactions


def distinct_recipients(interactions: DataFrame) -> DataFrame:
    ints = unique_interactions(interactions, INTERACTION_FIELDS).filter(F.col("send_id").isNotNull())
    totals = ints.groupBy("send_id").agg(F.count(F.lit(1)).alias("interactions"))
    pairs = (ints.filter(F.col("recipient_email").isNotNull())
             .select("send_id", "recipient_email").distinct()
             .groupBy("send_id").agg(F.count(F.lit(1)).alias("__d")))
    return (totals.join(pairs, "send_id", "left")
            .select("send_id", "interactions",
                    F.coalesce(F.col("__d"), F.lit(0)).cast("double").alias("distinct_recipients")))


def delay_quantiles(interactions: DataFrame, sends: DataFrame) -> DataFrame:
    # One join brings both the account and the send time of each interaction.
    sent = latest_sends(sends, columns=["account_id", "event_time"])
    delays = (unique_interactions(interactions, INTERACTION_FIELDS).join(sent, "send_id")
              .withColumn("response_delay_sec", delay_since("event_time", "interaction_time")))
    vals = delays.filter(F.col("account_id").isNotNull() & F.col("response_delay_sec").isNotNull())
    q = F.percentile_approx("response_delay_sec", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (vals.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("account_id", "n", F.col("__q")[0].cast("int").alias("p50_sec"),
                    F.col("__q")[1].cast("int").alias("p90_sec"),
                    F.col("__q")[2].cast("int").alias("p99_sec")))


def recipient_domains(interactions: DataFrame) -> DataFrame:
    """The mail domain of every interaction whose recipient has one."""
    rcpt = F.col("recipient_email")
    domain = F.lower(F.regexp_replace(F.substring_index(rcpt, "@", -1), r"^\s+|\s+$", ""))
    return (unique_interactions(interactions, INTERACTION_FIELDS).filter(rcpt.contains("@"))
            .select(domain.alias("domain")).filter(F.col("domain") != F.lit("")))


def top_domains(domains: DataFrame, k: int = 20, tracked: int = TRACKED_DOMAINS) -> DataFrame:
    """The ``k`` most frequent domains, by a sketch that holds at most ``tracked`` of them at once."""
    top = F.call_function("approx_top_k", F.col("domain"), F.lit(k), F.lit(tracked))
    return domains.agg(top.alias("top")).select(F.posexplode("top").alias("place", "entry")).select(
        (F.col("place") + 1).alias("rank"), F.col("entry.item").alias("domain"),
        F.col("entry.count").cast("double").alias("est_interactions"))


def daily_openers(interactions: DataFrame, lg_k: int = 16) -> DataFrame:
    opens = (unique_interactions(interactions, INTERACTION_FIELDS)
             .filter((F.col("interaction_type") == "open") & F.col("recipient_email").isNotNull()
                     & F.col("interaction_time").isNotNull()))
    return (opens.groupBy(F.to_date("interaction_time").alias("open_date"))
            .agg(F.count(F.lit(1)).alias("opens"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(normalise_address("recipient_email"), lg_k))
                 .cast("double").alias("unique_openers")))


def approx_distinct_recipients_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct recipients who interacted with each campaign."""
    prepare(spark)
    return distinct_recipients(Feeds(spark, tables_dir).interactions)


def approx_response_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response delay per account."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return delay_quantiles(f.interactions, f.sends)


def approx_top_recipient_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty recipient domains with the most interactions."""
    prepare(spark)
    return top_domains(recipient_domains(Feeds(spark, tables_dir).interactions))


def approx_daily_unique_openers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct openers per day."""
    prepare(spark)
    return daily_openers(Feeds(spark, tables_dir).interactions)

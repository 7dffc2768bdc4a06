"""Estimates against exact answers, and column-pruned picks against full ones.

The interaction rows are built by the test: addresses differ only in case
and surrounding spaces on some rows, one day holds far more addresses than
the sketch keeps exactly, and NULL or non-open rows must not count.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from inboxlens.functions.columns import normalise_address
from inboxlens.operators.dedup import latest_per_key
from inboxlens.plans import estimates
from inboxlens.plans.estimates import daily_openers
from inboxlens.plans.silver import INTERACTION_FIELDS, unique_interactions
from tests.rows import duckdb_rows, normalise

DAY = dt.datetime(2025, 7, 1, 8)


def _exact_openers(interactions):
    opens = (unique_interactions(interactions)
             .filter((F.col("interaction_type") == "open") & F.col("recipient_email").isNotNull()
                     & F.col("interaction_time").isNotNull()))
    return {r.d: (r.n, r.u) for r in
            opens.groupBy(F.to_date("interaction_time").alias("d"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct(normalise_address("recipient_email")).alias("u")).collect()}


def _assert_close(got, exact):
    assert {r.open_date for r in got} == set(exact)
    for r in got:
        n, u = exact[r.open_date]
        assert r.opens == n
        assert abs(r.unique_openers - u) <= 0.02 * u, (r.open_date, r.unique_openers, u)


def test_daily_openers_on_the_tables(spark, small_dir):
    ints = spark.read.parquet(os.path.join(small_dir, "email_interactions.parquet"))
    _assert_close(daily_openers(ints).collect(), _exact_openers(ints))


def test_daily_openers_on_a_large_day(spark):
    n = 200_000
    ids = spark.range(n)
    # Every third address is written in upper case with spaces around it, so
    # it must count as the same recipient as its lower-case twin.
    addr = F.concat(F.lit("user"), (F.col("id") % (n // 2)).cast("string"), F.lit("@example.com"))
    email = F.when(F.col("id") % 3 == 0, F.concat(F.lit("  "), F.upper(addr), F.lit(" "))).otherwise(addr)
    kind = F.when(F.col("id") % 10 == 0, F.lit("click")).otherwise(F.lit("open"))
    rows = ids.select(
        F.concat(F.lit("i"), F.col("id").cast("string")).alias("interaction_id"),
        F.lit("s1").alias("send_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(email).alias("recipient_email"),
        kind.alias("interaction_type"),
        (F.lit(DAY) + F.make_interval(secs=F.col("id") % 7200)).alias("interaction_time"),
        F.lit(None).cast("string").alias("details"),
        F.lit(DAY).alias("ingestion_time"),
    )
    _assert_close(daily_openers(rows).collect(), _exact_openers(rows))


def test_pruned_pick_equals_full_pick(spark, odd_dir):
    ints = spark.read.parquet(os.path.join(odd_dir, "email_interactions.parquet"))
    keep = ["interaction_id", *INTERACTION_FIELDS]
    full = latest_per_key(ints, ["interaction_id"], ["ingestion_time"]).select(*keep)
    pruned = latest_per_key(ints, ["interaction_id"], ["ingestion_time"], columns=INTERACTION_FIELDS)
    assert pruned.columns == keep
    assert normalise(pruned.collect()) == normalise(full.collect())
    scan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "details" not in scan.split("ReadSchema")[-1].split("\n")[0]


def test_top_domains_among_very_many(spark):
    # 60 frequent domains and 100,000 that occur once, dealt over all partitions.
    often = spark.range(60).selectExpr("concat('often', id) AS domain", "explode(sequence(1, 6000 - id * 90)) AS n")
    once = spark.range(100_000).selectExpr("concat('once', id) AS domain", "1 AS n")
    domains = often.union(once).repartition(16)
    total = domains.count()
    top = estimates.top_domains(domains.select("domain")).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    true = {f"often{i}": 6000 - i * 90 for i in range(60)}
    least = sorted(true.values(), reverse=True)[19]
    assert all(abs(r.est_interactions - true[r.domain]) <= 0.001 * total for r in top)
    assert all(true[r.domain] >= least - 0.002 * total for r in top)


def test_top_domains_of_interactions(spark, small_dir):
    _, true = duckdb_rows(small_dir, """
        SELECT lower(trim(split_part(recipient_email, '@', -1))) AS domain, count(DISTINCT interaction_id)::DOUBLE AS n
        FROM email_interactions WHERE interaction_id IS NOT NULL AND recipient_email LIKE '%@%' GROUP BY 1""")
    top = estimates.approx_top_recipient_domains(spark, small_dir).collect()
    total = sum(n for _, n in true)
    assert len(top) == min(20, len(true))
    assert all(abs(r.est_interactions - dict(true)[r.domain]) <= 0.001 * total for r in top)

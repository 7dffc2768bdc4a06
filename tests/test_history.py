"""Past days of the engagement fact equal the snapshots that each evening would have given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inboxlens.plans import history
from inboxlens.plans.silver import INTERACTION_FIELDS, unique_interactions
from inboxlens.plans.star import engagement_fact
from inboxlens.session import end_of_day, new_run_dir
from inboxlens.sources.tables import Feeds
from tests.rows import differences, same_rows


def test_days_equal_the_snapshot_of_their_evening(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    interactions = unique_interactions(f.interactions, INTERACTION_FIELDS).filter("interaction_time IS NOT NULL")
    first, last = history.interaction_days(interactions)
    path = f"{new_run_dir(spark, 'history')}/fact"
    schema = history.write_engagement_days(f.subscribers, interactions, path, first, last)
    held = lambda: [tuple(r) for r in spark.read.schema(schema).parquet(path).collect()]
    whole = held()
    for day in (first, first + (last - first) / 2, last):
        as_of = end_of_day(day)
        so_far = f.interactions.join(interactions.filter(F.col("interaction_time") <= F.lit(as_of)), "interaction_id", "left_semi")
        want = engagement_fact(f.subscribers, so_far, as_of)
        got = spark.read.schema(schema).parquet(path).filter(F.col("evaluation_date") == F.lit(day)).select(want.columns)
        got, want = [tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]
        assert got and same_rows(got, want), differences(got, want)
    # Running some days again replaces only these.
    again = first + dt.timedelta(days=3)
    history.write_engagement_days(f.subscribers, interactions, path, again, again + dt.timedelta(days=1))
    assert same_rows(held(), whole), differences(held(), whole)


def test_rows_move_before_they_become_one_per_day(spark, tiny_dir):
    f = Feeds(spark, tiny_dir)
    rows = history.engagement_history(f.subscribers, unique_interactions(f.interactions, INTERACTION_FIELDS),
                                      dt.date(2025, 6, 1), dt.date(2025, 7, 31))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # The plan lists later steps first.
    assert plan.index("Generate explode") < plan.index("RebalancePartitions")


def test_no_interactions_give_no_days(spark, tmp_path, tiny_dir):
    for name in ("subscribers", "email_interactions"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert history.engagement_fact_backfill(spark, str(tmp_path)).collect() == []

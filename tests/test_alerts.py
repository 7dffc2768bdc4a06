"""Spam alerts: the same for any order and batching of the rows, and across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from inboxlens.sources.schemas import BRONZE_INTERACTIONS
from inboxlens.streaming import runs
from inboxlens.streaming.alerts import SPAM_ALERTS_SQL, keep_earliest, spam_alerts
from tests.rows import differences, duckdb_rows, same_rows


def test_earliest_reports_count_once_and_may_move():
    reports = [("a", 9), ("b", 2), ("b", 2), ("c", 11), ("d", 1), ("e", 5), ("f", 2), ("c", 3), ("a", 10)]
    assert keep_earliest({}, iter(reports), 5) == {"d": 1, "b": 2, "f": 2, "c": 3, "e": 5}


def test_campaigns_are_not_turned_into_pandas_tables(spark, small_dir):
    source = spark.readStream.schema(BRONZE_INTERACTIONS).parquet(small_dir)
    plan = spam_alerts(source)._jdf.queryExecution().analyzed().toString()
    assert "TransformWithState" in plan and "Pandas" not in plan


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_alerts_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in runs.stream_spam_alerts(spark, tables_dir).collect()]
    _, want = duckdb_rows(tables_dir, SPAM_ALERTS_SQL)
    assert same_rows(got, want), differences(got, want)
    assert got or folder == "odd_dir"

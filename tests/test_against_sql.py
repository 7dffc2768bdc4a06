"""Every query that has a plain-SQL statement returns the same rows as it."""

from __future__ import annotations

import importlib

import pytest

from inboxlens.plans.expected import statement, stated_queries
from tests.rows import differences, duckdb_rows, same_rows

PLAN_MODULES = ["silver", "gold", "star", "jobs", "reports", "audience", "delivery", "estimates", "messaging",
                "arrivals", "attribution", "cohorts", "integrity", "retention", "mailing", "history"]


def query_function(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"inboxlens.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", stated_queries())
def test_query_matches_sql(spark, small_dir, name):
    df = query_function(name)(spark, small_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(small_dir, statement(name))
    assert df.columns == cols
    assert same_rows(got, want), differences(got, want)


@pytest.mark.parametrize("name", stated_queries())
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = query_function(name)(spark, odd_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(odd_dir, statement(name))
    assert df.columns == cols
    assert same_rows(got, want), differences(got, want)

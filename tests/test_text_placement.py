"""Long texts and flattened dumps stay where they are read; only short facts travel."""

from __future__ import annotations

import datetime as dt

import pytest
from pgfleet.plans import activity, catalog
from pgfleet.schemas import TABLES
from pgfleet.streaming.jobs import session_metric_stream

HOUR = dt.datetime(2026, 11, 2, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_shares_do_not_shuffle_statements(spark, sf0001):
    plan = plan_of(activity.top_queries(spark, sf0001))
    assert "Window" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["db_tables_size", "table_size_report", "db_indexes_size"])
def test_flattened_dumps_are_not_broadcast(spark, sf0001, name):
    assert "Broadcast" not in plan_of(getattr(catalog, name)(spark, sf0001))


def test_session_metric_stream_drops_copies_without_their_texts(spark):
    plan = plan_of(session_metric_stream(spark.createDataFrame([], TABLES["sessions"])))
    assert "first(is_active" in plan and "first(query" not in plan

"""Loading deliveries: what is written once, and what need not be compared."""

from __future__ import annotations

import datetime as dt

from pgfleet.schemas import IDENTITY, TABLES
from pgfleet.sources import ingest

HOUR = dt.datetime(2026, 11, 2, 1)


def statements(spark, rows):
    """Statement rows (server, hour, queryid); a server can be unknown."""
    values = [(server, HOUR.replace(hour=h), 1, 1, q, "select 1", 1, 1.0, 0.0, 0.0) for server, h, q in rows]
    return spark.createDataFrame(values, TABLES["statements"])


def test_rows_of_snapshots_that_arrive_once_are_not_shuffled(spark, tmp_path):
    once = statements(spark, [("a", 1, 1), ("a", 1, 2), ("a", 2, 1), (None, 1, 1)])
    new = ingest.new_rows(spark, once, str(tmp_path / "table"), IDENTITY["statements"])
    assert len(new.collect()) == 4
    plan = new._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "hashpartitioning" not in plan


def test_copies_and_stored_rows_are_left_out(spark, tmp_path):
    table = str(tmp_path / "table")
    first = [("a", 1, 1), ("a", 1, 1), ("a", 1, 2), (None, 1, 1), (None, 1, 1)]
    ingest.append_new_rows(spark, statements(spark, first), table, IDENTITY["statements"])
    assert spark.read.parquet(table).count() == 3
    later = [("a", 1, 2), ("a", 1, 3), ("b", 1, 1), ("b", 2, 1), ("b", 2, 1)]
    ingest.append_new_rows(spark, statements(spark, later), table, IDENTITY["statements"])
    found = [(r["instance_id"], r["snapshot_ts"].hour, r["queryid"]) for r in spark.read.parquet(table).collect()]
    assert sorted(found, key=str) == sorted({*first, *later}, key=str)

"""Stored summaries of the feed against one computation over everything."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pgfleet.operators import rollups
from pgfleet.operators.feed import COUNTER_METRICS
from pgfleet.plans import feed, storage
from pgfleet.sources.storage import run_folder
from pgfleet.sources.tables import FleetTables, Period


def in_utc(moment: dt.datetime) -> dt.datetime:
    return moment.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module")
def summaries(spark, sf0001):
    """Summaries of hours and days, from the whole feed and all counter deltas at once."""
    values, gained = defaultdict(list), defaultdict(list)

    def periods(row):
        ts = in_utc(row["snapshot_ts"])
        return [(row["instance_id"], row["stat_name"], g, ts.replace(**cut)) for g, cut in (("hour", dict(minute=0, second=0, microsecond=0)), ("day", dict(hour=0, minute=0, second=0, microsecond=0)))]

    for r in feed.activity_feed(spark, sf0001).collect():
        for p in periods(r):
            values[p].append(r["stat_value"])
    for r in feed.counter_deltas(spark, sf0001).where("delta is not null").collect():
        for p in periods(r):
            gained[p].append(r["delta"])
    out = {}
    for p, all_values in values.items():
        known = [v for v in all_values if v is not None]
        average = pytest.approx(sum(known) / len(known)) if known else None
        out[p] = (len(known), min(known, default=None), max(known, default=None), average, sum(gained[p]) if p in gained else None)
    return out


def stored(df) -> dict:
    return {(r[0], r[1], r[2], in_utc(r[3])): tuple(r)[4:] for r in df.collect()}


def test_daily_runs_equal_one_load(spark, sf0001, summaries):
    table = run_folder(spark, "rollups")
    assert stored(storage.metric_rollups(spark, sf0001, table)) == summaries
    storage.roll_up_arrivals(spark, sf0001, table, dt.date(2026, 11, 3))
    assert stored(storage.read_rollups(spark, table)) == summaries


def test_a_late_hour_mends_the_next_increase(spark):
    kinds = "instance_id string, stat_name string, hour timestamp, points long, min_value long, max_value long, total long, inside long, first_value long, last_value long, run int"
    one, two, three = (dt.datetime(2026, 11, 2, h) for h in (22, 23, 0))
    three += dt.timedelta(days=1)
    rows = [("a", "c", one, 1, 10, 10, 10, None, 10, 10, 1), ("a", "c", three, 2, 4, 9, 13, 5, 4, 9, 1)]
    late = [("a", "c", two, 1, 3, 3, 3, None, 3, 3, 2), ("a", "c", one, 2, 10, 12, 22, 2, 10, 12, 2)]

    def increases(found):
        return {(r["grain"], r["period_start"]): r["increase"] for r in rollups.combine_hours(spark.createDataFrame(found, kinds), "run").collect()}

    assert increases(rows) == {("hour", one): None, ("hour", three): 5, ("day", dt.datetime(2026, 11, 2)): None, ("day", three): 5}
    assert increases(rows + late) == {("hour", one): 2, ("hour", two): None, ("hour", three): 6, ("day", dt.datetime(2026, 11, 2)): 2, ("day", three): 6}


def test_periods_are_compared_on_their_own_snapshots(spark, sf0001):
    def hours(day, first, last):
        return dt.datetime(2026, 11, day, first), dt.datetime(2026, 11, day, last)

    period, baseline = hours(4, 8, 20), hours(3, 8, 20)
    got = {(r["instance_id"], r["stat_name"]): r for r in feed.period_comparison(spark, sf0001, period, baseline).collect()}
    for side, span in (("period_value", period), ("baseline_value", baseline)):
        rows = defaultdict(list)
        for r in feed.activity_feed(spark, Period(sf0001, *span)).orderBy("snapshot_ts").collect():
            rows[r["instance_id"], r["stat_name"]].append((r["snapshot_ts"], r["stat_value"]))
        for key, points in rows.items():
            if key[1] in COUNTER_METRICS:
                steps = [(b[1] - a[1], (b[0] - a[0]).total_seconds()) for a, b in zip(points, points[1:]) if None not in (a[1], b[1]) and b[1] >= a[1]]
                expected = sum(d for d, _ in steps) / sum(s for _, s in steps) if steps else None
            else:
                known = [v for _, v in points if v is not None]
                expected = sum(known) / len(known) if known else None
            assert got[key][side] == (expected if expected is None else pytest.approx(expected))
        assert all(got[key][side] is None for key in got if key not in rows)
    assert all(r["ratio"] is None for r in got.values() if not r["baseline_value"])


def test_tables_between_stay_inside_their_period(spark, sf0001):
    day = Period.day(sf0001, dt.date(2026, 11, 3))
    found = FleetTables(spark, day).between(dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 3, 6)).raw("instance_state").select(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
    assert in_utc(found[0]).date() == dt.date(2026, 11, 3) and in_utc(found[1]).hour < 6

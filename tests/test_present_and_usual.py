"""Reports that compare series with each other, with their past or with a usual state, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pgfleet.functions.expressions import query_shape
from pgfleet.operators import catalog, fleet, locks, sessions
from pgfleet.plans import feed, views
from pgfleet.schemas import TABLES

DAY = dt.datetime(2026, 11, 2)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def frame(spark, table: str, rows: list[dict]):
    """Rows of a snapshot table; columns left out are NULL."""
    names = [f.name for f in TABLES[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLES[table])


def found(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


SHAPES = {
    "SELECT  *\n FROM t WHERE id = 12 ;": "select * from t where id = ?",
    "select * from t where id = $1": "select * from t where id = ?",
    "x in (1, 2 ,3,'a''b')": "x in (?)",
    "x = 'it''s' and y = ''": "x = ? and y = ?",
    "x = 'open; 1, 2": "x = ?",
    "t1.c2 = 1.5e3 and 3abc = a_1": "t1.c2 = ? and ? = a_1",
    " ÄB '' ; ; ": "Äb ?",
    "": "",
}


def test_query_shape(spark):
    rows = spark.createDataFrame([(q,) for q in SHAPES], "q string")
    assert dict(rows.select("q", query_shape("q")).collect()) == SHAPES


def test_query_shape_of_long_texts(spark):
    texts = ["'" + "a''" * 50_000 + "'", "1, " * 50_000 + "1", "'" + "b" * 200_000]
    rows = spark.createDataFrame([(q,) for q in texts], "q string")
    assert [r[0] for r in rows.select(query_shape("q")).collect()] == ["?"] * 3


def test_query_shapes_count_samples_once(spark):
    row = dict(instance_id="a", snapshot_ts=at(1), pid=1, state="active", query="SELECT 1", query_start=at(0.5), ingest_ts=at(1))
    rows = [row, row, row | dict(pid=2, query="select  2", query_start=None), row | dict(instance_id="b", query="select 3; "), row | dict(pid=3, state="idle")]
    assert found(sessions.query_shapes(frame(spark, "sessions", rows))) == {(DAY.date(), "select ?", 3, 3, 2, 1_800_000)}


def lag(spark, rows):
    named = [(i, at(h), f"replication.streaming_{r}_b_lag", v) for i, h, r, v in rows]
    return spark.createDataFrame(named, "instance_id string, snapshot_ts timestamp, stat_name string, stat_value long")


def test_topology_follows_the_newest_listing(spark):
    standbys = spark.createDataFrame([("s", at(h), int(h)) for h in (1, 2, 3, 60)] + [("t", at(3), 0)], "instance_id string, snapshot_ts timestamp, ms_lag long")
    listed = lag(spark, [("p", 2, "s", 5), ("p", 2, "s", 8), ("q", 2, "s", 9), ("q", 2.5, "s", None), ("q", 61, "s", 1), ("q", 1, "other", 1)])
    assert found(fleet.replication_topology(standbys, listed)) == {
        ("s", at(1), None, None, None, 1),
        ("s", at(2), "p", at(2), 8, 2),
        ("s", at(3), "q", at(2.5), None, 3),
        ("s", at(60), "q", at(2.5), None, 60),
        ("t", at(3), None, None, None, 0),
    }


def test_catchup_ends_at_the_first_known_low_lag(spark):
    low, high = 5, 1 << 24
    rows = lag(spark, [("p", 1, "s", high), ("p", 2, "s", None), ("p", 3, "s", high), ("p", 50, "s", low), ("p", 51, "s", low), ("p", 60, "s", high), ("p", 2, "t", low)])
    states = spark.createDataFrame([("p", at(h)) for h in (1, 2, 3, 50, 51, 60)], "instance_id string, snapshot_ts timestamp")
    got = fleet.replica_catchup_time(fleet.replication_lag_alerts(rows, states), rows)
    assert found(got) == {("p", "s", at(1), at(50), 49 * 3600.0), ("p", "s", at(3), at(50), 47 * 3600.0), ("p", "s", at(60), None, None)}


def test_incidents_join_what_overlaps(spark):
    alerts = [("a", "x", 1, 2), ("a", "y", 2, 2), ("a", "x", 2, 40), ("a", "z", 30, 31), ("a", "x", 39, 41), ("a", "y", 41.5, 41.5), ("a", "y", 41.5, 41.5), ("b", "x", 1, 90), ("b", "x", 70, 71)]
    rows = spark.createDataFrame([(i, k, at(s), at(e)) for i, k, s, e in alerts], "instance_id string, kind string, start_ts timestamp, end_ts timestamp")
    assert found(fleet.incidents(rows)) == {("a", at(1), at(41), 5, ("x", "y", "z")), ("a", at(41.5), at(41.5), 2, ("y",)), ("b", at(1), at(90), 2, ("x",))}


@pytest.mark.parametrize(
    ("held", "awaited", "chains", "deep", "depth"),
    [
        ({1: 2, 2: 3}, {1: 1, 2: 2}, 2, 1, 3),  # 1 waits for 2, which waits for 3
        ({1: 2, 2: 3, 3: 1}, {1: 1, 2: 2, 3: 3}, 3, 3, 3),  # a circle of three
        ({1: 9}, {1: 1, 2: 1, 3: 1}, 3, 0, 2),  # a queue at one lock
        ({1: 2, 2: 3, 3: 4}, {1: 1, 2: 2, 3: 3}, 3, 2, 4),
    ],
)
def test_depth_of_wait_chains(spark, held, awaited, chains, deep, depth):
    """``held`` gives the holder of each lock, ``awaited`` the lock that each session waits for."""
    lock = dict(instance_id="a", snapshot_ts=at(1), locktype="relation", mode="m")
    rows = [lock | dict(relation=r, pid=p, granted=True) for r, p in held.items()] + [lock | dict(relation=r, pid=p, granted=False) for p, r in awaited.items()]
    known = [dict(instance_id="a", snapshot_ts=at(1), pid=p, ingest_ts=at(1)) for p in {*held.values(), *awaited}]
    got = locks.session_wait_chains_daily(spark, frame(spark, "lock_entries", rows), frame(spark, "sessions", known))
    assert found(got) == {("a", DAY.date(), chains, deep, depth)}


def test_schema_drift(spark):
    def dump(server, hour, columns):
        lists = {f.name: [] for f in TABLES["db_catalog"].fields if f.dataType.typeName() == "array"}
        attributes = [dict(attrelid=5, attnum=i + 1, attname=n, formatted_type=t, attnotnull=False, attisdropped=False) for i, (n, t) in enumerate(columns)]
        classes = [dict(oid=5, relname="t", relnamespace=1, relkind="r", relowner=1, reltablespace=0, reltoastrelid=0)]
        return lists | dict(instance_id=server, snapshot_ts=at(hour), dbname="shop", namespaces=[dict(oid=1, nspname="app")], classes=classes, attributes=attributes)

    rows = [dump("a", 1, [("old", "int")]), dump("a", 2, [("id", "int"), ("n", "int"), ("x", None)]), dump("b", 1, [("id", "int"), ("n", "text"), ("x", None)]), dump("c", 1, [("id", "int"), ("n", "int")])]
    rows += [dump("a", 1, [("alone", "int")]) | dict(dbname="single")]
    assert found(catalog.schema_drift(frame(spark, "db_catalog", rows))) == {("shop", "app", "t", "n", 3, 3, 2, ()), ("shop", "app", "t", "x", 3, 2, 1, ("c",))}


def test_current_feed_is_each_servers_newest_snapshot(spark, sf0001):
    noon = dt.datetime(2026, 11, 4, 12)
    got = feed.current_feed(spark, sf0001, noon).collect()
    every = feed.activity_feed(spark, sf0001).where(F.col("snapshot_ts") <= F.lit(noon.replace(tzinfo=dt.timezone.utc)))
    newest = every.groupBy("instance_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    expected = every.join(newest, ["instance_id", "snapshot_ts"]).collect()
    assert {(r["instance_id"], r["snapshot_ts"], r["stat_name"], r["stat_value"]) for r in got} == {tuple(r) for r in expected} and len(got) == len(expected) > 40
    keys = [(r["instance_id"], r["position"]) for r in got]
    assert keys == sorted(keys)
    places = {r["stat_name"]: r["position"] for r in got}
    assert (places["pg_stat_activity.total"], places["replication.ms_lag"], places["response_time"]) == (1, 46, 47)
    assert feed.current_feed(spark, sf0001).count() >= len({r["instance_id"] for r in got}) * 45


def test_views_show_the_present_state(spark, sf0001):
    counts = {(r["view_name"], r["instance_id"]): r["row_count"] for r in views.report_views(spark, sf0001).collect()}
    assert len({name for name, _ in counts}) >= 11  # nobody may be blocked at the moment
    newest = spark.read.parquet(f"{sf0001}/settings.parquet").groupBy("instance_id", "snapshot_ts").count()
    expected = {r["instance_id"]: r["n"] for r in newest.groupBy("instance_id").agg(F.max_by("count", "snapshot_ts").alias("n")).collect()}
    assert {i: n for (name, i), n in counts.items() if name == "db_settings"} == expected
    assert spark.table("active_queryes").groupBy("instance_id").agg(F.countDistinct("snapshot_ts").alias("n")).where("n > 1").count() == 0
    assert "locked_time" in spark.table("blocked_queryes").columns

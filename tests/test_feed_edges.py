"""Edge cases of the health feed on small hand-built snapshots."""

from __future__ import annotations

import datetime as dt

from pgfleet.operators import feed
from pgfleet.schemas import BGWRITER, DATABASE_STATS, INSTANCE_STATE, REPLICA_STATUS, SESSIONS
from pgfleet.sources.tables import FleetTables

T0 = dt.datetime(2026, 11, 2, 12, 0, 0)
T1 = dt.datetime(2026, 11, 2, 12, 30, 0)


def ago(us: int) -> dt.datetime:
    return T0 - dt.timedelta(microseconds=us)


def session(pid, state, query_start=None, state_change=None, xact_start=None, wait=None, waiting=None, app="app", query="select 1", ts=T0, inst="pg-a"):
    return (inst, ts, pid, "u", "db", None, app, xact_start, query_start, state_change, wait, None, waiting, state, query, ts)


def state_row(inst="pg-a", ts=T0, standby=False, maxc=2000, loc="2DC2/8BFF06F0", replay=None, end_ms=14):
    return (inst, ts, "9.6.24", standby, maxc, loc, replay, ts + dt.timedelta(milliseconds=end_ms, microseconds=900), ts)


def tables(spark, sessions=(), states=(), dbs=(), bgw=(), repl=()):
    return FleetTables(
        spark,
        frames={
            "sessions": spark.createDataFrame(list(sessions), SESSIONS),
            "instance_state": spark.createDataFrame(list(states), INSTANCE_STATE),
            "database_stats": spark.createDataFrame(list(dbs), DATABASE_STATS),
            "bgwriter": spark.createDataFrame(list(bgw), BGWRITER),
            "replica_status": spark.createDataFrame(list(repl), REPLICA_STATUS),
        },
    )


def metrics(df, inst="pg-a", ts=T0) -> dict:
    return {r["stat_name"]: r["stat_value"] for r in df.collect() if r["instance_id"] == inst and r["snapshot_ts"] == ts}


def test_session_thresholds_rounding_and_nulls(spark):
    rows = [
        session(1, "active", query_start=ago(1_000_000)),  # exactly 1 s: not over 1 s
        session(2, "active", query_start=ago(1_000_001)),  # 1 s + 1 us: over
        session(3, "active", query_start=ago(2_500), app="DBATask"),  # tie 2.5 ms -> 2
        session(4, "active", query_start=ago(3_500), query="autovacuum: VACUUM t"),  # tie 3.5 ms -> 4
        session(5, None, query=None, app=None),  # background process
        session(6, "idle in transaction (aborted)", state_change=ago(5_000_000), xact_start=ago(9_000_000)),
        session(7, "active", query_start=ago(7_000), wait="LWLock"),  # not a lock wait
        session(8, "active", query_start=ago(2_000_000), waiting=True),  # 9.5 layout lock wait
        session(9, "idle", app="dbatask "),
        session(9, "idle", app="dbatask "),  # repeated delivery of the same row
    ]
    t = tables(spark, rows, [state_row(), state_row(ts=T1)])
    m = metrics(feed.fixed_metric_rows(t, ["session"]))
    assert m["pg_stat_activity.total"] == 9
    assert m["pg_stat_activity.active"] == 6
    assert m["pg_stat_activity.active_1s"] == 2
    assert m["pg_stat_activity.active_time"] == 2000
    assert m["pg_stat_activity.idle"] == 1
    assert m["pg_stat_activity.idle_in_tr"] == 1
    assert m["pg_stat_activity.idle_in_tr_1s"] == 1
    assert m["pg_stat_activity.idle_in_tr_time"] == 5000
    assert m["pg_stat_activity.xact_time"] == 9000
    assert m["pg_stat_activity.wait_lock"] == 1
    assert m["pg_stat_activity.wait_lock_1s"] == 1
    assert m["pg_stat_activity.wait_lock_time"] == 2000
    assert m["pg_stat_activity.autovacuum"] == 1
    assert m["pg_stat_activity.autovacuum_time"] == 4
    assert m["pg_stat_activity.dba_task_active"] == 1
    assert m["pg_stat_activity.dba_task_active_time"] == 2
    assert m["pg_stat_activity.dba_task_xact_time"] == 0
    empty = metrics(feed.fixed_metric_rows(t, ["session"]), ts=T1)
    assert len(empty) == 17 and set(empty.values()) == {0}


def test_documented_feed_sample(spark):
    """A primary with two streaming replicas gives 46 + 2 rows with the published values."""
    sess = [session(i, "active", query_start=ago(8_233_000 if i == 0 else 100_000)) for i in range(5)]
    sess += [session(100 + i, "idle") for i in range(134)]
    sess += [session(300 + i, "idle in transaction", state_change=ago(28_972_000 if i == 0 else 2_000_000), xact_start=ago(29_967_000 if i == 0 else 3_000_000)) for i in range(10)]
    sess += [session(400, "idle in transaction", state_change=ago(500_000), xact_start=ago(600_000))]
    counters = dict(xact_rollback=1, blks_read=2, blks_hit=3, tup_returned=4, tup_fetched=5, tup_inserted=6, tup_updated=7, tup_deleted=8, conflicts=0, temp_files=9, temp_bytes=10, deadlocks=0)
    dbs = [
        ("pg-a", T0, "db1", 100, 2_000_000_000, *counters.values()),
        ("pg-a", T0, "db2", 50, 467_775_473, *counters.values()),
    ]
    bgw = [("pg-a", T0, 1.5, 2.5, 10, 2, 3, 4, 5, 6, 7, 8)]
    repl = [
        ("pg-a", T0, "db02", "streaming", "2DC2/8BFF06F0", "2DC2/8BFE9B70"),
        ("pg-a", T0, "db03", "streaming", "2DC2/8BFF06F0", "2DC2/8BFE9B70"),
    ]
    t = tables(spark, sess, [state_row()], dbs, bgw, repl)
    out = feed.activity_feed(t)
    m = metrics(out)
    assert out.count() == 48
    assert m["pg_stat_activity.total"] == 150
    assert m["pg_stat_activity.active"] == 5 and m["pg_stat_activity.active_1s"] == 1
    assert m["pg_stat_activity.active_time"] == 8233
    assert m["pg_stat_activity.idle_in_tr"] == 11 and m["pg_stat_activity.idle_in_tr_1s"] == 10
    assert m["pg_stat_activity.idle_in_tr_time"] == 28972 and m["pg_stat_activity.xact_time"] == 29967
    assert m["pg_stat_database.backends_pct"] == 8  # 7.5 rounds half up
    assert m["pg_stat_database.xact_total"] == 2_467_775_475
    assert m["pg_stat_bgwriter.checkpoint_write_time"] == 2  # 1.5 to even
    assert m["pg_stat_bgwriter.checkpoint_sync_time"] == 2  # 2.5 to even
    assert m["wal_written_b"] == 50_313_595_651_824
    assert m["replication.streaming_db02_b_lag"] == 27_520
    assert m["replication.is_in_recovery"] == 0 and m["replication.ms_lag"] == 0
    assert m["response_time"] == 14


def test_standby_feed_and_missing_parts(spark):
    replay = T0 - dt.timedelta(microseconds=1_900)
    t = tables(
        spark,
        states=[state_row(standby=True, loc=None, replay=replay), state_row(inst="pg-b", standby=True, loc=None, replay=None)],
        repl=[("pg-a", T0, "x", "streaming", "0/10", "0/5")],
    )
    out = feed.activity_feed(t)
    a, b = metrics(out), metrics(out, inst="pg-b")
    assert len(a) == 45 and "wal_written_b" not in a
    assert a["replication.is_in_recovery"] == 1 and a["replication.ms_lag"] == 1
    assert b["replication.ms_lag"] == 0
    assert a["pg_stat_database.xact_commit"] is None and a["pg_stat_bgwriter.buffers_alloc"] is None
    assert a["pg_stat_database.backends_pct"] is None


def test_replica_lag_duplicates_and_states(spark):
    repl = [
        ("pg-a", T0, "walreceiver", "streaming", "1/0", "0/FFFFFFF0"),  # crosses the 32-bit boundary
        ("pg-a", T0, "walreceiver", "streaming", "1/10", "1/0"),
        ("pg-a", T0, "walreceiver", "streaming", "1/10", "1/0"),  # repeated row counts once
        ("pg-a", T0, "backup_node", "backup", "1/10", "1/0"),
        ("pg-a", T0, "late", "streaming", "1/10", None),
    ]
    t = tables(spark, states=[state_row()], repl=repl)
    rows = sorted((r["stat_name"], r["stat_value"]) for r in feed.replica_lag(t).collect())
    assert rows == [
        ("replication.streaming_late_b_lag", None),
        ("replication.streaming_walreceiver_b_lag", 16),
        ("replication.streaming_walreceiver_b_lag", 16),
    ]


def test_counter_deltas_reset_and_first_point(spark):
    def db(ts, commit):
        return ("pg-a", ts, "d", 1, commit, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)

    t2 = T1 + dt.timedelta(minutes=45)
    t = tables(spark, states=[state_row(), state_row(ts=T1), state_row(ts=t2)], dbs=[db(T0, 100), db(T1, 160), db(t2, 5)])
    from pgfleet.operators.counters import counter_deltas

    rows = {
        r["snapshot_ts"]: r
        for r in counter_deltas(t, ["pg_stat_database.xact_commit"]).collect()
    }
    assert rows[T0]["delta"] is None and rows[T0]["is_reset"] is False
    assert rows[T1]["delta"] == 60 and abs(rows[T1]["per_second"] - 60 / 1800) < 1e-12
    assert rows[t2]["delta"] is None and rows[t2]["is_reset"] is True

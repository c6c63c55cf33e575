"""Lock pairs, wait chains and statement shares on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from pgfleet.operators import locks as L
from pgfleet.operators import sessions as S
from pgfleet.schemas import LOCK_ENTRIES, SESSIONS

T0 = dt.datetime(2026, 11, 2, 12, 0, 0)


def lock(pid, granted, relation=16400, mode="RowExclusiveLock", inst="pg-a", locktype="relation", database=5):
    return (inst, T0, locktype, database, relation, None, None, None, None, None, None, None, pid, mode, granted)


def sess(pid, inst="pg-a", query=None):
    return (inst, T0, pid, f"user{pid}", "db", None, "app", None, T0 - dt.timedelta(seconds=pid), None, None, None, None, "active", query or f"q{pid}", T0)


def test_blocked_pairs_semantics(spark):
    locks = [
        lock(1, True),
        lock(1, True, mode="ShareLock"),  # holder in two modes appears twice
        lock(2, False),
        lock(3, False),
        lock(None, False),  # no pid: ignored
        lock(4, False, relation=999),  # waits on an object nobody else holds
        lock(9, True, relation=999),  # pid without a session row: pair dropped
        lock(2, False, inst="pg-b"),  # same lock on another server
        lock(5, True, inst="pg-b"),
    ]
    sessions = [sess(p) for p in (1, 2, 3, 4)] + [sess(2, inst="pg-b"), sess(5, inst="pg-b")]
    l_df = spark.createDataFrame(locks, LOCK_ENTRIES)
    s_df = spark.createDataFrame(sessions, SESSIONS)
    rows = sorted((r["instance_id"], r["blocked_pid"], r["blocking_pid"]) for r in L.blocked_queries(l_df, s_df).collect())
    assert rows == [
        ("pg-a", 2, 1),
        ("pg-a", 2, 1),
        ("pg-a", 2, 3),
        ("pg-a", 3, 1),
        ("pg-a", 3, 1),
        ("pg-a", 3, 2),
        ("pg-b", 2, 5),
    ]
    one = L.blocked_queries(l_df, s_df).filter("instance_id = 'pg-a' AND blocked_pid = 3 AND blocking_pid = 2").first()
    assert one["locked_time"] == dt.timedelta(seconds=3)
    assert one["blocked_statement"] == "q3" and one["current_statement_in_blocking_process"] == "q2"


def brute_force_reach(edges: dict[int, set[int]]) -> dict[int, set[int]]:
    out = {}
    for start in edges:
        seen, todo = set(), list(edges[start])
        while todo:
            n = todo.pop()
            if n not in seen:
                seen.add(n)
                todo.extend(edges.get(n, ()))
        out[start] = seen
    return out


def test_chain_roots_match_brute_force(spark):
    rng = random.Random(11)
    rows, graphs = [], {}
    for snap in range(12):
        inst = f"pg-{snap}"
        held = [(rng.randint(1, 12), rng.random() < 0.5, rng.randint(1, 9)) for _ in range(rng.randint(3, 22))]
        rows += [lock(pid, granted, relation=relation, inst=inst) for pid, granted, relation in held]
        g: dict[int, set[int]] = {}
        for a, granted, relation in held:
            others = {b for b, _, r in held if r == relation and b not in (a, 12)}
            if not granted and a != 12 and others:  # pid 12 has no session row
                g.setdefault(a, set()).update(others)
        graphs[inst] = g
    sessions = [sess(p, inst=inst) for inst in graphs for p in range(1, 12)]
    out = L.blocking_chain_roots(spark, spark.createDataFrame(rows, LOCK_ENTRIES), spark.createDataFrame(sessions, SESSIONS))
    got = {(r["instance_id"], r["pid"]): r for r in out.collect()}
    expected = 0
    for inst, g in graphs.items():
        for pid, reach in brute_force_reach(g).items():
            expected += 1
            r = got[(inst, pid)]
            assert r["n_reachable"] == len(reach - {pid})
            assert r["in_cycle"] == (pid in reach)
            assert list(r["root_pids"]) == sorted(n for n in reach if n not in g)
    assert expected == len(got) > 20


def test_many_waiters_on_one_lock(spark):
    locks = spark.createDataFrame([lock(0, True), *[lock(p, False) for p in range(1, 2001)]], LOCK_ENTRIES)
    out = L.blocking_chain_roots(spark, locks, spark.createDataFrame([sess(p) for p in range(2001)], SESSIONS))
    rows = {(r["n_reachable"], tuple(r["root_pids"]), r["in_cycle"]) for r in out.collect()}
    assert rows == {(2000, (0,), True)} and out.count() == 2000


def test_lock_hotspots_count_distinct_waiters(spark):
    rows = [lock(1, False), lock(1, False, mode="ShareLock"), lock(2, False), lock(None, False)]
    out = L.lock_contention_hotspots(spark.createDataFrame(rows, LOCK_ENTRIES)).first()
    assert (out["waiting_rows"], out["snapshots"], out["waiting_pids"], out["max_waiters"]) == (4, 1, 2, 2)
    assert spark.createDataFrame(rows, LOCK_ENTRIES).filter(F.col("pid").isNull()).count() == 1


def test_ordered_connection_summary_sorts_addresses_numerically(spark):
    rows = [sess(p) for p in (1, 2, 3, 4)]
    addrs = {1: "10.0.0.10", 2: "10.0.0.9", 3: None, 4: "::1"}
    rows = [r[:5] + (addrs[r[2]],) + r[6:] for r in rows]
    out = S.connection_summary(spark.createDataFrame(rows, SESSIONS).withColumn("usename", F.lit("u")), ordered=True)
    assert [r["client_addr"] for r in out.collect()] == ["10.0.0.9", "10.0.0.10", "::1", None]

"""Lock diagnostics: who blocks whom, chains of waits and hot relations.

The pairing of waiting locks with other locks on the same object is an
equi-join on K, the lock type and nine null-safe identity columns; Spark
rewrites the null-safe comparisons into plain join keys, so the pairing is a
hash or sort-merge join, never a nested loop.  Waiters are filtered before
the join and query text is attached only after it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pgfleet.functions.expressions import age_us, ms_truncated, utc_day
from pgfleet.operators.series import number_in_order
from pgfleet.schemas import K
from pgfleet.sources.storage import cut_lineage

LOCK_IDENTITY = ["database", "relation", "page", "tuple", "virtualxid", "transactionid", "classid", "objid", "objsubid"]


def blocking_pairs(locks: DataFrame) -> DataFrame:
    """Pairs (blocked_pid, blocking_pid) per lock object and snapshot.

    ``locks`` must hold distinct lock rows.  Each waiting lock (not granted)
    is paired with every other lock of the same snapshot on the same object
    held or awaited by a different pid, whatever its mode; so two waiters
    list each other and a holder in two modes appears twice.
    """
    ident = ["locktype"] + LOCK_IDENTITY
    w = locks.filter(~F.col("granted") & F.col("pid").isNotNull()).select(*K, *ident, F.col("pid").alias("blocked_pid"))
    o = locks.filter(F.col("pid").isNotNull()).select(*[F.col(c).alias(f"o_{c}") for c in K + ident], F.col("pid").alias("blocking_pid"))
    cond = [w[k] == o[f"o_{k}"] for k in K + ["locktype"]]
    cond += [w[c].eqNullSafe(o[f"o_{c}"]) for c in LOCK_IDENTITY]
    cond.append(w["blocked_pid"] != o["blocking_pid"])
    return w.join(o, cond, "inner").select(*K, "blocked_pid", "blocking_pid")


def blocked_queries(locks: DataFrame, sessions: DataFrame, ordered: bool = False) -> DataFrame:
    """Waiting sessions paired with each other session locking the same object.

    Both pids need a session row in the snapshot, otherwise the pair is
    dropped.  ``locked_time`` runs from the start of the waiting session's
    query.  With ``ordered`` the longest waits come first (a global sort,
    off by default).
    """
    pairs = blocking_pairs(locks)
    s = sessions.select(*K, "pid", "usename", "query", "query_start")
    blocked = s.select(*K, F.col("pid").alias("blocked_pid"), F.col("usename").alias("blocked_user"), F.col("query").alias("blocked_statement"), "query_start")
    blocking = s.select(*K, F.col("pid").alias("blocking_pid"), F.col("usename").alias("blocking_user"), F.col("query").alias("current_statement_in_blocking_process"))
    out = (
        pairs.join(blocked, K + ["blocked_pid"], "inner")
        .join(blocking, K + ["blocking_pid"], "inner")
        .select(
            *K,
            (F.col("snapshot_ts") - F.col("query_start")).alias("locked_time"),
            "blocked_pid",
            "blocked_user",
            "blocking_pid",
            "blocking_user",
            "blocked_statement",
            "current_statement_in_blocking_process",
        )
    )
    if ordered:
        out = out.orderBy(*K, F.col("locked_time").desc_nulls_last())
    return out


def transitive_reach(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """All (K, src, dst, steps) with dst reachable from src along one or more edges, ``steps`` being the fewest.

    Semi-naive evaluation: each round joins only the pairs found in the
    previous round with the edge list and keeps the pairs not seen before,
    until a round finds nothing.  The number of rounds is the longest
    shortest path of any snapshot's graph.  Lineage is cut every few rounds
    through the shared checkpoint folder.
    """
    e = edges.select(*K, "src", "dst").distinct()
    step = e.select(*K, F.col("src").alias("mid"), F.col("dst").alias("next"))
    reach = e.withColumn("steps", F.lit(1))
    frontier = e
    for i in count():
        found = (
            frontier.select(*K, "src", F.col("dst").alias("mid"))
            .join(step, K + ["mid"])
            .select(*K, "src", F.col("next").alias("dst"))
            .distinct()
            .join(reach, K + ["src", "dst"], "left_anti")
        )
        found = cut_lineage(spark, found)
        if found.isEmpty():
            break
        reach = reach.unionByName(found.withColumn("steps", F.lit(i + 2)))
        if i % 3 == 2:
            reach = cut_lineage(spark, reach)
        frontier = found
    return reach


def follow_waits(spark: SparkSession, locks: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Follow lock waits from lock object to lock object.

    Returns three tables:

    * the sessions (``members``) of each lock object that someone waits for
      and several sessions hold or await;
    * the waiting sessions with the set of locks they await (``waiters``);
    * the locks reached from each such set, and over how many other locks
      (``reached``, with ``steps``).

    Sessions that wait for the same objects share one result, so n sessions
    waiting for one lock cost n rows and not the n * n pairs between them.
    """
    lock = F.struct("locktype", *LOCK_IDENTITY).alias("lock")
    known = locks.filter(F.col("pid").isNotNull() & F.col("locktype").isNotNull()).join(sessions.select(*K, "pid"), K + ["pid"], "left_semi")
    members = known.groupBy(*K, lock, "pid").agg(F.coalesce(F.max(~F.col("granted")), F.lit(False)).alias("waits"))
    contested = members.groupBy(*K, "lock").agg(F.count(F.lit(1)).alias("_n"), F.count_if("waits").alias("waiters"))
    contested = contested.filter((F.col("_n") > F.lit(1)) & (F.col("waiters") > F.lit(0))).drop("_n")
    members = cut_lineage(spark, members.join(contested, K + ["lock"]))
    waits = members.filter("waits").select(*K, "pid", "lock")

    steps = members.select(*K, "pid", F.col("lock").alias("src")).join(waits.withColumnRenamed("lock", "dst"), K + ["pid"])
    reach = transitive_reach(spark, steps.filter(F.col("src") != F.col("dst")))
    itself = contested.select(*K, F.col("lock").alias("src"), F.col("lock").alias("dst"), F.lit(0).alias("steps"))
    waiters = waits.groupBy(*K, "pid").agg(F.sort_array(F.collect_set("lock")).alias("awaited"))
    starts = waiters.select(*K, "awaited").distinct().select("*", F.explode("awaited").alias("src"))
    reached = starts.join(reach.unionByName(itself), K + ["src"]).groupBy(*K, "awaited", F.col("dst").alias("lock")).agg(F.min("steps").alias("steps"))
    return members, waiters, cut_lineage(spark, reached)


def session_wait_chains_daily(spark: SparkSession, locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Chains of lock waits per server and day, and how many are deeper than two sessions.

    Every waiting session of a snapshot is a chain.  Its depth counts the
    session itself and the steps to the farthest session it depends on, each
    reached the shortest way.
    """
    members, waiters, reached = follow_waits(spark, locks, sessions)
    # A session's own awaited locks are no step away, so counting it among its targets changes no maximum.
    nearest = reached.join(members.select(*K, "lock", "pid"), K + ["lock"]).groupBy(*K, "awaited", "pid").agg(F.min("steps").alias("steps"))
    depths = nearest.groupBy(*K, "awaited").agg((F.max("steps") + F.lit(2)).alias("depth"))
    return waiters.join(depths, K + ["awaited"]).groupBy("instance_id", utc_day("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("chains"), F.count_if(F.col("depth") > F.lit(2)).alias("deep_chains"), F.max("depth").alias("max_depth")
    )


def blocking_chain_roots(spark: SparkSession, locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Follow lock waits transitively to the sessions at the roots of each chain.

    A session depends on every other session that holds or awaits a lock it
    waits for, as in ``blocked_queries``.  One row per session that depends on
    another: how many others it depends on in the end, the roots among them
    (which depend on nobody), and whether it depends on itself.
    """
    members, waiters, reached = follow_waits(spark, locks, sessions)
    pids = reached.join(members, K + ["lock"]).select(*K, "awaited", "pid").distinct()
    marked = pids.join(waiters.select(*K, "pid", F.lit(True).alias("_waits")), K + ["pid"], "left")
    shared = marked.groupBy(*K, "awaited").agg(
        (F.count(F.lit(1)) - F.lit(1)).cast("int").alias("n_reachable"),
        F.sort_array(F.collect_list(F.when(F.col("_waits").isNull(), F.col("pid")))).alias("root_pids"),
    )
    # A session depends on itself if another one waits for a lock it holds or awaits, and is reached.
    wanted = members.filter(F.col("waiters") > F.col("waits").cast("int")).join(waiters, K + ["pid"])
    cycles = wanted.join(reached, K + ["awaited", "lock"], "left_semi").select(*K, "pid", F.lit(True).alias("_cycle")).distinct()
    out = waiters.join(shared, K + ["awaited"]).join(cycles, K + ["pid"], "left")
    return out.select(*K, "pid", "n_reachable", "root_pids", F.coalesce("_cycle", F.lit(False)).alias("in_cycle"))


def lock_contention_hotspots(locks: DataFrame) -> DataFrame:
    """Relations waited on most across the whole history, per server and database.

    Waiters are first counted per snapshot (so a hot relation is spread over
    its snapshots), then rolled up per relation.
    """
    waits = locks.filter(~F.col("granted") & F.col("locktype").isin("relation", "tuple") & F.col("relation").isNotNull())
    per_snap = waits.groupBy("instance_id", "database", "relation", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("pid").alias("pids")
    )
    return per_snap.groupBy("instance_id", "database", "relation").agg(
        F.sum("rows").cast("bigint").alias("waiting_rows"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("pids").cast("bigint").alias("waiting_pids"),
        F.max("pids").cast("bigint").alias("max_waiters"),
    )


def blocked_episodes(blocked: DataFrame, sessions: DataFrame) -> DataFrame:
    """How long each waiting session stayed blocked by the same other session.

    Snapshots of a server with session rows are numbered in time order; an
    episode is a maximal run of consecutively numbered snapshots in which the
    pair occurs (gaps and islands: number minus the pair's own row number is
    constant within a run).
    """
    seq = number_in_order(sessions.select(*K).distinct(), ["instance_id"], "snapshot_ts")
    occ = blocked.withColumn("_lock_us", age_us(F.col("snapshot_ts") - F.col("locked_time"))).groupBy(
        *K, "blocked_pid", "blocking_pid"
    ).agg(F.max("_lock_us").alias("_lock_us"), F.min("blocked_statement").alias("_stmt"))
    occ = occ.join(seq, K)
    pair = ["instance_id", "blocked_pid", "blocking_pid"]
    occ = number_in_order(occ, pair, "snapshot_ts", "_rank").withColumn("_grp", F.col("_seq") - F.col("_rank"))
    return occ.groupBy(*pair, "_grp").agg(
        F.min("snapshot_ts").alias("start_ts"),
        F.max("snapshot_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max(ms_truncated(F.col("_lock_us"))).cast("bigint").alias("max_locked_ms"),
        F.min_by("_stmt", "snapshot_ts").alias("blocked_statement"),
    ).drop("_grp")

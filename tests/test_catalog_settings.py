"""Catalog sizes, display formats, settings and incremental histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pgfleet.functions.expressions import display_setting, size_pretty
from pgfleet.operators import catalog as C
from pgfleet.plans import storage
from pgfleet.schemas import DB_CATALOG, SETTINGS
from pgfleet.sources import history as H
from pgfleet.sources.tables import FleetTables

T0 = dt.datetime(2026, 11, 2, 12, 0, 0)


def cls(oid, name, kind, toast=0, nsp=2200, owner=10, spc=0):
    return (oid, name, nsp, kind, owner, spc, toast, None)


def dump(classes, files, indexes, namespaces=((2200, "public"), (11, "pg_catalog")), ts=T0, db="shop", inst="pg-a"):
    return (inst, ts, db, list(namespaces), list(classes), [], [], list(indexes), list(files), [], [], [])


def test_relation_sizes_with_toast_and_indexes(spark):
    classes = [cls(100, "t", "r", toast=101), cls(101, "pg_toast_100", "t"), cls(102, "pg_toast_100_index", "i"), cls(103, "t_pkey", "i"), cls(104, "bare", "r")]
    files = [(100, "main", 8192), (100, "fsm", 100), (101, "main", 4000), (102, "main", 50), (103, "main", 32768)]
    indexes = [(102, 101, "CREATE UNIQUE INDEX ..."), (103, 100, "CREATE UNIQUE INDEX t_pkey ...")]
    df = spark.createDataFrame([dump(classes, files, indexes), dump(classes, [], indexes, db="other")], DB_CATALOG)
    sizes = {(r["dbname"], r["oid"]): (r["table_size"], r["indexes_size"], r["total_size"]) for r in C.relation_sizes(df).collect()}
    assert sizes[("shop", 100)] == (8292 + 4000 + 50, 32768, 8292 + 4050 + 32768)
    assert sizes[("shop", 103)] == (32768, 0, 32768)
    assert sizes[("shop", 104)] == (0, 0, 0)
    assert sizes[("other", 100)] == (0, 0, 0)  # the same oid in another database stays apart


def test_display_units_and_pretty_sizes(spark):
    rows = [("16384", "8kB"), ("10239", "kB"), ("10240", "kB"), ("0", "ms"), ("-1", "kB"), ("90", "s"), ("3600", "s"), ("0.2", None), ("on", None), ("1024", "MB")]
    got = [r[0] for r in spark.createDataFrame(rows, "s string, u string").select(display_setting("s", "u")).collect()]
    assert got == ["128MB", "10239kB", "10MB", "0", "-1", "90s", "1h", "0.2", "on", "1GB"]
    sizes = [10239, 10240, 10 * 1024 * 1024 - 512, 128 * 1024 * 1024, 5 * 1024**4 * 1024]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in sizes], "b long").select(size_pretty("b")).collect()]
    # 10485248 bytes is 10239.5 kB, which rounds up to 10240, so MB is used.
    assert got == ["10239 bytes", "10 kB", "10 MB", "128 MB", "5120 TB"]


def test_user_schemas_exclusions(spark):
    ns = [(1, "public"), (2, "pg_x"), (3, "pgx"), (4, "information_schema"), (5, "billing")]
    df = spark.createDataFrame([dump([], [], [], namespaces=ns)], DB_CATALOG)
    assert sorted(r[0] for r in C.user_schemas(df, []).select("schemaname").collect()) == ["billing", "pgx", "public"]
    assert sorted(r[0] for r in C.user_schemas(df, ["billing"]).select("schemaname").collect()) == ["pgx", "public"]
    assert C.user_schemas(df, ["billing", None]).count() == 0


def test_settings_history_merged_by_day_equals_one_load(spark, sf001):
    settings = FleetTables(spark, sf001).raw("settings")
    one = H.settings_runs(settings.select("instance_id", "name", "snapshot_ts", "setting", "reset_val", "source", F.lit(None).cast("timestamp").alias("orig_from")))
    merged = storage.settings_history(spark, sf001)
    cols = one.columns
    assert sorted(map(tuple, one.select(*cols).collect())) == sorted(map(tuple, merged.select(*cols).collect()))


def test_settings_history_rerun_changes_nothing(spark):
    rows = [
        ("pg-a", T0 + dt.timedelta(hours=h), "work_mem", v, "u", "integer", "user", "default", "4096", "4096", None, None)
        for h, v in [(0, "4096"), (1, "4096"), (2, "8192"), (3, "4096")]
    ]
    df = spark.createDataFrame(rows, SETTINGS)
    first = H.merge_settings_history(None, df.filter(F.col("snapshot_ts") < T0 + dt.timedelta(hours=2)))
    second = H.merge_settings_history(first, df)
    again = H.merge_settings_history(second, df)
    got = sorted((r["valid_from"], r["valid_to"], r["last_seen"], r["setting"]) for r in again.collect())

    def h(n):
        return T0 + dt.timedelta(hours=n)

    assert got == [(h(0), h(2), h(1), "4096"), (h(2), h(3), h(2), "8192"), (h(3), None, h(3), "4096")]


def test_catalog_history_merged_by_day_equals_one_load(spark, sf001):
    dumps = FleetTables(spark, sf001).raw("db_catalog")
    one, _ = H.merge_catalog_history(None, None, dumps)
    merged = storage.catalog_history(spark, sf001)
    cols = merged.columns
    assert sorted(map(tuple, one.select(*cols).collect())) == sorted(map(tuple, merged.select(*cols).collect()))


def test_statement_current_keeps_newest(spark, sf001):
    stmts = FleetTables(spark, sf001).raw("statements")
    merged = storage.statement_current(spark, sf001, newest_first=True)
    key = ["instance_id", "userid", "dbid", "queryid"]
    latest = stmts.groupBy(*key).agg(F.max("snapshot_ts").alias("snapshot_ts"), F.min("snapshot_ts").alias("first_seen"))
    expected = stmts.join(latest.select(*key, "snapshot_ts"), key + ["snapshot_ts"]).join(latest.select(*key, "first_seen"), key)
    cols = merged.columns
    assert sorted(map(tuple, expected.select(*cols).collect())) == sorted(map(tuple, merged.select(*cols).collect()))


def test_catalog_history_semantics_brute_force(spark, sf0001):
    dumps = FleetTables(spark, sf0001).raw("db_catalog")
    got = {
        (r["instance_id"], r["dbname"], r["oid"], r["valid_from"]): (r["valid_to"], r["relname"], r["relkind"], r["relnamespace"], r["relowner"], r["is_current"])
        for r in storage.catalog_history(spark, sf0001).collect()
    }
    rows = C.flat(dumps, "classes").select("instance_id", "dbname", "snapshot_ts", "oid", "relname", "relkind", "relnamespace", "relowner").collect()
    seqs: dict = {}
    for r in dumps.select("instance_id", "dbname", "snapshot_ts").distinct().collect():
        seqs.setdefault((r[0], r[1]), []).append(r[2])
    by_key: dict = {}
    for r in rows:
        by_key.setdefault((r[0], r[1], r[3]), {})[r[2]] = (r[4], r[5], r[6], r[7])
    expected = {}
    for (inst, db, oid), present in by_key.items():
        seq = sorted(seqs[(inst, db)])
        run_start, run_attrs = None, None
        for i, ts in enumerate(seq + [None]):
            attrs = present.get(ts) if ts is not None else None
            if run_start is not None and attrs != run_attrs:
                expected[(inst, db, oid, run_start)] = (ts, *run_attrs, ts is None)
                run_start = None
            if attrs is not None and run_start is None:
                run_start, run_attrs = ts, attrs
    assert got == expected


def test_settings_history_semantics_brute_force(spark, sf0001):
    rows = FleetTables(spark, sf0001).raw("settings").select("instance_id", "name", "snapshot_ts", "setting", "reset_val", "source").collect()
    by_key: dict = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), []).append((r[2], (r[3], r[4], r[5])))
    expected = {}
    for (inst, name), pts in by_key.items():
        pts.sort()
        runs = []
        for ts, attrs in pts:
            if runs and runs[-1][2] == attrs:
                runs[-1][1] = ts
            else:
                runs.append([ts, ts, attrs])
        for i, (start, last, attrs) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            expected[(inst, name, start)] = (nxt, last, *attrs, nxt is None)
    got = {
        (r["instance_id"], r["name"], r["valid_from"]): (r["valid_to"], r["last_seen"], r["setting"], r["reset_val"], r["source"], r["is_current"])
        for r in storage.settings_history(spark, sf0001).collect()
    }
    assert got == expected

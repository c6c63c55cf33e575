"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd

TABLE_NAMES = [
    "instance_state", "sessions", "lock_entries", "database_stats", "bgwriter", "replica_status",
    "statements", "server_catalog", "settings", "db_catalog", "metric_defs",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (pd.Timedelta, dt.timedelta)):
        return ("us", int(pd.Timedelta(v).value // 1000))
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return ("~", v)
    if isinstance(v, (list, tuple)) or getattr(v, "ndim", 0) >= 1:
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _exact_part(row: tuple) -> tuple:
    return tuple(None if isinstance(x, tuple) and x[:1] == ("~",) else x for x in row)


def _close(a, b) -> bool:
    fa = [x for x in a if isinstance(x, tuple) and x[:1] == ("~",)]
    fb = [x for x in b if isinstance(x, tuple) and x[:1] == ("~",)]
    if len(fa) != len(fb):
        return False
    return all(math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(fa, fb))


def rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    """Rows as normalized tuples; floats that are not whole become ('~', value)."""
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def _match_floats(left: Counter, right: Counter) -> tuple[Counter, Counter]:
    """Pair rows that agree exactly on non-float values and closely on floats."""
    by_key: dict = {}
    for r, n in right.items():
        by_key.setdefault(_exact_part(r), []).extend([r] * n)
    only_l = Counter()
    for r, n in left.items():
        pool = by_key.get(_exact_part(r), [])
        for _ in range(n):
            hit = next((i for i, cand in enumerate(pool) if _close(r, cand)), None)
            if hit is None:
                only_l[r] += 1
            else:
                pool.pop(hit)
    only_r = Counter()
    for pool in by_key.values():
        for r in pool:
            only_r[r] += 1
    return only_l, only_r


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    left = rows(spark_df.toPandas(), cols)
    right = rows(duck_df, cols)
    only_l, only_r = _match_floats(left - right, right - left)
    assert not only_l and not only_r, f"{sum(only_l.values())} rows only in Spark, e.g. {list(only_l)[:3]}; {sum(only_r.values())} only in reference, e.g. {list(only_r)[:3]}"

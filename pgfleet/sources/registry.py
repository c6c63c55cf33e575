"""The metric registry: user-defined SQL metrics, validated and run.

Users register named Spark SQL queries in groups.  ``load_registry`` checks
each definition; ``custom_metrics`` runs the valid definitions of one group
over the snapshot tables (registered as temporary views under their names)
and emits one value per definition, or per definition and snapshot when the
query returns the snapshot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pgfleet.schemas import K
from pgfleet.sources.storage import cut_lineage

MAX_NAME_CHARS = 30

OUTPUT = "instance_id string, snapshot_ts timestamp, stat_name string, stat_value bigint"


def load_registry(metric_defs: DataFrame) -> DataFrame:
    """Each distinct definition with ``valid`` and the first failed rule as ``reason``.

    Rules: name, group and query are present; name and group have at most
    30 characters; no other distinct definition uses the same name (names
    compare exactly).  Lengths count characters, not bytes.
    """
    defs = metric_defs.select("stat_name", "stat_group", "stat_query", "stat_description").distinct()
    shared = defs.groupBy("stat_name").agg(F.count(F.lit(1)).alias("_uses"))
    d = defs.join(shared, "stat_name", "left")
    name, group, query = F.col("stat_name"), F.col("stat_group"), F.col("stat_query")
    reason = (
        F.when(name.isNull(), F.lit("missing name"))
        .when(group.isNull(), F.lit("missing group"))
        .when(query.isNull(), F.lit("missing query"))
        .when(F.char_length(name) > F.lit(MAX_NAME_CHARS), F.lit("name longer than 30 characters"))
        .when(F.char_length(group) > F.lit(MAX_NAME_CHARS), F.lit("group longer than 30 characters"))
        .when(F.col("_uses") > F.lit(1), F.lit("name used by another definition"))
    )
    return d.select("stat_name", "stat_group", "stat_query", "stat_description", reason.isNull().alias("valid"), reason.alias("reason"))


def strip_statement(text: str) -> str:
    """Remove trailing semicolons and white space."""
    t = text.rstrip()
    while t.endswith(";"):
        t = t[:-1].rstrip()
    return t


class MetricQueryError(RuntimeError):
    pass


def _as_bigint(col: F.Column, dtype: T.DataType) -> F.Column:
    """A result value as bigint; NULL when it is not an integer."""
    if isinstance(dtype, T.IntegralType):
        return col.cast("bigint")
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return col.try_cast("bigint")
    if isinstance(dtype, (T.DecimalType, T.FloatType, T.DoubleType)):
        return F.when(col == F.floor(col), F.floor(col).try_cast("bigint"))
    if isinstance(dtype, T.StringType):
        return col.try_cast("bigint")
    return F.lit(None).cast("bigint")


def run_definition(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Run one definition and return ``(K, stat_name, stat_value)`` rows.

    The text is parsed as a subquery, which rejects anything that is not a
    query (DDL, DML).  A result with the columns instance_id, snapshot_ts and
    a value gives one row per result row; any other result must have at most
    one row, whose first column becomes a single value with a NULL key.
    """
    text = strip_statement(query)
    try:
        res = spark.sql(f"SELECT * FROM ({text}\n) AS metric_result")  # the text may end in a comment
        cols = res.columns
        keyed = len(cols) == 3 and [c.lower() for c in cols[:2]] == K
        if keyed:
            v = res.schema.fields[2]
            out = res.select(
                F.col(f"`{cols[0]}`").cast("string").alias("instance_id"),
                F.col(f"`{cols[1]}`").cast("timestamp").alias("snapshot_ts"),
                F.lit(name).alias("stat_name"),
                _as_bigint(F.col(f"`{cols[2]}`"), v.dataType).alias("stat_value"),
            )
            return cut_lineage(spark, out)  # runs here, so that any failure carries the name
        first = res.schema.fields[0]
        res = res.toDF(*[f"c{i}" for i in range(len(cols))])  # names may repeat
        head = res.select(_as_bigint(F.col("c0"), first.dataType).alias("v")).take(2)
    except MetricQueryError:
        raise
    except Exception as exc:
        raise MetricQueryError(f"metric {name!r} failed: {exc}") from exc
    if len(head) > 1:
        raise MetricQueryError(f"metric {name!r} returned several rows without the snapshot key")
    value = head[0]["v"] if head else None
    return spark.createDataFrame([(None, None, name, value)], OUTPUT)


def custom_metrics(spark: SparkSession, registry: DataFrame, group: str) -> DataFrame:
    """Run the valid definitions of ``group`` (matched exactly) and union their rows.

    The definitions are a handful of rows of configuration, so they are
    collected to build one lazy plan per definition; the queries themselves
    run distributed.  An unknown group gives no rows; a failing definition
    fails the run with its name.
    """
    defs = load_registry(registry).filter(F.col("valid") & (F.col("stat_group") == F.lit(group)))
    rows = defs.select("stat_name", "stat_query").orderBy("stat_name").collect()
    out = spark.createDataFrame([], OUTPUT)
    for r in rows:
        out = out.unionByName(run_definition(spark, r["stat_name"], r["stat_query"]))
    return out

"""The listing reports as views, for users who query them in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pgfleet.operators import catalog as C
from pgfleet.operators import locks as L
from pgfleet.operators import sessions as S
from pgfleet.operators import settings as P
from pgfleet.operators import statements as Q
from pgfleet.operators.series import newest_rows
from pgfleet.plans import activity, catalog
from pgfleet.schemas import K
from pgfleet.sources.tables import FleetTables, Period, drop_copies, unify_session_layout

REPORTS = (
    activity.connection_summary, activity.active_queries, activity.blocked_queries, activity.top_queries,
    catalog.db_objects, catalog.db_tables, catalog.relation_sizes, catalog.db_tables_size, catalog.db_indexes,
    catalog.db_indexes_size, catalog.db_attributes, catalog.db_functions, catalog.db_settings, catalog.user_objects,
    catalog.function_details, catalog.table_size_report, catalog.raw_settings, catalog.changed_settings,
    catalog.session_overrides, catalog.user_schemas,
)


def register_reports(spark: SparkSession, base: str | Period) -> list[str]:
    """Register each report as a temporary view under its own name; returns the names.

    Nothing runs until a view is queried, and filters on it reach the tables.
    """
    for report in REPORTS:
        report(spark, base).createOrReplaceTempView(report.__name__)
    return [report.__name__ for report in REPORTS]


def current_reports(spark: SparkSession, base: str | Period) -> dict[str, DataFrame]:
    """The reports on every server's present state, by the names that SQL users know them under.

    Only the newest snapshot of each server is read on, and for catalogs the
    newest dump of each of its databases.
    """
    t = FleetTables(spark, base)
    newest = newest_rows(t.raw("sessions"), ["instance_id"])
    sessions = drop_copies(unify_session_layout(newest), K + ["pid"])
    locks = drop_copies(t.raw("lock_entries").join(newest.select(*K).distinct(), K, "left_semi"), None)
    statements = newest_rows(t.raw("statements"), ["instance_id"])
    dumps, servers = newest_rows(t.raw("db_catalog"), ["instance_id", "dbname"]), t.raw("server_catalog")
    return {
        "active_connections": S.connection_summary(sessions),
        "active_queryes": S.active_queries(sessions),
        "blocked_queryes": L.blocked_queries(locks, sessions),
        "top_queryes": Q.top_queries(statements, servers),
        "db_objects": C.db_objects(dumps, servers),
        "db_tables": C.db_tables(dumps, servers),
        "db_tables_size": C.db_tables_size(dumps, servers),
        "db_indexes": C.db_indexes(dumps, servers),
        "db_indexes_size": C.db_indexes_size(dumps, servers),
        "db_attributes": C.db_attributes(dumps),
        "db_functions": C.db_functions(dumps, servers),
        "db_settings": P.db_settings(newest_rows(t.raw("settings"), ["instance_id"])),
    }


def report_views(spark: SparkSession, base: str | Period) -> DataFrame:
    """Register the reports on the present state as views; returns each view's rows per server."""
    counts = None
    reports = current_reports(spark, base)
    for name, report in reports.items():
        report.createOrReplaceTempView(name)
    for name in reports:
        part = spark.table(name).groupBy("instance_id").agg(F.count(F.lit(1)).alias("row_count"))
        part = part.select(F.lit(name).alias("view_name"), "instance_id", "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts

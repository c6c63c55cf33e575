"""Jobs over catalog dumps and server parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pgfleet.operators import catalog as C
from pgfleet.operators import settings as S
from pgfleet.sources.tables import FleetTables


def _cat(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    t = FleetTables(spark, base)
    return t.raw("db_catalog"), t.raw("server_catalog")


def db_objects(spark: SparkSession, base: str) -> DataFrame:
    """Every relation of every database dump."""
    return C.db_objects(*_cat(spark, base))


def db_tables(spark: SparkSession, base: str) -> DataFrame:
    """Ordinary tables with owner, tablespace and access statistics."""
    return C.db_tables(*_cat(spark, base))


def relation_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Table, index and total bytes per relation of each dump."""
    return C.relation_sizes(FleetTables(spark, base).raw("db_catalog"))


def db_tables_size(spark: SparkSession, base: str) -> DataFrame:
    """Ordinary tables with statistics and sizes."""
    return C.db_tables_size(*_cat(spark, base))


def db_indexes(spark: SparkSession, base: str) -> DataFrame:
    """Indexes with table, definition and usage statistics."""
    return C.db_indexes(*_cat(spark, base))


def db_indexes_size(spark: SparkSession, base: str) -> DataFrame:
    """Indexes with statistics and their own size."""
    return C.db_indexes_size(*_cat(spark, base))


def db_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Live user columns of every relation."""
    return C.db_attributes(FleetTables(spark, base).raw("db_catalog"))


def db_functions(spark: SparkSession, base: str) -> DataFrame:
    """Every function with schema, signature, owner and definition."""
    return C.db_functions(*_cat(spark, base))


def user_objects(spark: SparkSession, base: str) -> DataFrame:
    """Relations and functions in user schemas, de-duplicated."""
    return C.user_objects(*_cat(spark, base))


def function_details(spark: SparkSession, base: str) -> DataFrame:
    """User functions with types, source, language, volatility and security."""
    return C.function_details(*_cat(spark, base))


def table_size_report(spark: SparkSession, base: str) -> DataFrame:
    """Readable sizes of user base tables, largest first."""
    return C.table_size_report(FleetTables(spark, base).raw("db_catalog"), ordered=True)


def user_schemas(spark: SparkSession, base: str, exclude: list[str | None] | None = None) -> DataFrame:
    """User schemas of each dump minus an exclusion list (default: none)."""
    return C.user_schemas(FleetTables(spark, base).raw("db_catalog"), exclude or [])


def database_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and object counts per database dump."""
    return C.database_sizes(FleetTables(spark, base).raw("db_catalog"))


def table_growth(spark: SparkSession, base: str) -> DataFrame:
    """Growth of each table between its first and last dump."""
    return C.table_growth(FleetTables(spark, base).raw("db_catalog"))


def table_growth_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Linear growth trend and 30-day-ahead forecast per table."""
    return C.table_growth_forecast(FleetTables(spark, base).raw("db_catalog"))


def catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """Relations created or dropped between successive dumps."""
    return C.catalog_changes(FleetTables(spark, base).raw("db_catalog"))


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Table columns that differ between servers holding a database of the same name."""
    return C.schema_drift(FleetTables(spark, base).raw("db_catalog"))


def unused_indexes(spark: SparkSession, base: str) -> DataFrame:
    """Non-unique indexes never scanned, at each database's latest dump."""
    return C.unused_indexes(*_cat(spark, base))


def seq_scan_heavy_tables(spark: SparkSession, base: str) -> DataFrame:
    """Large tables read mostly by sequential scans, at the latest dump."""
    return C.seq_scan_heavy_tables(*_cat(spark, base))


def hot_update_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Share of HOT updates per table at the latest dump."""
    return C.hot_update_ratio(FleetTables(spark, base).raw("db_catalog"))


def db_settings(spark: SparkSession, base: str) -> DataFrame:
    """Parameters in display units."""
    return S.db_settings(FleetTables(spark, base).raw("settings"))


def raw_settings(spark: SparkSession, base: str) -> DataFrame:
    """Parameters as delivered."""
    return S.raw_settings(FleetTables(spark, base).raw("settings"))


def changed_settings(spark: SparkSession, base: str) -> DataFrame:
    """Parameters configured away from their built-in default."""
    return S.changed_settings(FleetTables(spark, base).raw("settings"))


def session_overrides(spark: SparkSession, base: str) -> DataFrame:
    """User-level parameters differing from their reset value."""
    return S.session_overrides(FleetTables(spark, base).raw("settings"))


def settings_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every parameter change between successive settings snapshots."""
    return S.settings_changes(FleetTables(spark, base).raw("settings"))


def settings_fleet_drift(spark: SparkSession, base: str) -> DataFrame:
    """Disagreement of configured values across the fleet."""
    return S.settings_fleet_drift(FleetTables(spark, base).raw("settings"))

"""Jobs over sessions, locks and statement statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pgfleet.operators import locks as L
from pgfleet.operators import sessions as S
from pgfleet.operators import statements as Q
from pgfleet.operators.feed import replica_lag
from pgfleet.sources.tables import FleetTables


def connection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Session counts per snapshot by user, database, client and application."""
    return S.connection_summary(FleetTables(spark, base).clean("sessions"))


def active_queries(spark: SparkSession, base: str) -> DataFrame:
    """Every non-idle session with its transaction, query and state ages."""
    return S.active_queries(FleetTables(spark, base).clean("sessions"))


def wait_event_profile(spark: SparkSession, base: str) -> DataFrame:
    """Daily profile of what sessions wait on, per server."""
    return S.wait_event_profile(FleetTables(spark, base).clean("sessions"))


def long_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions seen open for more than five minutes."""
    return S.long_transactions(FleetTables(spark, base).clean("sessions"))


def idle_in_transaction_offenders(spark: SparkSession, base: str) -> DataFrame:
    """Users and applications leaving transactions idle for over a minute."""
    return S.idle_in_transaction_offenders(FleetTables(spark, base).clean("sessions"))


def hourly_session_states(spark: SparkSession, base: str) -> DataFrame:
    """Hourly average and peak sessions per state and server."""
    return S.hourly_session_states(FleetTables(spark, base).clean("sessions"))


def application_usage(spark: SparkSession, base: str) -> DataFrame:
    """Daily fleet-wide footprint of each client application."""
    return S.application_usage(FleetTables(spark, base).clean("sessions"))


def client_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Servers and users reached by each client address."""
    return S.client_fanout(FleetTables(spark, base).clean("sessions"))


def user_activity_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Daily ranking of users by active samples."""
    return S.user_activity_ranking(FleetTables(spark, base).clean("sessions"))


def approx_distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct client addresses per server and day."""
    return S.approx_distinct_clients(FleetTables(spark, base).raw("sessions"))


def session_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and tail ages of active queries per server and day."""
    return S.session_age_quantiles(FleetTables(spark, base).clean("sessions"))


def frequent_active_queries(spark: SparkSession, base: str) -> DataFrame:
    """Query texts making up at least one percent of a day's active samples."""
    return S.frequent_active_queries(FleetTables(spark, base).clean("sessions"))


def replica_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and tail byte lag of each replica per primary and day."""
    return S.replica_lag_quantiles(replica_lag(FleetTables(spark, base)), accuracy)


def blocked_queries(spark: SparkSession, base: str) -> DataFrame:
    """Waiting sessions paired with the sessions locking the same object."""
    t = FleetTables(spark, base)
    return L.blocked_queries(t.clean("lock_entries"), t.clean("sessions"))


def blocking_chain_roots(spark: SparkSession, base: str) -> DataFrame:
    """Roots and depth of the lock-wait chains of every snapshot."""
    t = FleetTables(spark, base)
    return L.blocking_chain_roots(spark, t.clean("lock_entries"), t.clean("sessions"))


def session_wait_chains_daily(spark: SparkSession, base: str) -> DataFrame:
    """Lock-wait chains per server and day, and how many are deeper than two sessions."""
    t = FleetTables(spark, base)
    return L.session_wait_chains_daily(spark, t.clean("lock_entries"), t.clean("sessions"))


def lock_contention_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Relations waited on most, per server and database."""
    return L.lock_contention_hotspots(FleetTables(spark, base).clean("lock_entries"))


def blocked_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Episodes in which a session stayed blocked by the same other session."""
    t = FleetTables(spark, base)
    sessions = t.clean("sessions")
    return L.blocked_episodes(L.blocked_queries(t.clean("lock_entries"), sessions), sessions)


def top_queries(spark: SparkSession, base: str) -> DataFrame:
    """Each statement's share of calls, time and I/O time per snapshot."""
    t = FleetTables(spark, base)
    return Q.top_queries(t.raw("statements"), t.raw("server_catalog"))


def statement_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Calls and time per statement between successive statement snapshots."""
    return Q.statement_deltas(FleetTables(spark, base).raw("statements"))


def top_statements_daily(spark: SparkSession, base: str) -> DataFrame:
    """The ten most time-consuming statements per server and day."""
    return Q.top_statements_daily(Q.statement_deltas(FleetTables(spark, base).raw("statements")))


def fleet_top_statements(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most time-consuming query texts of the fleet per day."""
    return Q.fleet_top_statements(Q.statement_deltas(FleetTables(spark, base).raw("statements")))


def statement_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Statements whose mean time per call more than doubled day over day."""
    return Q.statement_regressions(Q.statement_deltas(FleetTables(spark, base).raw("statements")))


def workload_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Workload classes of statements by call rate, cost per call and I/O share."""
    return Q.workload_clustering(FleetTables(spark, base).raw("statements"))


def query_shapes(spark: SparkSession, base: str) -> DataFrame:
    """The kinds of query that keep the fleet busy each day, whatever their constants and layout."""
    return S.query_shapes(FleetTables(spark, base).raw("sessions"))


def table_workload(spark: SparkSession, base: str) -> DataFrame:
    """Which tables the statements of each database work on, for how long, and which nobody uses."""
    t = FleetTables(spark, base)
    return Q.table_workload(t.raw("statements"), t.raw("server_catalog"), t.raw("db_catalog"))


def runtime_vs_usual(spark: SparkSession, base: str) -> DataFrame:
    """Every running query beside the usual time of its kind, to find runaway queries."""
    t = FleetTables(spark, base)
    return Q.runtime_vs_usual(t.raw("sessions"), t.raw("statements"), t.raw("server_catalog"))

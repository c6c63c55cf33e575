"""pgfleet: PostgreSQL fleet monitoring analytics on Spark.

Reads stored snapshots of many servers (sessions, locks, statement
statistics, replication, counters, settings and catalogs) and computes the
health feed, diagnostics, catalog and settings reports, user metrics,
stored histories and their streaming forms.  See ``pgfleet.plans`` for the
jobs and ``pgfleet.operators`` for the DataFrame-level functions.
"""

__version__ = "0.1.0"

"""Each report with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from pgfleet.operators import sql as reference_sql
from pgfleet.plans import activity, catalog, feed, storage

JOBS = {}
for module in (feed, activity, catalog, storage):
    for name in reference_sql.names():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference(spark, sf001, name):
    job = JOBS[name]
    out = job(spark, sf001)
    if name == "load_registry":
        out = out.drop("reason")
    assert_same_rows(out, duckdb_result(sf001, reference_sql.text(name)))

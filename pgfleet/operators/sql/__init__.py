"""Reference SQL (DuckDB dialect) stating what several reports return.

Each file computes one report over views named after the snapshot tables;
the test suite runs it in DuckDB and compares the result with the Spark
job of the same name.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have a reference query."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    """The reference query of one report."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

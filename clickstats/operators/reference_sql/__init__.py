"""Reference SQL for DuckDB, one file per query, stating what the query returns.

Each ``<query>.sql`` reads the input tables as views under their own names
(deliveries, ab_test_results, ab_test_variant_snapshots, user_events,
export_lines). The tests run them with DuckDB and compare with Spark.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every query that has one."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

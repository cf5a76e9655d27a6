"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["deliveries", "ab_test_results", "ab_test_variant_snapshots", "user_events", "export_lines"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def normalize(value, json_columns: bool = False):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) + 0.0
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, str) and json_columns:
        try:
            parsed = json.loads(value, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
        except ValueError:
            return value
        return json.dumps(_numbers_by_value(parsed), sort_keys=True)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        # A struct: its fields in declared order, like a Spark Row.
        return tuple(normalize(v) for v in value.values())
    return value


def _numbers_by_value(value):
    """JSON numbers compared by value: 176, 176.0 and 1.76e2 are one number."""
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if isinstance(value, list):
        return [_numbers_by_value(v) for v in value]
    if isinstance(value, dict):
        return {k: _numbers_by_value(v) for k, v in value.items()}
    return value


def as_multiset(rows, json_indexes=()) -> Counter:
    return Counter(
        tuple(normalize(v, i in json_indexes) for i, v in enumerate(row)) for row in rows
    )


def assert_same_rows(spark_df, folder: str, sql: str, json_columns=()):
    columns, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    idx = [columns.index(c) for c in json_columns]
    got_set = as_multiset([tuple(r) for r in got], idx)
    want_set = as_multiset(expected, idx)
    missing = want_set - got_set
    extra = got_set - want_set
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )

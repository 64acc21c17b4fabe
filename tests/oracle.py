"""Helpers that run reference SQL in DuckDB and compare results as bags."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "employee_source", "employee_target", "contact_raw", "contact_csv_line", "postal_json_line",
    "people_json_doc", "person_nested", "user_account", "suite_result",
    "customer", "supplier", "part", "orders", "lineitem", "nation", "region",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return duck(tables_dir).execute(sql).fetchall()


def assert_same_bag(spark_df, expected_rows) -> None:
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"

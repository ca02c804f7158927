"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def normalize(value):
    """A hashable, comparable form of one result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<table>.parquet`` of ``folder`` visible as a view."""
    con = duckdb.connect()
    # A zone other than UTC shows that the reference SQL does not rely on the session zone.
    con.execute("SET TimeZone = 'America/Lima'")
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            path = os.path.join(folder, entry).replace("'", "''")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = result.fetchall()
    con.close()
    return columns, rows


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that ``df`` and the SQL result hold the same rows (as multisets); return the count."""
    columns, expected = duckdb_rows(folder, sql)
    assert columns == df.columns, f"columns differ: {df.columns} vs {columns}"
    actual = Counter(tuple(normalize(v) for v in row) for row in df.collect())
    wanted = Counter(tuple(normalize(v) for v in row) for row in expected)
    missing = wanted - actual
    extra = actual - wanted
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
    return sum(actual.values())

"""Row comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = result.fetchall()
    con.close()
    return columns, rows


def _normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 6))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", round(float(value), 6))
    if value is None:
        return ("",)
    return ("s", str(value))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_normal(v) for v in row) for row in rows)


def assert_same_rows(result: DataFrame, folder: str, sql: str) -> int:
    """Assert the Spark result equals the DuckDB rows as a multiset; return the row count."""
    columns, expected = duckdb_rows(folder, sql)
    assert result.columns == columns, (result.columns, columns)
    actual = [tuple(r) for r in result.collect()]
    got, want = normalised(actual), normalised(expected)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(want)

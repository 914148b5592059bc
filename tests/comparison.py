"""Comparing a Spark result with rows from DuckDB as multisets, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "wine_csv", "sales_csv", "sales_tsv", "offers_tsv", "sale_messages", "java_files",
)


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return str(value)
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def differences(spark_rows, duck, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in the Spark result, and rows only in the DuckDB result."""
    left = Counter(tuple(_norm(v, digits) for v in row) for row in spark_rows)
    right = Counter(tuple(_norm(v, digits) for v in row) for row in duck)
    return left - right, right - left

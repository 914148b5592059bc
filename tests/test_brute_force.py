"""Queries without result SQL, checked over whole tables against plain Python."""

from __future__ import annotations

import os
import re
import unicodedata
from datetime import datetime, timezone

from shardwise.plans import etl, events, retail
from shardwise.plans.retail_sql import LINE_REVENUE_SQL
from shardwise.plans.etl_sql import LINE_COUNTS_SQL
from tests.comparison import differences, duck_rows

FALLBACK = datetime(2031, 1, 1, tzinfo=timezone.utc)
STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}).\d{6}", re.ASCII | re.DOTALL)


def _event_time(line: str):
    match = STAMP.search(line)
    if not match:
        return None
    try:
        return datetime(*map(int, match.groups()))
    except ValueError:
        return None


def _fold(name: str) -> str:
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")


def test_event_times_of_every_till_line(spark, tables):
    got = {(r.file_name, r.line_no): (r.event_time, r.fallback) for r in events.assign_event_time(spark, tables, FALLBACK).collect()}
    lines = spark.read.parquet(f"{tables}/sales_tsv.parquet").collect()
    assert len(got) == len(lines)
    for row in lines:
        found = _event_time(row.line)
        expected = (found, False) if found else (FALLBACK.replace(tzinfo=None), True)
        assert got[(row.file_name, row.line_no)] == expected, row.line


def test_folded_names_of_every_valid_product(spark, tables):
    got = {r.product_name: r.folded_name for r in retail.ascii_fold_names(spark, tables).collect()}
    names = {r.product_name for r in etl.valid_sales_rows(spark, tables).collect()}
    assert got == {n: _fold(n) for n in names}
    assert all(_fold(v) == v for v in got.values())


def _published(tables):
    _, rows = duck_rows(tables, LINE_REVENUE_SQL)
    totals = {}
    for _, _, name, revenue in rows:
        totals[name] = totals.get(name, 0.0) + revenue
    return [(_fold(name), revenue) for name, revenue in totals.items()]


def test_published_and_appended_revenue(spark, tables):
    expected = _published(tables)
    for job in (retail.publish_product_revenue, retail.append_revenue_table):
        only_spark, only_python = differences([tuple(r) for r in job(spark, tables).collect()], expected)
        assert not only_spark and not only_python


def test_full_order_of_published_revenue(spark, tables):
    rows = sorted(retail.order_by_revenue(spark, tables).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.product_revenue, r.product_name.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
    only_spark, only_python = differences([(r.product_name, r.product_revenue) for r in rows], _published(tables))
    assert not only_spark and not only_python


def test_run_output_rows_and_folders(spark, tables):
    result = {r.output: (r.path, r.rows) for r in etl.write_run_output(spark, tables).collect()}
    _, counts = duck_rows(tables, LINE_COUNTS_SQL)
    wine = next(c for c in counts if c[0] == "wine")
    assert result["raw_winery"][1] == wine[2] and result["error_winery"][1] == wine[3]
    for path, _ in result.values():
        assert path.endswith(("/20240105_0200/raw_winery", "/20240105_0200/error_winery"))
        assert os.path.isdir(path.removeprefix("file:"))

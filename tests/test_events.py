"""Event times, sliding windows and the distinct-count estimate."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from shardwise.functions.events import embedded_event_time
from shardwise.operators.windows import window_counts
from shardwise.plans import events
from tests.conftest import lines_frame

FALLBACK = datetime(2030, 6, 1, 12, 0, 0, tzinfo=timezone.utc)


def test_first_time_stamp_only(spark):
    # Made-up till lines, some with deliberately invalid time stamps, for the test.
    lines = lines_frame(spark, [
        "1\t2024-01-01 00:30:00.000000\tA",
        "1\t2024-13-01 00:30:00.000000\t2024-01-01 05:00:00.000000",
        "1\t2024-01-01 00:30:00\tno fraction",
        "x 2024-01-01 10:11:12T123456 y",
        "",
    ])
    got = [(r.event_time, r.fallback) for r in events.timed_lines(lines, FALLBACK).orderBy("line_no").collect()]
    fallback = FALLBACK.replace(tzinfo=None)
    assert got == [
        (datetime(2024, 1, 1, 0, 30), False),
        (fallback, True),
        (fallback, True),
        (datetime(2024, 1, 1, 10, 11, 12), False),
        (fallback, True),
    ]


def test_window_edges_are_half_open(spark):
    lines = lines_frame(spark, ["2024-01-01 00:30:00.000000"])
    timed = lines.select(embedded_event_time(F.col("line")).alias("ts"))
    starts = sorted(r.window_start for r in window_counts(timed, "ts", "n").collect())
    assert starts == [datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 0, 30)]


def _brute_force_windows(times):
    counts = Counter()
    for t in times:
        base = t.replace(minute=0 if t.minute < 30 else 30, second=0, microsecond=0)
        counts[base] += 1
        counts[base - timedelta(minutes=30)] += 1
    return counts


def test_hourly_sales_matches_brute_force(spark, tables, scratch_dir):
    result = events.hourly_sales(spark, tables, fallback=FALLBACK, output=f"{scratch_dir}/out")
    got = {r.window_start: r.sales for r in result.collect()}
    times = [r.event_time for r in events.timed_lines(spark.read.parquet(f"{tables}/sales_tsv.parquet"), FALLBACK).collect()]
    assert got == dict(_brute_force_windows(times))
    assert sum(got.values()) == 2 * len(times)
    written = [r.value for r in spark.read.text(f"{scratch_dir}/out").collect()]
    assert len(written) == len(got)
    label = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z,\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z,\d+")
    assert all(label.fullmatch(line) for line in written)
    first = min(got)
    assert f"{first:%Y-%m-%dT%H:%M:%S}Z,{first + timedelta(hours=1):%Y-%m-%dT%H:%M:%S}Z,{got[first]}" in written


def test_distinct_estimate_within_five_percent(spark, tables):
    estimate = {r.window_start: r.products_estimate for r in events.approx_distinct_products_hourly(spark, tables).collect()}
    timed = events._timed_till_lines(spark, tables)
    exact = {
        r.window_start: r.n
        for r in timed.groupBy(F.window("event_time", "1 hour", "30 minutes").alias("w"))
        .agg(F.count_distinct("product_id").alias("n"))
        .select(F.col("w.start").alias("window_start"), "n")
        .collect()
    }
    assert estimate.keys() == exact.keys()
    assert all(abs(estimate[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

"""CSV splitting and value parsing against Python's own csv, int, float and strptime."""

from __future__ import annotations

import csv
import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardwise.functions.csv import csv_fields
from shardwise.functions.parse import parse_datetime_ntz, parse_int, parse_number

# Made-up CSV lines, many deliberately malformed, for the tests.
EDGE_LINES = [
    "", " ", "a,b", '"a,b",c', '"a""b",c', '"a"b,c', 'a"b,c', '"abc', '"ab,c', '"a"b"c,d', "a,", ",",
    '""', '"",x', ' "a",b', '"a" ,b', 'a,"b', '"a"""', '""""', '"a"",b"', "Château,Grüner Veltliner",
    "x" * 30000 + ',"' + "y" * 30000,
]


def _split(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [list(r.f) for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]


def test_edge_lines_split_like_python_csv(spark):
    assert _split(spark, EDGE_LINES) == [next(csv.reader([line])) if line else [] for line in EDGE_LINES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab ",é\t', max_size=12), min_size=1, max_size=20))
def test_random_lines_split_like_python_csv(spark, lines):
    assert _split(spark, lines) == [next(csv.reader([line])) if line else [] for line in lines]


def test_whole_tables_split_like_python_csv(spark, tables):
    lines = spark.read.parquet(f"{tables}/wine_csv.parquet", f"{tables}/sales_csv.parquet")
    for row in lines.select("line", csv_fields(F.col("line")).alias("f")).toLocalIterator():
        assert list(row.f) == (next(csv.reader([row.line])) if row.line else [])


def _python_int(text):
    stripped = text.strip()
    digits = stripped[1:] if stripped[:1] in "+-" else stripped
    return int(stripped) if digits.isascii() and digits.isdigit() else None


def _python_float(text):
    import re

    pattern = r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))"
    if not re.fullmatch(pattern, text.strip(), re.ASCII):
        return None
    return float(text)


NUMBER_TEXTS = [" 12 ", "+5", "-0", "007", "12.0", "1e3", "ninety", "", "  ", "1_000", "9" * 25, "\xa012　",
                "nan", "-Inf", "infinity", ".5", "5.", "1d", "n/a", "+.5e-3", "1e", "--1"]


def test_integers_and_numbers_follow_python(spark):
    df = spark.createDataFrame([(t,) for t in NUMBER_TEXTS], "t string")
    rows = df.select("t", parse_int(F.col("t")).alias("i"), parse_number(F.col("t")).alias("x")).collect()
    for row in rows:
        expected_int = _python_int(row.t)
        if expected_int is not None and not (-(2**63) <= expected_int < 2**63):
            expected_int = None
        assert row.i == expected_int, row.t
        expected = _python_float(row.t)
        if expected is None or row.x is None:
            assert row.x == expected, row.t
        elif math.isnan(expected):
            assert math.isnan(row.x)
        else:
            assert row.x == expected, row.t


DATETIME_TEXTS = ["2024-01-05 01:02:03.5", "2024-01-05 01:02:03", "2024-1-5 1:2:3.123456", "2024-13-05 01:02:03.1",
                  "2024-02-30 01:02:03.1", "2024-01-05 24:00:00.1", "2024-01-05 01:02:60.1", "2024-01-05 01:02:03.1234567",
                  "24-01-05 01:02:03.1", "2024-02-29 23:59:59.999999"]


def _python_datetime(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def test_datetimes_follow_strptime(spark):
    df = spark.createDataFrame([(t,) for t in DATETIME_TEXTS], "t string")
    for row in df.select("t", parse_datetime_ntz(F.col("t")).alias("ts")).collect():
        assert row.ts == _python_datetime(row.t), row.t

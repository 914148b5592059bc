"""Prices over time against plain Python."""

from __future__ import annotations

import bisect
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from shardwise.operators.timeline import last_known
from shardwise.plans import etl, pricing


@pytest.mark.parametrize("stretch", [1, 7, 10**9])
def test_last_known_value_of_each_key(spark, stretch):
    rng = random.Random(4)
    facts = [(rng.choice("abc"), rng.randrange(-60, 60), float(rng.randrange(9))) for _ in range(150)]
    facts += [("d", 5, 1.0), ("d", 5, 3.0), (None, 1, 1.0), ("a", None, 1.0)]
    events = [(i, rng.choice("abcde"), rng.randrange(-80, 80), "x") for i in range(300)]
    events += [events[0], (1000, None, 9, "x"), (1001, "a", None, "x"), (1002, "d", 5, "x"), (1003, "d", 4, "x")]

    def expected(key, at):
        known = [(t, v) for k, t, v in facts if k == key and None not in (k, t, at) and t <= at]
        return max(known)[1] if known else None

    found = last_known(
        spark.createDataFrame(events, "id int, name string, at long, value string"),
        spark.createDataFrame(facts, "name string, at long, price double"), "name", "price", stretch,
    ).collect()
    key = lambda row: (row[0], str(row))
    assert sorted(map(tuple, found), key=key) == sorted([(*event, expected(event[1], event[2])) for event in events], key=key)


def test_till_sales_take_the_latest_export_price(spark, tables):
    prices = {}
    for row in etl.valid_sales_rows(spark, tables).collect():
        if math.isfinite(row.retail_price):
            of_product = prices.setdefault(row.product_name, {})
            of_product[row.time_stamp] = max(row.retail_price, of_product.get(row.time_stamp, -math.inf))
    times = {name: sorted(known) for name, known in prices.items()}
    sales = pricing.timed_till_sales(spark.read.parquet(f"{tables}/sales_tsv.parquet")).collect()
    found = {(r.file_name, r.line_no): r for r in pricing.till_sales_priced(spark, tables).collect()}
    assert len(found) == len(sales) > 1000
    for sale in sales:
        at = bisect.bisect_right(times.get(sale.product_name, []), sale.sale_time)
        price = prices[sale.product_name][times[sale.product_name][at - 1]] if at else None
        row = found[sale.file_name, sale.line_no]
        assert row.unit_price == price and row.revenue == (None if price is None else sale.quantity * price)
    assert any(r.unit_price is not None for r in found.values())


def test_price_periods_change_price_and_leave_no_gap(spark):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    rows = [(rng.choice(["A", "A ", "B"]), start + timedelta(minutes=rng.randrange(5000), microseconds=rng.randrange(3)), float(rng.randrange(3))) for _ in range(400)]
    rows += [("A", start, math.nan), ("B", start, math.inf), rows[0]]
    table = spark.createDataFrame(rows, "product_name string, time_stamp timestamp_ntz, retail_price double")
    expected = []
    for name in {row[0] for row in rows}:
        known = {}
        for _, at, price in sorted(r for r in rows if r[0] == name and math.isfinite(r[2])):
            known[at] = price
        periods = []
        for at, price in sorted(known.items()):
            if not periods or periods[-1][1] != price:
                periods.append((at, price))
        expected += [(name, at, later, price) for (at, price), later in zip(periods, [at for at, _ in periods[1:]] + [None])]
    found = pricing.price_periods(pricing.export_prices(table)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_missing_prices_follow_the_least_squares_line(spark):
    rng = random.Random(6)
    countries = {"X": 1.0, "Y": 2.5, "": 0.3}
    wines = [(c, p := rng.randrange(80, 100), math.exp(a + 0.04 * p + rng.gauss(0, 0.2)), True) for c, a in countries.items() for _ in range(40)]
    asked = [("X", 90, 0.0, False), ("", 85, 0.0, False), ("Z", 90, 0.0, False), ("Z", 90, 0.0, True), ("X", 90, math.nan, True), ("Y", 90, math.inf, True)]
    table = spark.createDataFrame(wines + asked, "country string, points long, price double, price_given boolean")
    names = list(countries)
    design = np.array([[*(c == name for name in names), p] for c, p, *_ in wines], float)
    fitted = np.linalg.lstsq(design, np.log([price for *_, price, _ in wines]), rcond=None)[0]
    found = {(r.country, r.points): r.estimated_price for r in pricing.estimate_missing_prices(table).collect()}
    assert set(found) == {("X", 90), ("", 85), ("Z", 90)} and found["Z", 90] is None
    for (country, points), price in found.items():
        if price is not None:
            assert price == pytest.approx(math.exp(fitted[names.index(country)] + fitted[-1] * points), rel=1e-6)
    flat = pricing.estimate_missing_prices(table.where("points = 90 or country = 'none'")).collect()
    assert flat and pricing.estimate_missing_prices(table.where("false")).count() == 0

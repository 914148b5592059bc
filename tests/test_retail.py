"""Retail rules on hand-written till, offer and sales lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardwise.operators import retail
from shardwise.operators.relational import top_k
from shardwise.plans import retail as retail_plans
from tests.conftest import lines_frame


def _till(spark, rows):
    return retail.till_sales(lines_frame(spark, rows, "till.tsv"))


def test_tier_boundaries_apply_per_line(spark):
    rows = [f"1\t2024-01-01 00:00:00.000000\tName{q}\tCat\t{q}" for q in (4, 5, 89, 90)]
    tiers = {r.product_name: r.tier for r in retail.tag_tiers(_till(spark, rows)).collect()}
    assert tiers == {"Name4": "poor", "Name90": "top"}


def test_quantity_is_the_last_field_and_short_rows_are_rejects(spark):
    # Made-up till lines, some deliberately cut short, for the test.
    rows = ["7\tts\tA\tCat\tS01\t95", "7\tts\tB\tCat\t 91 ", "7\tts", "7\tts\tC\tCat\tx", ""]
    got = {r.product_name: r.quantity for r in _till(spark, rows).collect()}
    assert got == {"A": 95, "B": 91}


def test_offers_match_exact_text_without_multiplying_rows(spark):
    sales = _till(spark, ["7\tts\tSeven\tC\t95", "7\tts\tSeven\tC\t95", "007\tts\tZeros\tC\t99", "8\tts\tEight\tC\t90"])
    offers = lines_frame(spark, ["7\tCoupon\t10", "7\tCoupon\t10", "7\tFlash\t5", " 8\tCoupon\t1"], "offers.txt")
    names = [r.product_name for r in retail.on_offer(retail.top_sellers(sales), offers).collect()]
    assert sorted(names) == ["Seven", "Seven"]


def test_revenue_lines_need_exactly_four_numeric_fields(spark):
    # Made-up sales lines, some deliberately broken, for the test.
    rows = ["2024,Pen,2,1.5", "time_stamp,product_name,units_sold,retail_price", "", "2024,Pen,2,1.5,x", "2024, Pen ,1e1,2"]
    got = {(r.product_name, r.revenue) for r in retail.revenue_lines(lines_frame(spark, rows)).collect()}
    assert got == {("Pen", 3.0), (" Pen ", 20.0)}
    loose = retail.revenue_lines(lines_frame(spark, rows), exact_fields=False).count()
    assert loose == 3


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "k string, v long")
    got = [(r.k, r.rank) for r in top_k(df, "v", 3, tie_keys=["k"]).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]


def test_report_lines_are_csv_safe(spark):
    df = spark.createDataFrame([("Plain", 2.675), ('Say "hi", ok', -1.5), (" pad", 1e8)], "product_name string, revenue double")
    got = sorted(r.line for r in retail.revenue_report_lines(df).collect())
    assert got == sorted(['" pad",100000000.00', 'Plain,2.68', '"Say ""hi"", ok",-1.50'])


def test_folding_follows_nfkd(spark):
    import unicodedata

    names = ["Café", "Cafe", "Straße", "ﬁne", "Edition™", "plain", "Ōkuma"]
    df = spark.createDataFrame([(n, 1.0) for n in names], "product_name string, revenue double")
    got = sorted(r.product_name for r in retail.folded_revenue(df).collect())
    expected = sorted(unicodedata.normalize("NFKD", n).encode("ascii", "ignore").decode() for n in names)
    assert got == expected
    assert got.count("Cafe") == 2


def test_offers_per_type_counts_lines_and_distinct_products(spark):
    offers = lines_frame(spark, ["1\tA\t5", "1\tA\t5", "2\tA\t6", "3\tB", "4"], "offers.txt")
    got = {r.offer_type: (r.offers, r.products) for r in retail.offers_per_type(offers).collect()}
    assert got == {"A": (3, 2), "B": (1, 1)}
    assert retail.offer_ids(offers).where(F.col("product_id") == "4").count() == 1


def test_revenue_classes_follow_the_share_of_larger_products(spark, tables):
    def check(rows):
        total = sum(r.revenue for r in rows if r.revenue > 0)
        for r in rows:
            share = sum(other.revenue for other in rows if other.revenue > r.revenue) / total if r.revenue > 0 else None
            assert r.share_before == (None if share is None else pytest.approx(share))
            assert r.revenue_class == ("C" if share is None or share >= 0.95 else "B" if share >= 0.8 else "A")

    check(retail_plans.product_revenue_classes(spark, tables).collect())
    # Made-up products with equal revenue, none and more returns than sales.
    made = [("a", 50.0), ("b", 30.0), ("c", 8.0), ("d", 8.0), ("e", 4.0), ("f", 0.0), ("g", -3.0)]
    rows = retail.revenue_classes(spark.createDataFrame(made, "product_name string, revenue double")).collect()
    check(rows)
    assert {r.product_name: r.revenue_class for r in rows} == dict(zip("abcdefg", "AABBCCC"))
    assert not retail.revenue_classes(spark.createDataFrame([], "product_name string, revenue double")).collect()

"""Validation rules of the two ETL inputs on hand-written lines."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shardwise.operators import ingest
from shardwise.sources.sharded import data_lines
from tests.conftest import lines_frame

WINE_HEADER = "id,winery,variety,province,country,points,price"


def _wine_verdicts(spark, body):
    tagged = ingest.tag_wine_lines(data_lines(lines_frame(spark, [WINE_HEADER, *body])))
    return {r.line: (r.reason, r.price, r.winery) for r in tagged.collect()}


def test_wine_rules(spark):
    # Made-up catalogue lines, some deliberately broken, for the test.
    verdicts = _wine_verdicts(spark, [
        '1,"Hill, Vale",Red,North,X,90,12.5',
        "2,Hill,Red,North,X,90,",
        "3,Hill,Red,North,X,90",
        "4,Hill,Red,North,X,90,12.5,extra",
        "5,Hill,Red,North,X,90.0,12.5",
        "6,Hill,Red,North,X,90,n/a",
        " 7 ,Hill,Red,North,X, 90 ,1e2",
        ",Hill,Red,North,X,90,1",
        "8,Hill,Red,North,X,ninety,1",
        "9,Hill,Red,North,X,90,   ",
        "",
        WINE_HEADER,
    ])
    assert verdicts['1,"Hill, Vale",Red,North,X,90,12.5'] == (None, 12.5, "Hill, Vale")
    assert verdicts["2,Hill,Red,North,X,90,"] == (None, 0.0, "Hill")
    assert verdicts["3,Hill,Red,North,X,90"][0] == "short"
    assert verdicts["4,Hill,Red,North,X,90,12.5,extra"][0] is None
    assert verdicts["5,Hill,Red,North,X,90.0,12.5"][0] == "points"
    assert verdicts["6,Hill,Red,North,X,90,n/a"][0] == "price"
    assert verdicts[" 7 ,Hill,Red,North,X, 90 ,1e2"] == (None, 100.0, "Hill")
    assert verdicts[",Hill,Red,North,X,90,1"][0] == "id"
    assert verdicts["8,Hill,Red,North,X,ninety,1"][0] == "points"
    assert verdicts["9,Hill,Red,North,X,90,   "][0] == "price"
    assert verdicts[""][0] == "short"
    assert verdicts[WINE_HEADER][0] == "id"


def test_header_skipped_per_file_and_rows_conserved(spark):
    first = lines_frame(spark, [WINE_HEADER, "1,a,b,c,d,90,1", ""], "split_1.csv")
    second = lines_frame(spark, [WINE_HEADER, "2,a,b,c,d,90,2", WINE_HEADER], "split_2.csv")
    tagged = ingest.tag_wine_lines(data_lines(first.unionByName(second)))
    assert tagged.count() == 4
    valid = ingest.valid_wines(tagged).count()
    assert valid + ingest.rejected_lines(tagged).count() == 4
    assert valid == 2


def test_sales_rules(spark):
    header = "time_stamp,product_name,units_sold,retail_price"
    # Made-up sales lines, some deliberately broken, for the test.
    body = [
        "2024-01-05 01:02:03.5, Padded Name ,3,2.5",
        "2024-01-05 01:02:03,Name,3,2.5",
        "2024-13-05 01:02:03.5,Name,3,2.5",
        "2024-01-05 01:02:03.123456,Name,3.0,2.5",
        "2024-01-05 01:02:03.123456,Name,-2,2.5",
        "2024-01-05 01:02:03.123456,Name,1,",
        '2024-01-05 01:02:03.123456,"Comma, ""Quoted""",1,1',
    ]
    tagged = ingest.tag_sales_lines(data_lines(lines_frame(spark, [header, *body])))
    got = {r.line: r for r in tagged.collect()}
    assert got[body[0]].reason is None
    assert got[body[0]].time_stamp == datetime(2024, 1, 5, 1, 2, 3, 500000)
    assert got[body[0]].product_name == " Padded Name "
    assert got[body[1]].reason == "time_stamp"
    assert got[body[2]].reason == "time_stamp"
    assert got[body[3]].reason == "units_sold"
    assert got[body[4]].reason is None and got[body[4]].units_sold == -2
    assert got[body[5]].reason == "retail_price"
    assert got[body[6]].product_name == 'Comma, "Quoted"'


def test_conform_narrows_types_and_fails_out_of_range(spark):
    rows = spark.createDataFrame(
        [("f", 2, datetime(2024, 1, 5, 1, 2, 3), "", 3, 2.1234565)],
        "file_name string, line_no bigint, time_stamp timestamp_ntz, product_name string, units_sold bigint, retail_price double",
    )
    out = ingest.conform_sales(rows).collect()[0]
    assert out.sale_date.isoformat() == "2024-01-05" and out.product_name is None
    assert out.units_sold == 3 and out.retail_price == Decimal("2.123457")
    too_big = rows.withColumn("units_sold", F.lit(2**40))
    with pytest.raises(PySparkException):
        ingest.conform_sales(too_big).collect()


@pytest.mark.parametrize("conform,line", [
    (ingest.conform_sales, "2024-01-05 01:02:03.5,Name,3,{}"),
    (ingest.conform_wines, "1,a,b,c,d,90,{}"),
], ids=["sales", "wines"])
def test_prices_that_are_not_finite_load_as_null(spark, conform, line):
    # Made-up lines; nan and inf count as numbers in the export.
    sales = conform is ingest.conform_sales
    tag, valid = (ingest.tag_sales_lines, ingest.valid_sales) if sales else (ingest.tag_wine_lines, ingest.valid_wines)
    price = "retail_price" if sales else "price"

    def loaded(*prices):
        lines = lines_frame(spark, ["header", *(line.format(p) for p in prices)])
        return [r[price] for r in conform(valid(tag(data_lines(lines)))).collect()]

    assert loaded("nan", "inf", "-inf", "2.5") == [None, None, None, Decimal("2.500000")]
    with pytest.raises(PySparkException):
        loaded("1e300")


def test_price_default_only_for_empty_text(spark):
    lines = lines_frame(spark, [WINE_HEADER, "1,a,b,c,d,90,", "2,a,b,c,d,90, ", "3,a,b,c,d,90,x", "4,a,b"])
    got = {r.line_no: (r.price, r.defaulted) for r in ingest.wine_price_defaults(data_lines(lines)).collect()}
    assert got == {2: (0.0, True), 3: (None, False), 4: (None, False)}

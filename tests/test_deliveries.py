"""Sales files loaded one by one into the daily table, and the two sales feeds side by side."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

from shardwise.plans import deliveries, etl
from shardwise.streaming.messages import accepted_records, parse_messages
from tests.conftest import lines_frame

HEADER = "time_stamp,product_name,units_sold,retail_price"


def rows_of(spark, path):
    return Counter((r.sale_date, r.file_name, r.line_no, r.product_name) for r in deliveries.daily_sales(spark, path).collect())


def files_of(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_a_delivery_replaces_only_its_own_rows(spark, scratch_dir):
    # Made-up export lines.
    first = lines_frame(spark, [HEADER, "2024-01-01 08:00:00.0,A,1,2", "2024-01-02 08:00:00.0,B,1,2", "broken"], "export 01=a.csv")
    second = lines_frame(spark, [HEADER, "2024-01-02 09:00:00.0,C,1,2", "2024-01-03 09:00:00.0,D,1,2"], "7")
    table = f"{scratch_dir}/daily"
    assert not rows_of(spark, table)
    deliveries.load_sales_delivery(first, "export 01=a.csv", table)
    one = {(date(2024, 1, 1), "export 01=a.csv", 2, "A"): 1, (date(2024, 1, 2), "export 01=a.csv", 3, "B"): 1}
    assert rows_of(spark, table) == one
    before = files_of(table)
    deliveries.load_sales_delivery(second, "7", table)
    assert before.items() <= files_of(table).items()
    both = rows_of(spark, table)
    assert both == one | {(date(2024, 1, 2), "7", 2, "C"): 1, (date(2024, 1, 3), "7", 3, "D"): 1}
    deliveries.load_sales_delivery(second, "7", table)
    assert rows_of(spark, table) == both

    # The first file comes again with one line less: its day empties, the other file's rows stay.
    corrected = lines_frame(spark, [HEADER, "", "2024-01-02 08:00:00.0,B2,1,2"], "export 01=a.csv")
    deliveries.load_sales_delivery(corrected, "export 01=a.csv", table)
    assert {row[3] for row in rows_of(spark, table)} == {"B2", "C", "D"}
    assert not deliveries.daily_sales(spark, table).where("sale_date = '2024-01-01'").count()


def test_days_of_a_small_delivery_are_written_by_several_tasks(spark, scratch_dir, monkeypatch):
    rows = [f"2024-01-{day:02} 08:00:00.0,A,1,2" for day in range(1, 29)] + ["2024-02-01 08:00:00.0,A,1,2"] * 40
    monkeypatch.setattr("shardwise.sinks.deliveries.ROWS_PER_FILE", 10)
    deliveries.load_sales_delivery(lines_frame(spark, [HEADER, *rows], "w"), "w", f"{scratch_dir}/daily")
    written = list(files_of(f"{scratch_dir}/daily"))
    assert len({Path(path).name.split("-")[1] for path in written}) > 1
    assert sum("2024-01-" in str(path) for path in written) == 28 < len(written) - 1
    assert sum(rows_of(spark, f"{scratch_dir}/daily").values()) == 68


def test_all_deliveries_equal_one_full_load(spark, tables, scratch_dir):
    loaded = deliveries.load_sales_deliveries(spark, tables, f"{scratch_dir}/daily").drop("sale_date")
    whole = etl.valid_sales_rows(spark, tables).select(loaded.columns)
    assert loaded.exceptAll(whole).count() == whole.exceptAll(loaded).count() == 0 < whole.count()


def test_feeds_are_compared_by_day_and_trimmed_name(spark):
    sales = spark.createDataFrame(
        [(datetime(2024, 1, 1, 23, 59), " A ", 5), (datetime(2024, 1, 1), "A", -2), (datetime(2024, 1, 2), "b", 1)],
        "time_stamp timestamp_ntz, product_name string, units_sold long",
    )
    # Made-up messages.
    messages = spark.createDataFrame(
        [(1, datetime(2024, 1, 1, 23, 59, 59), '[{"product_name": "A", "units_sold": 3}, {"product_name": "B", "units_sold": 4}]'), (2, datetime(2024, 1, 2), "ping")],
        "message_id long, publish_time timestamp_ntz, payload string",
    )
    found = deliveries.compare_feeds(sales, accepted_records(parse_messages(messages))).collect()
    first, second = date(2024, 1, 1), date(2024, 1, 2)
    assert sorted(map(tuple, found)) == [(first, "A", 3, 3, 0), (first, "B", 0, 4, -4), (second, "b", 1, 0, 1)]

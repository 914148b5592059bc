"""Event-time jobs over till lines and sales messages, in batch."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.functions.events import embedded_event_time, ntz_as_utc
from shardwise.operators.relational import keep_rows
from shardwise.operators.windows import window_aggregate, window_counts, window_label_lines
from shardwise.session import fresh_path
from shardwise.sinks import files
from shardwise.sources.tables import read_table
from shardwise.streaming.messages import accepted_records, parse_messages

DISTINCT_SKETCH_LG_K = 14


def job_start() -> datetime:
    """The fallback event time: the moment the job starts, fixed for the whole run."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def fallback_literal(fallback: datetime | None) -> Column:
    """The fallback event time as a timestamp literal (default: the job's start time)."""
    moment = fallback or job_start()
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def timed_lines(lines: DataFrame, fallback: datetime | None = None) -> DataFrame:
    """Lines with ``event_time`` (embedded time, or the fallback) and ``fallback`` (true when used)."""
    found = embedded_event_time(F.col("line"))
    return lines.select(
        "file_name", "line_no", "line",
        F.coalesce(found, fallback_literal(fallback)).alias("event_time"),
        found.isNull().alias("fallback"),
    )


def assign_event_time(spark: SparkSession, tables_dir: str, fallback: datetime | None = None) -> DataFrame:
    """Every till line's event time and whether the fallback was used: ``file_name, line_no, event_time, fallback``."""
    return timed_lines(read_table(spark, tables_dir, "sales_tsv"), fallback).select(
        "file_name", "line_no", "event_time", "fallback"
    )


def hourly_sales(
    spark: SparkSession, tables_dir: str, fallback: datetime | None = None, output: str | None = None
) -> DataFrame:
    """Till lines per sliding hour (every line, blank and broken ones included); one text line per window."""
    timed = timed_lines(read_table(spark, tables_dir, "sales_tsv"), fallback)
    counts = files.materialize(window_counts(timed, "event_time", "sales"), "hourly-sales-table")
    files.write_text(window_label_lines(counts, "sales"), output or fresh_path(spark, "hourly-sales"))
    return counts


def _timed_till_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "sales_tsv")
    timed = lines.select(
        F.substring_index("line", "\t", 1).alias("product_id"), embedded_event_time(F.col("line")).alias("event_time")
    )
    return keep_rows(timed, F.col("event_time").isNotNull())


def hourly_sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till lines with a usable time stamp per product id and sliding hour.

    The hot product holds a tenth of the lines; the partial aggregation on
    each task collapses its (product, window) pairs before the shuffle.
    """
    return window_aggregate(
        _timed_till_lines(spark, tables_dir), "event_time", [F.count(F.lit(1)).alias("sales")], keys=["product_id"]
    )


def approx_distinct_products_hourly(
    spark: SparkSession, tables_dir: str, lg_config_k: int = DISTINCT_SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct product ids per sliding hour.

    Each task builds one HyperLogLog sketch per window (exact coupon lists while
    a window holds few ids), the sketches merge across tasks, and the estimate
    is read from the merged sketch. With ``2**14`` buckets the relative standard
    error is about 0.8%, far inside a 5% bound.
    """
    sketch = F.hll_sketch_agg("product_id", lg_config_k)
    return window_aggregate(
        _timed_till_lines(spark, tables_dir), "event_time", [F.hll_sketch_estimate(sketch).alias("products_estimate")]
    )


def sliding_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message rows per sliding hour of publish time; redeliveries and junk included."""
    messages = read_table(spark, tables_dir, "sale_messages")
    return window_counts(messages.select(ntz_as_utc(F.col("publish_time")).alias("ts")), "ts", "messages")


def hourly_message_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and records per sliding hour over accepted message records, each message once."""
    messages = read_table(spark, tables_dir, "sale_messages").dropDuplicates(["message_id"])
    records = accepted_records(parse_messages(messages))
    return window_aggregate(
        records, "publish_time", [F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("records")]
    )

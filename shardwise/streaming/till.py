"""Sliding-hour till-line counts over the till files read as a growing stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.functions.events import embedded_event_time
from shardwise.operators.windows import sliding_window
from shardwise.streaming.runner import complete_table_writer, read_complete_table, stream_paths, stream_table


def till_window_counts(lines: DataFrame, fallback: datetime) -> DataFrame:
    """Lines per sliding hour by embedded time stamp, or the fixed ``fallback`` time.

    No watermark: late lines are always counted; the complete result is kept
    in state (one row per window) and re-emitted every micro-batch.
    """
    from shardwise.plans.events import fallback_literal

    timed = lines.select(F.coalesce(embedded_event_time(F.col("line")), fallback_literal(fallback)).alias("event_time"))
    grouped = timed.groupBy(sliding_window("event_time").alias("w")).agg(F.count(F.lit(1)).alias("sales"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sales")


def hourly_sales_stream(spark: SparkSession, tables_dir: str, fallback: datetime | None = None) -> DataFrame:
    """The till table read as a stream until caught up; the final window counts read back."""
    from shardwise.plans.events import job_start

    (result,), checkpoint = stream_paths(spark, "hourly-sales", 1)
    counts = till_window_counts(stream_table(spark, tables_dir, "sales_tsv"), fallback or job_start())
    complete_table_writer(counts, result, checkpoint).awaitTermination()
    return read_complete_table(spark, result)

"""Why and since when sales messages are rejected, and whose release sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators.relational import keep_rows
from shardwise.operators.windows import sliding_window
from shardwise.session import fresh_path
from shardwise.sources.tables import read_table
from shardwise.streaming.messages import parse_messages, reject_reason

REASON_LABELS = {
    "not_json": "not JSON",
    "not_object_or_array": "not an object or array",
    "empty_array": "empty array",
    "record_not_object": "record not an object",
    "bad_product_name": "bad product_name",
    "bad_units_sold": "bad units_sold",
}


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_messages(read_table(spark, tables_dir, "sale_messages").dropDuplicates(["message_id"]))


def message_reject_reasons_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and sliding hour of publish time, to line rejects up with deployments."""
    parsed = _parsed(spark, tables_dir)
    rejects = keep_rows(parsed.withColumn("reason", reject_reason(parsed)), ~F.col("accepted"), ["reason", "publish_time"])
    counts = rejects.groupBy(sliding_window("publish_time").alias("w"), "reason").agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reason", "messages").replace(REASON_LABELS, subset=["reason"])


def trace_rejects(messages: DataFrame, sources: DataFrame, rejects_path: str) -> DataFrame:
    """Messages and rejects per ``producer`` and ``release``, with the first and last reject.

    Writes every rejected message with its payload and sender to ``rejects_path``.
    Messages without a row in ``sources`` count under a null producer and release.
    ``messages`` are those of ``parse_messages``, each once.
    """
    sent = sources.select("message_id", "producer", "release")
    columns = ["message_id", "publish_time", "payload"]
    rejects = keep_rows(messages, ~F.col("accepted"), columns).join(sent, "message_id", "left")
    rejects.write.mode("errorifexists").parquet(rejects_path)
    rejected_at = F.when(~F.col("accepted"), F.col("publish_time"))
    return messages.select("message_id", rejected_at.alias("rejected_at")).join(sent, "message_id", "left").groupBy("producer", "release").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("rejected_at").alias("rejected"),
        F.min("rejected_at").alias("first_rejected"),
        F.max("rejected_at").alias("last_rejected"),
    )


def message_rejects_by_producer(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Whose producer and software release sent the messages that were rejected."""
    sources = read_table(spark, tables_dir, "message_sources")
    return trace_rejects(_parsed(spark, tables_dir), sources, rejects_path or fresh_path(spark, "traced-rejects"))

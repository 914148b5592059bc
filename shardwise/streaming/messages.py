"""JSON sales messages: parsing, the exactly-once ingest stream and its derived streams.

A payload is accepted when it is a JSON object, or a non-empty array of
objects, and every record has ``product_name`` as a JSON string and ``units_sold`` as a
JSON integer within 64 bits; other fields are ignored. Parsing goes through
Spark's VARIANT type, which keeps each value's JSON type, so ``"3"``, ``3.0``,
``null`` and out-of-range integers are told apart from valid values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.functions.events import ntz_as_utc
from shardwise.operators.relational import keep_rows
from shardwise.operators.windows import sliding_window
from shardwise.sources.tables import read_table
from shardwise.streaming.runner import (
    batch_folder_writer,
    complete_table_writer,
    last_committed_batch,
    read_batch_folders,
    read_complete_table,
    start_query,
    stream_paths,
    stream_table,
)

RECORD_SCHEMA = "message_id bigint, item int, publish_time timestamp, product_name string, units_sold bigint"
REJECT_SCHEMA = "message_id bigint, publish_time timestamp, payload string"


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _valid_record(record: Column) -> Column:
    name_type = _variant_type(F.variant_get(record, "$.product_name", "variant"))
    units_type = _variant_type(F.variant_get(record, "$.units_sold", "variant"))
    return (
        _variant_type(record).startswith("OBJECT")
        & (name_type == F.lit("STRING"))
        & (units_type == F.lit("BIGINT"))
    )


def json_value(text: Column) -> Column:
    """The one JSON value that a text holds, white space around it allowed; null for anything else.

    The parser stops after the first value. Text after it breaks either an array
    or an object around the whole.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & named, F.try_parse_json(text))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``records`` (``array<variant>``) and ``accepted``; ``publish_time`` as UTC ``timestamp``."""
    value = json_value(F.col("payload"))
    kind = _variant_type(value)
    records = (
        F.when(kind.startswith("OBJECT"), F.array(value))
        .when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    )
    publish_time = _utc_publish_time(messages)
    parsed = messages.select(
        "message_id", publish_time.alias("publish_time"), "payload", records.alias("records")
    )
    # An empty array carries no record; it is rejected so that every accepted
    # message has at least one row in the records table.
    accepted = (F.size("records") > 0) & F.coalesce(F.forall("records", _valid_record), F.lit(False))
    return parsed.withColumn("accepted", accepted)


def reject_reason(parsed: DataFrame) -> Column:
    """Why a parsed message is rejected (null when accepted): the first failing rule."""
    value = json_value(F.col("payload"))
    kind = _variant_type(value)

    def any_record(test) -> Column:
        return F.exists("records", test)

    def name_type(record: Column) -> Column:
        return _variant_type(F.variant_get(record, "$.product_name", "variant"))

    return (
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(value.isNull(), "not_json")
        .when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), "not_object_or_array")
        .when(F.size("records") == 0, "empty_array")
        .when(any_record(lambda r: ~_variant_type(r).startswith("OBJECT")), "record_not_object")
        .when(any_record(lambda r: F.coalesce(name_type(r) != "STRING", F.lit(True))), "bad_product_name")
        .otherwise("bad_units_sold")
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """One row per record of an accepted message: ``message_id, item, publish_time, product_name, units_sold``."""
    kept = keep_rows(parsed, F.col("accepted"), ["message_id", "publish_time", "records"])
    exploded = kept.select("message_id", "publish_time", F.posexplode("records").alias("item", "record"))
    return exploded.select(
        "message_id",
        F.col("item").cast("int").alias("item"),
        "publish_time",
        F.variant_get("record", "$.product_name", "string").alias("product_name"),
        F.variant_get("record", "$.units_sold", "bigint").alias("units_sold"),
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Messages that could not be accepted, with their raw payload."""
    return keep_rows(parsed, ~F.col("accepted"), ["message_id", "publish_time", "payload"])


def first_deliveries(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each ``message_id`` once: later redeliveries are dropped.

    By default every id seen stays in the checkpointed state (no watermark), so
    a late first delivery is never lost; use a RocksDB state store for large id
    spaces. With ``horizon`` (for example ``"4 days"``) ids are forgotten once
    the publish-time watermark passes them by that much, which bounds the state
    but drops messages arriving later than the horizon.
    """
    if horizon is None:
        return stream.dropDuplicates(["message_id"])
    timed = stream.withColumn("publish_time", _utc_publish_time(stream)).withWatermark("publish_time", horizon)
    return timed.dropDuplicatesWithinWatermark(["message_id"])


def _utc_publish_time(df: DataFrame) -> Column:
    if dict(df.dtypes)["publish_time"] == "timestamp_ntz":
        return ntz_as_utc(F.col("publish_time"))
    return F.col("publish_time")


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table read as a stream of its files."""
    return stream_table(spark, tables_dir, "sale_messages")


def run_ingest(stream: DataFrame, records_path: str, rejects_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the ingest: typed records and rejected messages appended per micro-batch.

    Each micro-batch writes both outputs into folders named by its batch id
    and replaces them on a replay, so a restart from the checkpoint neither
    loses nor repeats rows.
    """
    parsed = parse_messages(first_deliveries(stream))

    def outputs(batch: DataFrame):
        return {records_path: accepted_records(batch), rejects_path: rejected_messages(batch)}

    return batch_folder_writer(parsed, outputs, checkpoint, trigger)


@dataclass
class CatchUp:
    """What one scheduled run took up: messages by verdict, and rows added to and now in the records table."""

    accepted: int
    rejected: int
    records_added: int
    records_total: int


def catch_up(spark: SparkSession, inbox: str, records_path: str, rejects_path: str, progress: str) -> CatchUp:
    """Take up all message files that arrived in the ``inbox`` folder since the last run, then stop.

    ``progress`` keeps which files and message ids have been seen, so runs follow on
    from each other wherever they start; a run that was stopped half way is finished
    by the next. A run without new files adds nothing.
    """
    done = last_committed_batch(spark, progress)
    stream = spark.readStream.schema(spark.read.parquet(inbox).schema).parquet(inbox)
    run_ingest(stream, records_path, rejects_path, progress).awaitTermination()
    added = read_batch_folders(spark, records_path, RECORD_SCHEMA, after=done)
    accepted, records_added = added.agg(F.count_distinct("message_id"), F.count(F.lit(1))).first()
    rejected = read_batch_folders(spark, rejects_path, REJECT_SCHEMA, after=done).count()
    return CatchUp(accepted, rejected, records_added, read_batch_folders(spark, records_path, RECORD_SCHEMA).count())


def message_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected first deliveries per reason: how many, and the first and last publish time."""
    parsed = parse_messages(read_table(spark, tables_dir, "sale_messages").dropDuplicates(["message_id"]))
    reasons = keep_rows(parsed.withColumn("reason", reject_reason(parsed)), ~F.col("accepted"), ["reason", "publish_time"])
    return reasons.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("publish_time").alias("first_publish_time"),
        F.max("publish_time").alias("last_publish_time"),
    )


def stream_json_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table ingested as a stream until caught up; the records table read back."""
    (records, rejects), checkpoint = stream_paths(spark, "ingest", 2)
    run_ingest(message_stream(spark, tables_dir), records, rejects, checkpoint).awaitTermination()
    return read_batch_folders(spark, records, RECORD_SCHEMA)


def stream_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected-message side table of the ingest stream, read back."""
    (records, rejects), checkpoint = stream_paths(spark, "ingest", 2)
    run_ingest(message_stream(spark, tables_dir), records, rejects, checkpoint).awaitTermination()
    return read_batch_folders(spark, rejects, REJECT_SCHEMA)


def units_per_product(records: DataFrame) -> DataFrame:
    """``product_name, units, messages`` over accepted records, in batch.

    Records are summed per message and product first, so ``messages`` counts
    each message once per product.
    """
    per_message = records.groupBy("message_id", "product_name").agg(F.sum("units_sold").alias("units"))
    return per_message.groupBy("product_name").agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("messages"))


def units_per_product_stream(parsed: DataFrame) -> DataFrame:
    """Streaming form of :func:`units_per_product`, with a single stateful aggregation.

    A message's records are folded per product inside its own row (array
    functions, no aggregation), so the one streaming aggregation counts each
    message once per product with a plain count.
    """
    accepted = keep_rows(parsed, F.col("accepted"), ["message_id", "records"])
    names = F.array_distinct(F.transform("records", lambda r: F.variant_get(r, "$.product_name", "string")))
    per_name = accepted.select("message_id", "records", F.explode(names).alias("product_name"))
    units = F.aggregate(
        F.filter("records", lambda r: F.variant_get(r, "$.product_name", "string") == F.col("product_name")),
        F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.variant_get(r, "$.units_sold", "bigint"),
    )
    return per_name.select("product_name", units.alias("units")).groupBy("product_name").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("messages")
    )


def stream_units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running units and messages per product, kept complete across micro-batches; final state read back."""
    (result,), checkpoint = stream_paths(spark, "units-by-product", 1)
    totals = units_per_product_stream(parse_messages(first_deliveries(message_stream(spark, tables_dir))))
    complete_table_writer(totals, result, checkpoint).awaitTermination()
    return read_complete_table(spark, result)


def window_counts_stream(stream: DataFrame) -> DataFrame:
    """Distinct messages per sliding hour of publish time, accepted or rejected, late ones included."""
    deduped = first_deliveries(stream)
    grouped = deduped.select(_utc_publish_time(deduped).alias("ts")).groupBy(sliding_window("ts").alias("w")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages")


def stream_sliding_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per sliding hour, kept complete across micro-batches; the final snapshot read back."""
    (result,), checkpoint = stream_paths(spark, "window-counts", 1)
    complete_table_writer(window_counts_stream(message_stream(spark, tables_dir)), result, checkpoint).awaitTermination()
    return read_complete_table(spark, result)


def watermarked_window_counts(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Sliding-hour message counts emitted once per window when the watermark passes its end.

    Messages older than the watermark are dropped, and so is deduplication
    state older than it, which keeps the state bounded.
    """
    timed = stream.select("message_id", _utc_publish_time(stream).alias("ts")).withWatermark("ts", delay)
    deduped = timed.dropDuplicatesWithinWatermark(["message_id"])
    grouped = deduped.groupBy(sliding_window("ts").alias("w")).agg(F.count(F.lit(1)).alias("messages"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages")


def stream_hourly_watermark(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Closed sliding-hour windows under a watermark, appended to a file table; read back."""
    (result,), checkpoint = stream_paths(spark, "watermark", 1)
    counts = watermarked_window_counts(message_stream(spark, tables_dir), delay)
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", result)
    start_query(writer, checkpoint).awaitTermination()
    return spark.read.schema("window_start timestamp, window_end timestamp, messages bigint").parquet(result)

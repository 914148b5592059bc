"""The message streams: exactly-once ingest across restarts, and stream results equal to batch ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardwise.plans import events
from shardwise.streaming import messages
from shardwise.streaming.runner import complete_table_writer, read_batch_folders, read_complete_table
from tests.comparison import differences


def _split_source(spark, tables, folder, parts=3):
    """The message table written as several files, in message order, into a folder a stream can watch."""
    table = spark.read.parquet(f"{tables}/sale_messages.parquet")
    for i in range(parts):
        table.where(F.col("message_id") % parts == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return table.schema


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_ingest_restart_neither_loses_nor_repeats(spark, tables, scratch_dir):
    source, records, rejects, checkpoint = (f"{scratch_dir}/{n}" for n in ("src", "records", "rejects", "ckpt"))
    table = spark.read.parquet(f"{tables}/sale_messages.parquet")
    schema = table.schema
    table.where(F.col("message_id") % 2 == 0).coalesce(1).write.parquet(f"{source}/a")
    messages.run_ingest(_stream(spark, schema, source), records, rejects, checkpoint).awaitTermination()
    first = read_batch_folders(spark, records, messages.RECORD_SCHEMA).count()
    table.where(F.col("message_id") % 2 == 1).coalesce(1).write.parquet(f"{source}/b")
    messages.run_ingest(_stream(spark, schema, source), records, rejects, checkpoint).awaitTermination()
    messages.run_ingest(_stream(spark, schema, source), records, rejects, checkpoint).awaitTermination()
    streamed = read_batch_folders(spark, records, messages.RECORD_SCHEMA)
    batch = messages.accepted_records(messages.parse_messages(table.dropDuplicates(["message_id"])))
    assert 0 < first < streamed.count()
    only_stream, only_batch = differences([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    assert not only_stream and not only_batch
    assert streamed.groupBy("message_id", "item").count().where("count > 1").count() == 0
    accepted_ids = streamed.select("message_id").distinct().count()
    rejected_ids = read_batch_folders(spark, rejects, messages.REJECT_SCHEMA).select("message_id").distinct().count()
    distinct_ids = table.select("message_id").distinct().count()
    assert accepted_ids + rejected_ids == distinct_ids


def test_stream_totals_equal_batch_totals(spark, tables, scratch_dir):
    schema = _split_source(spark, tables, f"{scratch_dir}/src")
    parsed = messages.parse_messages(messages.first_deliveries(_stream(spark, schema, f"{scratch_dir}/src")))
    totals = messages.units_per_product_stream(parsed)
    complete_table_writer(totals, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    streamed = read_complete_table(spark, f"{scratch_dir}/out")
    table = spark.read.parquet(f"{tables}/sale_messages.parquet").dropDuplicates(["message_id"])
    batch = messages.units_per_product(messages.accepted_records(messages.parse_messages(table)))
    only_stream, only_batch = differences([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    assert not only_stream and not only_batch


def test_stream_window_counts_equal_batch_over_distinct_ids(spark, tables, scratch_dir):
    schema = _split_source(spark, tables, f"{scratch_dir}/src")
    counts = messages.window_counts_stream(_stream(spark, schema, f"{scratch_dir}/src"))
    complete_table_writer(counts, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    streamed = read_complete_table(spark, f"{scratch_dir}/out")
    table = spark.read.parquet(f"{tables}/sale_messages.parquet").dropDuplicates(["message_id"])
    from shardwise.functions.events import ntz_as_utc
    from shardwise.operators.windows import window_counts

    batch = window_counts(table.select(ntz_as_utc(F.col("publish_time")).alias("ts")), "ts", "messages")
    only_stream, only_batch = differences([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    assert not only_stream and not only_batch


def test_till_stream_equals_batch(spark, tables, scratch_dir):
    from shardwise.streaming import till

    fixed = events.job_start()
    streamed = till.hourly_sales_stream(spark, tables, fallback=fixed)
    batch = events.hourly_sales(spark, tables, fallback=fixed, output=f"{scratch_dir}/hourly")
    only_stream, only_batch = differences([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    assert not only_stream and not only_batch


def test_watermarked_counts_never_exceed_the_complete_counts(spark, tables):
    closed = {r.window_start: r.messages for r in messages.stream_hourly_watermark(spark, tables).collect()}
    complete = {r.window_start: r.messages for r in messages.stream_sliding_window_count(spark, tables).collect()}
    assert closed and set(closed) <= set(complete)
    assert all(closed[k] <= complete[k] for k in closed)


def test_running_totals_survive_a_restart(spark, tables, scratch_dir):
    source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("src", "out", "ckpt"))
    table = spark.read.parquet(f"{tables}/sale_messages.parquet")
    schema = table.schema

    def run():
        parsed = messages.parse_messages(messages.first_deliveries(_stream(spark, schema, source)))
        complete_table_writer(messages.units_per_product_stream(parsed), out, checkpoint).awaitTermination()

    table.where(F.col("message_id") % 2 == 0).coalesce(1).write.parquet(f"{source}/a")
    run()
    table.coalesce(1).write.parquet(f"{source}/b")
    run()
    run()
    streamed = read_complete_table(spark, out)
    batch = messages.units_per_product(messages.accepted_records(messages.parse_messages(table.dropDuplicates(["message_id"]))))
    only_stream, only_batch = differences([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    assert not only_stream and not only_batch


def test_till_stream_restart_counts_no_line_twice(spark, tables, scratch_dir):
    from shardwise.streaming.till import till_window_counts

    source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("src", "out", "ckpt"))
    lines = spark.read.parquet(f"{tables}/sales_tsv.parquet")
    fixed = events.job_start()

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
        complete_table_writer(till_window_counts(stream, fixed), out, checkpoint).awaitTermination()

    lines.where(F.col("line_no") % 2 == 0).coalesce(1).write.parquet(f"{source}/a")
    run()
    lines.where(F.col("line_no") % 2 == 1).coalesce(1).write.parquet(f"{source}/b")
    run()
    run()
    streamed = read_complete_table(spark, out)
    batch = events.hourly_sales(spark, tables, fallback=fixed, output=f"{scratch_dir}/batch")
    only_stream, only_batch = differences([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    assert not only_stream and not only_batch


def test_bounded_dedupe_horizon_keeps_first_deliveries_inside_it(spark, tables, scratch_dir):
    schema = _split_source(spark, tables, f"{scratch_dir}/src")
    stream = messages.first_deliveries(_stream(spark, schema, f"{scratch_dir}/src"), horizon="30 days")
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/ckpt") \
        .trigger(availableNow=True).start(f"{scratch_dir}/out")
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out")
    assert got.groupBy("message_id").count().where("count > 1").count() == 0
    assert got.count() <= spark.read.parquet(f"{tables}/sale_messages.parquet").select("message_id").distinct().count()


def test_complete_snapshots_are_pruned_within_a_run(spark, tables, scratch_dir):
    import os

    schema = _split_source(spark, tables, f"{scratch_dir}/src", parts=4)
    counts = messages.window_counts_stream(_stream(spark, schema, f"{scratch_dir}/src"))
    complete_table_writer(counts, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    snapshots = [n for n in os.listdir(f"{scratch_dir}/out") if n.startswith("batch_id=")]
    assert len(snapshots) == 2
    latest = read_complete_table(spark, f"{scratch_dir}/out")
    assert latest.agg(F.sum("messages")).first()[0] == 2 * spark.read.parquet(
        f"{tables}/sale_messages.parquet").select("message_id").distinct().count()

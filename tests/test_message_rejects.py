"""Rejected messages by hour and by sender, over the sf0.01 tables."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from shardwise.plans import message_rejects
from shardwise.streaming.messages import message_reject_reasons, parse_messages


def verdicts(spark, tables):
    table = spark.read.parquet(f"{tables}/sale_messages.parquet").dropDuplicates(["message_id"])
    return parse_messages(table).select("message_id", "publish_time", "accepted").collect()


def test_hourly_reasons_count_each_reject_in_two_windows(spark, tables):
    hourly = message_rejects.message_reject_reasons_hourly(spark, tables).collect()
    totals = Counter()
    for row in hourly:
        assert row.window_end - row.window_start == timedelta(hours=1) and row.window_start.minute in (0, 30)
        totals[row.reason] += row.messages
    expected = {message_rejects.REASON_LABELS[r.reason]: 2 * r.messages for r in message_reject_reasons(spark, tables).collect()}
    assert totals == expected and sum(totals.values()) == 2 * sum(not r.accepted for r in verdicts(spark, tables))


def test_rejects_are_traced_to_their_senders(spark, tables, scratch_dir):
    senders = {r.message_id: (r.producer, r.release) for r in spark.read.parquet(f"{tables}/message_sources.parquet").collect()}
    expected = {}
    for row in verdicts(spark, tables):
        times = expected.setdefault(senders.get(row.message_id, (None, None)), [0, []])
        times[0] += 1
        times[1] += [] if row.accepted else [row.publish_time]
    found = message_rejects.message_rejects_by_producer(spark, tables, f"{scratch_dir}/rejects").collect()
    assert {(r.producer, r.release): tuple(r[2:]) for r in found} == {
        key: (n, len(times), min(times, default=None), max(times, default=None)) for key, (n, times) in expected.items()
    }
    assert len(found) == len(expected) > 3
    written = spark.read.parquet(f"{scratch_dir}/rejects")
    assert written.count() == sum(r.rejected for r in found) and written.where(F.col("payload").isNull()).count() == 0

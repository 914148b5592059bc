"""Looking up the last known value of a key at a point in time, also for keys with very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def micros(time: Column, zoned: bool) -> Column:
    """Microseconds since 1970 of a timestamp (``zoned``) or of a zone-less one read as UTC."""
    if zoned:
        return F.unix_micros(time)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def last_known(events: DataFrame, facts: DataFrame, key: str, value: str, stretch: int = HOUR) -> DataFrame:
    """``events`` with ``value``: that of the fact with the same ``key`` and the latest ``at`` not after the event's.

    ``at`` is a whole number in both inputs, such as microseconds. Of several facts
    at one ``at`` the highest value counts. Every event stays once; where no fact is
    early enough, or key or ``at`` is null, the value is null.

    Events and facts are sorted together, so nothing is paired up and dropped again.
    A key's line is cut into stretches that different tasks sort, and each stretch
    starts with the last value of those before it. That value comes from a table with
    one row for each key and stretch, so one busy key does not end up in one task.
    Events are read twice; pass a written table if they are costly to compute.
    """
    start = F.col("at") - F.pmod("at", F.lit(stretch))
    points = facts.where(F.col(key).isNotNull() & F.col("at").isNotNull()).groupBy(key, "at").agg(F.max(value).alias("value"))
    points = points.withColumn("start", start)
    held = events.select(F.col(key), "at", F.struct(*events.columns).alias("event")).withColumn("start", start)

    ends = points.groupBy(key, "start").agg(F.max_by("value", "at").alias("value"))
    visited = held.select(key, "start").distinct().withColumn("value", F.lit(None).cast(dict(points.dtypes)["value"]))
    earlier = Window.partitionBy(key).orderBy("start", F.col("value").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = visited.unionByName(ends).withColumn("known", F.last("value", ignorenulls=True).over(earlier))
    carried = carried.where("value is null and known is not null").select(key, (F.col("start") - 1).alias("at"), F.col("known").alias("value"), "start")

    rows = points.unionByName(carried).unionByName(held, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "start").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col(key).isNotNull() & F.col("at").isNotNull(), F.last("value", ignorenulls=True).over(so_far))
    return rows.withColumn("known", known).where("event is not null").select("event.*", F.col("known").alias(value))

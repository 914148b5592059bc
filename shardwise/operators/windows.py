"""Event-time sliding windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "1 hour"
SLIDE = "30 minutes"


def sliding_window(ts: str | Column, size: str = WINDOW, slide: str = SLIDE) -> Column:
    """Epoch-aligned, half-open ``[start, start + size)`` windows starting every ``slide``.

    With a one-hour window sliding every 30 minutes each time lies in exactly
    two windows; Spark expands each row into its windows in one ``Expand``
    node before the aggregation.
    """
    return F.window(ts, size, slide)


def window_aggregate(
    rows: DataFrame,
    ts: str,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
    size: str = WINDOW,
    slide: str = SLIDE,
) -> DataFrame:
    """``*keys, window_start, window_end, *aggs`` for each non-empty window."""
    grouped = rows.groupBy(*keys, sliding_window(ts, size, slide).alias("w")).agg(*aggs)
    names = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *names
    )


def window_counts(rows: DataFrame, ts: str, alias: str, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Rows per non-empty sliding window: ``window_start, window_end, <alias>``."""
    return window_aggregate(rows, ts, [F.count(F.lit(1)).alias(alias)], size=size, slide=slide)


def window_label_lines(counts: DataFrame, count_col: str) -> DataFrame:
    """One text line per window: ISO start, ISO end and the count, comma-separated."""
    iso = "yyyy-MM-dd'T'HH:mm:ssXXX"
    return counts.select(
        F.concat_ws(
            ",",
            F.date_format(F.to_utc_timestamp("window_start", "UTC"), iso),
            F.date_format(F.to_utc_timestamp("window_end", "UTC"), iso),
            F.col(count_col).cast("string"),
        ).alias("line")
    )

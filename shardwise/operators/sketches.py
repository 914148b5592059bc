"""Bounded-memory summaries: heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, item_col: str, epsilon: float, support: float) -> DataFrame:
    """Items whose share of rows may reach ``support``: ``item_col, estimate``.

    Guarantees, with N the row count: every item with at least ``support x N``
    rows is reported; none with fewer than ``(support - epsilon) x N`` is; each
    estimate lies between the true count and the true count + ``epsilon x N``.

    Spark's frequent-items sketch is off by at most 3.5 / (tracked items) of all
    rows, so it tracks ``4 / epsilon`` of them in every task.
    """
    most = math.ceil(1 / (support - epsilon)) + 1
    rows = items.select(F.col(item_col).cast("string").alias("item"))
    summary = rows.agg(F.expr(f"approx_top_k(item, {most}, {math.ceil(4 / epsilon)})").alias("top"), F.count(F.lit(1)).alias("n"))
    found = summary.select("n", F.inline("top").alias("item", "estimate"))
    return found.where(F.col("estimate") >= F.col("n") * support).select(F.col("item").alias(item_col), "estimate")

"""Generic keyed aggregation and bounded top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardwise.session import checkpoint_root


def top_k(
    df: DataFrame,
    by: str | Column,
    k: int,
    tie_keys: Sequence[str | Column] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_keys`` ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those k x tasks rows meet in one place, so no full sort or
    single-partition shuffle of the input happens. The rank column (1..k) is
    numbered over the k survivors only. String keys compare in code-point order.
    """
    order = [F.desc_nulls_last(by) if isinstance(by, str) else by.desc_nulls_last()]
    order += [F.asc_nulls_first(c) if isinstance(c, str) else c.asc_nulls_first() for c in tie_keys]
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def keep_rows(df: DataFrame, condition: Column | str, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """The rows of ``df`` meeting ``condition``, with ``columns`` (default: all).

    Equivalent to ``df.where(condition).select(*columns)``, but the filter runs
    inside a generator over the already-computed columns. A plain filter on
    columns derived by an expensive projection (CSV splitting, regular
    expressions) is pushed below that projection with the derivations inlined
    into the predicate, so every line would be parsed twice or more.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    cols = list(columns) if columns is not None else df.columns
    row = F.struct(*cols)
    return df.select(F.inline(F.filter(F.array(row), lambda _: cond)))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """``key, alias``: the sum of ``value`` per key, combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(alias))


def count_by_key(df: DataFrame, key: str | Sequence[str], alias: str = "count") -> DataFrame:
    """``key, alias``: rows per key, combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def sum_having_positive(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Sum per key, keeping only keys whose total is greater than zero."""
    return sum_by_key(df, key, value, alias).where(F.col(alias) > 0)


def full_order(df: DataFrame, by: str, tie_key: str, position_col: str = "position") -> DataFrame:
    """Every row with its 1-based position by ``by`` descending, then ``tie_key`` ascending.

    A range-partitioned sort numbers rows inside each partition with
    ``monotonically_increasing_id`` (partition index in the high bits); a
    per-partition count, one row per partition, turns those into global
    offsets. No task ever holds more than its own range. The sorted rows are
    checkpointed to the shared checkpoint folder so both passes see the same
    order and a lost executor does not change it.
    """
    checkpoint_root(df.sparkSession)
    order = [F.desc_nulls_last(by), F.asc_nulls_first(tie_key)]
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    numbered = numbered.withColumn("_part", F.shiftright("_row_id", 33))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + within + 1).alias(position_col), *df.columns)
    )


def sums_above(df: DataFrame, value: str, alias: str = "above") -> DataFrame:
    """For each distinct ``value`` the sum of all larger ones, every row counted: ``value, alias``.

    Each task adds up its own range of values; one total per range, which is all that
    meets in one place, gives what comes before it. The ranges are checkpointed, so
    that both passes see the same ones.
    """
    checkpoint_root(df.sparkSession)
    totals = df.groupBy(value).agg(F.sum(value).alias("_total"))
    ranged = totals.repartitionByRange(F.desc(value)).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_part").agg(F.sum("_total").alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    larger = Window.partitionBy("_part").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_total").over(larger), F.lit(0))
    return ranged.join(F.broadcast(offsets), "_part").select(value, (F.col("_offset") + within).alias(alias))

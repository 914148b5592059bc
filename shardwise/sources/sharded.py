"""Sharded delimited files: header skipping and positional fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions.lines import split_fields
from shardwise.functions.parse import parse_int


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines except line 1 of each file, verbatim.

    Blank lines, all-space lines and a header repeated later in a file are kept;
    nothing is parsed, trimmed or deduplicated. A filter on ``line_no`` is pushed
    into the Parquet scan.
    """
    return lines.where(F.col("line_no") > 1)


def delimited_fields(lines: DataFrame, sep: str = "\t", *more: Column) -> DataFrame:
    """Headerless lines split by position with no quoting.

    Adds ``n_fields`` (an empty line has 1), ``product_id`` (field 1),
    ``product_name`` (field 3, null if absent), ``last_field`` verbatim, and
    ``quantity``: the last field as an integer with optional sign and
    surrounding white space, else null. Text is never trimmed. ``more`` are
    further columns taken from the raw line.
    """
    fields = split_fields(F.col("line"), sep)
    return lines.select(
        "file_name",
        "line_no",
        F.size(fields).alias("n_fields"),
        F.get(fields, 0).alias("product_id"),
        F.get(fields, 2).alias("product_name"),
        F.get(fields, F.size(fields) - 1).alias("last_field"),
        *more,
    ).withColumn("quantity", parse_int(F.col("last_field")))


def counted_sales(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Till lines with at least three fields and an integer quantity; the rest are rejects."""
    from shardwise.operators.relational import keep_rows

    return keep_rows(delimited_fields(lines, sep), (F.col("n_fields") >= 3) & F.col("quantity").isNotNull())

"""Sales exports added to a table by day as they arrive, and compared with the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators.ingest import tag_sales_lines, valid_sales
from shardwise.plans.etl import valid_sales_rows
from shardwise.sinks.deliveries import read_deliveries, replace_delivery
from shardwise.sinks.files import materialize
from shardwise.sources.sharded import data_lines
from shardwise.sources.tables import read_table
from shardwise.streaming.messages import accepted_records, parse_messages

DAILY_SALES_SCHEMA = "sale_date date, file_name string, line_no bigint, time_stamp timestamp_ntz, product_name string, units_sold bigint, retail_price double"


def dated_sales(lines: DataFrame) -> DataFrame:
    """The valid rows of export lines with the day of their own time stamp, in a written table ordered by file."""
    valid = valid_sales(tag_sales_lines(data_lines(lines)))
    dated = valid.select(F.to_date("time_stamp").alias("sale_date"), *valid.columns)
    return materialize(dated.sort("file_name", "line_no"), "sales-deliveries")


def load_sales_delivery(lines: DataFrame, file_name: str, table_path: str) -> None:
    """Add one export file's valid rows to the daily sales table at ``table_path``.

    Rows go to the days of their own time stamps, late ones to days that earlier
    files filled. A file that comes again replaces what it brought before. Days that
    it has no rows for are not touched.
    """
    replace_delivery(dated_sales(lines.where(F.col("file_name") == file_name)), table_path, "sale_date", "file_name", file_name, "line_no")


def daily_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily sales table; a filter on ``sale_date`` reads only those days."""
    return read_deliveries(spark, table_path, DAILY_SALES_SCHEMA, "line_no")


def load_sales_deliveries(spark: SparkSession, tables_dir: str, table_path: str, file_names: list[str] | None = None) -> DataFrame:
    """Load the named export files (default: all), one after the other in ascending order of name; the table read back.

    Lines are judged once for all files; each load then reads only its own file's rows.
    """
    lines = read_table(spark, tables_dir, "sales_csv")
    names = file_names or [row.file_name for row in lines.select("file_name").distinct().collect()]
    dated = dated_sales(lines.where(F.col("file_name").isin(names)) if file_names else lines)
    for name in sorted(names):
        replace_delivery(dated.where(F.col("file_name") == name), table_path, "sale_date", "file_name", name, "line_no")
    return daily_sales(spark, table_path)


def compare_feeds(sales: DataFrame, records: DataFrame) -> DataFrame:
    """Units per day and product in the sales export and in the message feed, and how far they are apart.

    Names are compared without spaces at either end. Both feeds are added up in one
    aggregation, which keeps what only one of them has.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("publish_time") / 86_400_000_000).cast("int"))
    none = F.lit(0).cast("long")
    exported = sales.select(F.to_date("time_stamp").alias("sale_date"), F.trim("product_name").alias("product_name"), F.col("units_sold").alias("export"), none.alias("feed"))
    fed = records.select(day.alias("sale_date"), F.trim("product_name").alias("product_name"), none.alias("export"), F.col("units_sold").alias("feed"))
    units = exported.unionByName(fed).groupBy("sale_date", "product_name").agg(F.sum("export").alias("export_units"), F.sum("feed").alias("feed_units"))
    return units.withColumn("difference", F.col("export_units") - F.col("feed_units"))


def reconcile_sales_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that the weekly export or the message feed misses, by day and product; pairs that agree stay in the result."""
    messages = read_table(spark, tables_dir, "sale_messages").dropDuplicates(["message_id"])
    return compare_feeds(valid_sales_rows(spark, tables_dir), accepted_records(parse_messages(messages)))

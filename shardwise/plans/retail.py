"""Retail jobs: product revenue, top sellers, tiers, offers and published revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.functions.lines import first_field
from shardwise.functions.text import ascii_fold, name_value_line
from shardwise.operators import retail
from shardwise.operators.relational import full_order
from shardwise.plans.etl import valid_sales_rows
from shardwise.session import fresh_path, unique_name
from shardwise.sinks import files, tables
from shardwise.sources.sharded import delimited_fields
from shardwise.sources.tables import read_table

PUBLISHED_REVENUE_SCHEMA = T.StructType(
    [T.StructField("product_name", T.StringType()), T.StructField("product_revenue", T.DoubleType())]
)


def _sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_csv")


def _till(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.till_sales(read_table(spark, tables_dir, "sales_tsv"))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each counted sales line (exactly four comma-separated fields)."""
    return retail.revenue_lines(_sales_lines(spark, tables_dir), exact_fields=True)


def product_revenue(
    spark: SparkSession, tables_dir: str, report_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Revenue per product over lines with at least four fields; writes ``name,revenue`` lines.

    Rejected lines are set aside verbatim under ``rejects_path``.
    """
    lines = _sales_lines(spark, tables_dir)
    files.write_text(retail.revenue_rejects(lines, exact_fields=False), rejects_path or fresh_path(spark, "revenue-rejects"))
    revenue = retail.revenue_lines(lines, exact_fields=False)
    per_product = files.materialize(retail.revenue_per_product(revenue), "product-revenue-table")
    files.write_text(retail.revenue_report_lines(per_product), report_path or fresh_path(spark, "product-revenue"))
    return per_product


def product_revenue_classes(spark: SparkSession, tables_dir: str, a_limit: float = 0.8, b_limit: float = 0.95) -> DataFrame:
    """Products in classes A, B and C by their part in total revenue, to decide on stock and shelf space."""
    revenue = retail.revenue_per_product(retail.revenue_lines(_sales_lines(spark, tables_dir), exact_fields=False))
    rounded = files.materialize(revenue.select("product_name", F.round("revenue", 2).alias("revenue")), "rounded-revenue")
    return retail.revenue_classes(rounded, a_limit, b_limit)


def top_products(spark: SparkSession, tables_dir: str, k: int = 10, report_path: str | None = None) -> DataFrame:
    """The ``k`` products with most revenue, ranked; the ranked list is written as text lines."""
    ranked = files.materialize(retail.top_products(line_revenue(spark, tables_dir), k), "top-products-table")
    report = ranked.repartition(1).sortWithinPartitions("rank").select(name_value_line(F.col("product_name"), F.col("revenue")).alias("line"))
    files.write_text(report, report_path or fresh_path(spark, "top-products"))
    return ranked.select("product_name", "revenue", "rank")


def published_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product revenue, names folded to ASCII after aggregation."""
    return retail.folded_revenue(retail.revenue_per_product(line_revenue(spark, tables_dir)))


def publish_product_revenue(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Append the published revenue rows to a catalog table (created when missing); return the rows."""
    rows = published_revenue(spark, tables_dir)
    name = table or unique_name("published_revenue")
    tables.append_table(rows, name, PUBLISHED_REVENUE_SCHEMA, path=fresh_path(spark, name))
    return rows


def append_revenue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One append of the published revenue into a new catalog table, read back."""
    name = unique_name("revenue")
    return tables.append_table(
        published_revenue(spark, tables_dir), name, PUBLISHED_REVENUE_SCHEMA, path=fresh_path(spark, name)
    )


def order_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published revenue fully ordered: ``position, product_name, product_revenue``."""
    return full_order(published_revenue(spark, tables_dir), "product_revenue", "product_name")


def ascii_fold_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid sales product name with its ASCII-folded form."""
    names = valid_sales_rows(spark, tables_dir).select("product_name").distinct()
    return names.select("product_name", ascii_fold(F.col("product_name")).alias("folded_name"))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CSV-safe ``name,amount`` line per product of the revenue report."""
    per_product = retail.revenue_per_product(retail.revenue_lines(_sales_lines(spark, tables_dir), exact_fields=False))
    return retail.revenue_report_lines(per_product)


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every till line split at tabs by position: field count, id, name, last field and integer quantity."""
    return delimited_fields(read_table(spark, tables_dir, "sales_tsv"), "\t")


def filter_top_sellers(spark: SparkSession, tables_dir: str, threshold: int = retail.TOP_THRESHOLD) -> DataFrame:
    """Counted till lines with quantity at least ``threshold`` (default 90)."""
    return retail.top_sellers(_till(spark, tables_dir), threshold).select(
        "file_name", "line_no", "product_id", "product_name"
    )


def split_sales_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted till lines tagged ``top`` (quantity >= 90) or ``poor`` (< 5), with their line keys."""
    return retail.tag_tiers(_till(spark, tables_dir)).select("file_name", "line_no", "tier", "product_name")


def top_and_poor_sellers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Top and poor till lines; both name lists are written in one pass, one folder per tier."""
    tiers = retail.tag_tiers(_till(spark, tables_dir)).select("tier", "product_name")
    path = output or fresh_path(spark, "tiers")
    tiers.write.mode("errorifexists").partitionBy("tier").option("lineSep", "\n").text(path)
    written = spark.read.schema("value string, tier string").option("lineSep", "\n").text(path)
    return written.select(F.col("tier").cast("string").alias("tier"), F.col("value").alias("product_name"))


def semi_join_offers(spark: SparkSession, tables_dir: str, threshold: int = retail.TOP_THRESHOLD) -> DataFrame:
    """Top-seller till lines whose product id is on the offers list, each line once."""
    offers = read_table(spark, tables_dir, "offers_tsv")
    return retail.on_offer(retail.top_sellers(_till(spark, tables_dir), threshold), offers).select(
        "file_name", "line_no", "product_id", "product_name"
    )


def top_sellers_on_offer(
    spark: SparkSession, tables_dir: str, output: str | None = None, threshold: int = retail.TOP_THRESHOLD
) -> DataFrame:
    """Names of till lines with quantity at least ``threshold`` whose product is on offer; written as text lines."""
    names = semi_join_offers(spark, tables_dir, threshold).select("product_name")
    path = output or fresh_path(spark, "top-on-offer")
    files.write_text(names, path, column="product_name")
    return files.read_text(spark, path).withColumnRenamed("line", "product_name")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till lines per raw product id text (before the first tab)."""
    lines = read_table(spark, tables_dir, "sales_tsv")
    return lines.groupBy(first_field(F.col("line"), "\t").alias("product_id")).agg(F.count(F.lit(1)).alias("lines"))


def poor_sellers_on_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered products with poorly selling lines: aggregated per product first, then matched to offers."""
    poor = _till(spark, tables_dir).where(F.col("quantity") < retail.POOR_THRESHOLD)
    per_product = poor.groupBy("product_id").agg(F.count(F.lit(1)).alias("poor_lines"))
    return retail.on_offer(per_product, read_table(spark, tables_dir, "offers_tsv"))


def offers_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer type: offer lines and distinct product ids."""
    return retail.offers_per_type(read_table(spark, tables_dir, "offers_tsv"))


def top_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product id: how many till lines reached quantity 90 and their total quantity."""
    top = retail.top_sellers(_till(spark, tables_dir))
    return top.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("top_lines"), F.sum("quantity").alias("top_quantity")
    )

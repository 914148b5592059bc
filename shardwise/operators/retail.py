"""Retail analytics: revenue, top sellers, sales tiers and offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions.lines import first_field, split_fields
from shardwise.functions.parse import parse_decimal
from shardwise.functions.text import ascii_fold, name_value_line
from shardwise.operators.relational import keep_rows, sums_above, top_k
from shardwise.sources.sharded import counted_sales

TOP_THRESHOLD = 90
POOR_THRESHOLD = 5


def revenue_lines(lines: DataFrame, exact_fields: bool = True) -> DataFrame:
    """Revenue of each sale line: ``file_name, line_no, product_name, revenue``.

    Lines are split at every comma with no quoting. A line counts when it has
    exactly four fields (at least four when ``exact_fields`` is false, extras
    ignored) and fields 3 (units) and 4 (price) are numbers; every other line,
    headers and blank lines included, is left out as a reject. The product
    name is field 2, verbatim. Revenue is units x price in doubles.
    """
    kept = ["file_name", "line_no", "product_name", (F.col("units") * F.col("price")).alias("revenue")]
    return keep_rows(_with_amounts(lines, exact_fields), _has_amounts(), kept)


def revenue_rejects(lines: DataFrame, exact_fields: bool = True) -> DataFrame:
    """The lines :func:`revenue_lines` leaves out, verbatim: ``file_name, line_no, line``."""
    return keep_rows(_with_amounts(lines, exact_fields), ~_has_amounts(), ["file_name", "line_no", "line"])


def _has_amounts() -> Column:
    return F.col("units").isNotNull() & F.col("price").isNotNull()


def _with_amounts(lines: DataFrame, exact_fields: bool) -> DataFrame:
    fields = split_fields(F.col("line"), ",")
    enough = (F.size(fields) == 4) if exact_fields else (F.size(fields) >= 4)
    return lines.select(
        "file_name", "line_no", "line",
        F.when(enough, F.get(fields, 1)).alias("product_name"),
        F.when(enough, parse_decimal(F.get(fields, 2))).alias("units"),
        F.when(enough, parse_decimal(F.get(fields, 3))).alias("price"),
    )


def revenue_per_product(revenue: DataFrame) -> DataFrame:
    """``product_name, revenue``: revenue summed per exact name, with map-side partial sums."""
    return revenue.groupBy("product_name").agg(F.sum("revenue").alias("revenue"))


def top_products(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the most revenue, ties by name: ``product_name, revenue, rank``."""
    return top_k(revenue_per_product(revenue), "revenue", k, tie_keys=["product_name"])


def revenue_classes(per_product: DataFrame, a_limit: float = 0.8, b_limit: float = 0.95) -> DataFrame:
    """Products with ``share_before``, the part of all revenue made by products with more of it, and their class.

    ``A`` begins below ``a_limit`` of the revenue, ``B`` below ``b_limit``, and the rest
    is ``C``. Products with equal revenue share a class. Those without revenue, or with
    more returned than sold, are ``C`` with a null share and do not count towards the
    total. ``per_product`` is read several times; pass a written table.
    """
    earning = per_product.where("revenue > 0")
    total = earning.agg(F.sum("revenue")).first()[0]
    shares = sums_above(earning.select("revenue"), "revenue").select("revenue", (F.col("above") / F.lit(total)).alias("share_before"))
    share = F.col("share_before")
    revenue_class = F.when(share < a_limit, "A").when(share < b_limit, "B").otherwise("C")
    return per_product.join(shares, "revenue", "left").select("product_name", "revenue", "share_before", revenue_class.alias("revenue_class"))


def revenue_report_lines(per_product: DataFrame) -> DataFrame:
    """One CSV-safe ``name,amount`` text line per product."""
    return per_product.select(name_value_line(F.col("product_name"), F.col("revenue")).alias("line"))


def folded_revenue(per_product: DataFrame) -> DataFrame:
    """Per-product revenue with names folded to ASCII after aggregation, so names that
    fold alike stay separate rows: ``product_name, product_revenue``."""
    return per_product.select(
        ascii_fold(F.col("product_name")).alias("product_name"),
        F.col("revenue").alias("product_revenue"),
    )


def top_sellers(sales: DataFrame, threshold: int = TOP_THRESHOLD) -> DataFrame:
    """Counted till lines with quantity at least ``threshold``."""
    return sales.where(F.col("quantity") >= threshold)


def tag_tiers(sales: DataFrame, hi: int = TOP_THRESHOLD, lo: int = POOR_THRESHOLD) -> DataFrame:
    """Counted till lines tagged ``top`` (quantity >= hi) or ``poor`` (< lo); lines in between are dropped.

    Thresholds apply to single lines, not product totals.
    """
    tier = F.when(F.col("quantity") >= hi, "top").when(F.col("quantity") < lo, "poor")
    return sales.withColumn("tier", tier).where(F.col("tier").isNotNull())


def offer_ids(offers: DataFrame) -> DataFrame:
    """Distinct offer product ids: the text before the first tab of each offers line, verbatim."""
    return offers.select(first_field(F.col("line"), "\t").alias("product_id")).distinct()


def on_offer(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Sales rows whose ``product_id`` equals an offer id as exact text.

    A left semi join: duplicate offers never multiply rows. The offer side is
    reduced to distinct ids first; Spark broadcasts it only when its measured
    size is under the broadcast threshold and otherwise shuffles both sides,
    with adaptive skew splitting for hot product ids.
    """
    return sales.join(offer_ids(offers), "product_id", "left_semi")


def offers_per_type(offers: DataFrame) -> DataFrame:
    """``offer_type, offers, products`` over offers lines with at least two tab-separated fields."""
    fields = split_fields(F.col("line"), "\t")
    parsed = offers.where(F.size(fields) >= 2).select(
        F.get(fields, 0).alias("product_id"), F.get(fields, 1).alias("offer_type")
    )
    return parsed.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct("product_id").alias("products")
    )


def till_sales(lines: DataFrame) -> DataFrame:
    """Counted till lines: at least three tab-separated fields and an integer last field."""
    return counted_sales(lines, "\t")

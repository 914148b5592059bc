"""Prices over time: what a product cost when it was sold, price periods, and estimates for wines without a price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.functions.events import embedded_event_time
from shardwise.operators.relational import keep_rows
from shardwise.operators.timeline import last_known, micros
from shardwise.plans.etl import tagged_wine_lines, valid_sales_rows
from shardwise.sinks.files import materialize
from shardwise.sources.sharded import delimited_fields
from shardwise.sources.tables import read_table


def is_finite(number: Column) -> Column:
    """Whether a double is neither ``nan`` nor infinite."""
    return ~F.isnan(number) & (F.abs(number) != float("inf"))


def export_prices(sales: DataFrame) -> DataFrame:
    """``product_name, at, unit_price``: a product's finite price at each time stamp (in microseconds), the highest of several."""
    at = micros(F.col("time_stamp"), zoned=False)
    prices = keep_rows(sales, is_finite(F.col("retail_price")), ["product_name", "time_stamp", "retail_price"])
    return prices.groupBy("product_name", at.alias("at")).agg(F.max("retail_price").alias("unit_price"))


def timed_till_sales(lines: DataFrame) -> DataFrame:
    """Till lines with three fields or more, a whole quantity, and a time stamp of their own as ``sale_time``."""
    fields = delimited_fields(lines, "\t", embedded_event_time(F.col("line")).alias("sale_time"))
    counted = (F.col("n_fields") >= 3) & F.col("quantity").isNotNull() & F.col("sale_time").isNotNull()
    return keep_rows(fields, counted, ["file_name", "line_no", "product_id", "product_name", "sale_time", "quantity"])


def price_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Sales with ``unit_price``, their product's latest price at ``sale_time``, and ``revenue``; both null before its first price."""
    priced = last_known(sales.withColumn("at", micros(F.col("sale_time"), zoned=True)), prices, "product_name", "unit_price")
    return priced.withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def till_sales_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every till sale valued at the latest price that the sales export knew for its product at that moment.

    Tills record quantities but no prices. Sales of products without an earlier
    price stay, without revenue.
    """
    sales = materialize(timed_till_sales(read_table(spark, tables_dir, "sales_tsv")), "till-sales")
    prices = materialize(export_prices(valid_sales_rows(spark, tables_dir)), "export-prices")
    return price_sales(sales, prices).select("file_name", "line_no", "product_id", "sale_time", "quantity", "unit_price", "revenue")


def price_periods(prices: DataFrame) -> DataFrame:
    """``product_name, valid_from, valid_to, retail_price``: the longest runs of one price from ``product_name, at, unit_price``.

    ``valid_to`` is the start of the product's next period, null for the last. Both
    neighbours of a price come from :func:`last_known`, the next one on a time line
    that runs backwards. ``prices`` are read several times; pass a written table.
    """
    here = prices.select("product_name", (F.col("at") - 1).alias("at"), F.col("at").alias("since"), F.col("unit_price").alias("retail_price"))
    changes = last_known(here, prices, "product_name", "unit_price").where("unit_price is null or unit_price <> retail_price")
    changes = materialize(changes.select("product_name", "since", "retail_price"), "price-changes")
    starts = changes.select("product_name", (-F.col("since")).alias("at"), F.col("since").alias("until"))
    periods = last_known(changes.withColumn("at", -F.col("since") - 1), starts, "product_name", "until")

    def moment(at: str) -> Column:
        return F.timestamp_add("MICROSECOND", F.col(at), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    return periods.select("product_name", moment("since").alias("valid_from"), moment("until").alias("valid_to"), "retail_price")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price periods of every product in the sales export."""
    return price_periods(materialize(export_prices(valid_sales_rows(spark, tables_dir)), "export-prices"))


def estimate_missing_prices(wines: DataFrame) -> DataFrame:
    """Wines without a price with ``estimated_price``, from the points and country of those that have one.

    The logarithm of the price is a line over the points, with one slope for all
    wines and a level for each country, fitted by least squares. Means and
    deviations within each country are all it takes: one row a country is left
    after the first aggregation, and the slope after the second. Wines of a country
    without any price get null. ``wines`` (``country, points, price, price_given``)
    are read twice.
    """
    known = keep_rows(wines, F.col("price_given") & is_finite(F.col("price")) & (F.col("price") > 0), ["country", "points", F.ln("price").alias("level")])
    points = F.col("points").cast("double")
    countries = known.groupBy("country").agg(
        F.count(F.lit(1)).alias("wines"),
        F.avg(points).alias("mean_points"),
        F.avg("level").alias("mean_level"),
        F.covar_pop(points, "level").alias("together"),
        F.var_pop(points).alias("spread"),
    )
    countries = materialize(countries, "country-prices")
    together, spread = countries.agg(F.sum(F.col("wines") * F.col("together")), F.sum(F.col("wines") * F.col("spread"))).first()
    slope = together / spread if spread else 0.0
    estimate = F.exp(F.col("mean_level") + slope * (points - F.col("mean_points")))
    missing = keep_rows(wines, ~F.col("price_given")).join(countries.select("country", "mean_level", "mean_points"), "country", "left")
    return missing.withColumn("estimated_price", estimate).drop("mean_level", "mean_points")


def missing_wine_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated price for every valid catalogue wine whose price field is empty."""
    wines = keep_rows(tagged_wine_lines(spark, tables_dir), F.col("valid"), ["file_name", "line_no", "id", "country", "points", "price", "price_given"])
    return estimate_missing_prices(materialize(wines, "wines")).select("file_name", "line_no", "id", "country", "points", "estimated_price")

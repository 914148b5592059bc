"""Units that each product will sell in the coming weeks, with a trial of the same method on the last ones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.plans.etl import valid_sales_rows
from shardwise.sinks.files import materialize

FORECAST_SCHEMA = "product_name string, week_start date, forecast_units double, actual_units bigint"


def weekly_units(sales: DataFrame) -> DataFrame:
    """``product_name, week_start, units, last_day`` of each product and Monday-started week with sales."""
    day = F.to_date("time_stamp")
    return sales.groupBy("product_name", F.date_trunc("week", day).cast("date").alias("week_start")).agg(
        F.sum("units_sold").alias("units"), F.max(day).alias("last_day")
    )


def forecast_units(weekly: DataFrame, last_week: date, weeks: int = 4, keep: float = 0.9) -> DataFrame:
    """Units a week for the ``weeks`` after ``last_week``, learned from all weeks up to it.

    The forecast is the mean over the weeks since a product's first sale, weeks
    without sales included, in which each week weighs ``keep`` times the one after
    it. More returns than sales give 0. Two sums per product are all it takes, so
    products with many weeks need no sorting.
    """
    age = F.datediff(F.lit(last_week), F.col("week_start")) / 7
    learned = weekly.where(F.col("week_start") <= F.lit(last_week)).groupBy("product_name")
    sums = learned.agg(F.sum(F.col("units") * F.pow(F.lit(keep), age)).alias("units"), F.max(age).alias("oldest"))
    weight = (1 - F.pow(F.lit(keep), F.col("oldest") + 1)) / (1 - keep)
    ahead = F.explode(F.array(*(F.lit(last_week + timedelta(weeks=n)) for n in range(1, weeks + 1))))
    return sums.select("product_name", ahead.alias("week_start"), F.greatest(F.col("units") / weight, F.lit(0.0)).alias("forecast_units"))


def demand_forecast(weekly: DataFrame, weeks: int = 4, keep: float = 0.9) -> DataFrame:
    """Forecasts for the ``weeks`` after the last complete week, and for as many before, next to what was sold.

    The trial for past weeks learns only from those before them. ``actual_units`` is
    null in the weeks to come. No sales give no rows. ``weekly`` is read several
    times; pass a written table.
    """
    last_day = weekly.agg(F.max("last_day")).first()[0]
    if last_day is None:
        return weekly.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    after = last_day + timedelta(days=1)
    last_week = after - timedelta(days=after.weekday() + 7)
    trial = forecast_units(weekly, last_week - timedelta(weeks=weeks), weeks, keep)
    sold = weekly.select("product_name", "week_start", F.col("units").alias("actual_units"))
    compared = trial.join(sold, ["product_name", "week_start"], "left").fillna(0, ["actual_units"])
    coming = forecast_units(weekly, last_week, weeks, keep).withColumn("actual_units", F.lit(None).cast("bigint"))
    return compared.unionByName(coming)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's units in the next four weeks, for reordering, and in the last four as the method would have seen them."""
    return demand_forecast(materialize(weekly_units(valid_sales_rows(spark, tables_dir)), "weekly-units"))

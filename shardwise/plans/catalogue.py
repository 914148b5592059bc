"""The wine catalogue kept up to date by full deliveries, of which only the changes are stored.

The table is a log of changes: each delivery adds one folder with the rows that it
added, changed or removed, and a wine's latest entry is its present state. The folder
appears under its final name when it is complete, so table and log change together or
not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators.ingest import WINE_COLUMNS
from shardwise.plans.etl import WINE_SCHEMA
from shardwise.sinks.files import hadoop_path, move_new, path_exists

CHANGE_SCHEMA = (
    "id bigint, change string, changed_fields array<string>, old_price double, new_price double, "
    f"wine struct<{WINE_SCHEMA.replace(' bigint', ': bigint').replace(' string', ': string').replace(' double', ': double')}>, delivery int"
)


def catalogue_changes(spark: SparkSession, path: str) -> DataFrame:
    """The log: every change with the number of its ``delivery``, from 1, and the ``wine`` as it was then."""
    if not path_exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{path}/changes")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue after its last delivery."""
    latest = catalogue_changes(spark, path).groupBy("id").agg(F.max_by("wine", "delivery").alias("wine"))
    return latest.where("wine is not null").select("wine.*")


def _differing(old: str, new: str) -> Column:
    """Names of the fields that differ; ``nan`` equals ``nan``."""
    return F.array_compact(F.array(*(F.when(~F.col(f"{old}.{name}").eqNullSafe(F.col(f"{new}.{name}")), F.lit(name)) for name in WINE_COLUMNS)))


def merge_catalogue(wines: DataFrame, path: str) -> int:
    """Bring the catalogue at ``path`` to the state of the full delivery ``wines``; the number of changes.

    A delivery without changes stores nothing. One that repeats an id fails and
    leaves the catalogue as it is. Of two merges at once, one fails.
    """
    spark = wines.sparkSession
    number = catalogue_changes(spark, path).agg(F.coalesce(F.max("delivery"), F.lit(0))).first()[0] + 1
    wine = F.struct(*WINE_COLUMNS)
    none = F.lit(None)
    present = read_catalogue(spark, path).select("id", wine.alias("old"), none.alias("new"))
    sides = present.unionByName(wines.select("id", none.alias("old"), wine.alias("new"))).groupBy("id")
    both = sides.agg(F.max("old").alias("old"), F.max("new").alias("new"), F.count("new").alias("times"))
    repeated = F.raise_error(F.concat(F.lit("the delivery repeats id "), F.col("id").cast("string"))).cast("string")
    change = (
        F.when(F.col("times") > 1, repeated)
        .when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.size("differing") > 0, "changed")
    )
    changes = both.withColumn("differing", _differing("old", "new")).withColumn("change", change).where("change is not null")
    staged = f"{path}/staging-{uuid.uuid4().hex[:12]}"
    changes.select(
        "id", "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_fields"),
        F.col("old.price").alias("old_price"), F.col("new.price").alias("new_price"), F.col("new").alias("wine"),
    ).write.mode("errorifexists").parquet(staged)
    count = spark.read.parquet(staged).count()
    if count:
        move_new(spark, staged, f"{path}/changes/delivery={number}")
    else:
        fs, unused = hadoop_path(spark, staged)
        fs.delete(unused, True)
    return count

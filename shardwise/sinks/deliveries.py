"""Tables kept by day and filled by deliveries, each of which can come again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardwise.sinks.files import path_exists

ROWS_PER_FILE = 1_000_000


def read_deliveries(spark: SparkSession, path: str, schema: T.StructType | str, row_key: str) -> DataFrame:
    """The rows of all deliveries under ``path``, with the ``schema`` of :func:`replace_delivery`'s rows; none before the first delivery."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    declared = spark.createDataFrame([], schema).schema
    return spark.read.schema(declared).parquet(path).where(F.col(row_key).isNotNull()).select(declared.names)


def replace_delivery(rows: DataFrame, path: str, day: str, source: str, name: str, row_key: str) -> None:
    """Put the rows of delivery ``name`` in place of those it brought before; all others stay as they are.

    The table has a folder for each ``day`` and in it one for each ``source`` that
    delivered rows for that day. Only the folders of this delivery are written. Where
    it brought rows before and has none now, its folder gets one row without a
    ``row_key``, which :func:`read_deliveries` leaves out. ``rows`` hold one source and
    are read more than once; pass a written table.

    Days are dealt to all cores: a small delivery for many days takes long because of
    its many files, not its rows. A day has one file for each million rows.

    Each task hands over whole files at the end, so a failed load can be repeated.
    Two loads of the same delivery must not run at once.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        filled = read_deliveries(spark, path, rows.schema, row_key).where(F.col(source) == name).select(day).distinct()
        emptied = filled.join(rows.select(day).distinct(), day, "left_anti").collect()  # at most the days of one delivery
        if emptied:
            marks = spark.createDataFrame(emptied, T.StructType([rows.schema[day]])).withColumn(source, F.lit(name))
            rows = rows.unionByName(marks, allowMissingColumns=True)
    files = rows.groupBy(day).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("files"))
    piece = F.pmod(F.xxhash64(row_key), "files").alias("piece")
    dealt = rows.join(F.broadcast(files), day, "left").select(*rows.columns, piece)
    dealt = dealt.repartition(spark.sparkContext.defaultParallelism, day, "piece").drop("piece")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day, source).parquet(path)

"""A word index of the source corpus: built once, then each search reads one part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators.corpus import word_places
from shardwise.session import fresh_path
from shardwise.sources.tables import read_table

PARTS = 64


def _part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def write_word_index(files: DataFrame, path: str, parts: int = PARTS) -> None:
    """Write :func:`word_places` of ``files`` to a new table at ``path``, in ``parts`` folders by word.

    Tasks take ranges of sorted words, so a word that is in most files spreads over
    several, and file statistics narrow a search further inside its folder.
    """
    places = word_places(files).withColumn("part", _part(F.col("word"), parts))
    order = ["part", "word", "file_id"]
    places.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy("part").parquet(path)


def find_word(spark: SparkSession, path: str, word: str, parts: int = PARTS) -> DataFrame:
    """The files that hold exactly ``word``; reads one of the index's ``parts`` folders."""
    index = spark.read.parquet(path)
    return index.where((F.col("part") == _part(F.lit(word), parts)) & (F.col("word") == word)).drop("part")


def source_word_index(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every word of the source corpus with the files that hold it, from a new index table."""
    target = path or fresh_path(spark, "word-index")
    write_word_index(read_table(spark, tables_dir, "java_files"), target)
    return spark.read.parquet(target).drop("part")

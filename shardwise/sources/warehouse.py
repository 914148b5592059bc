"""Reading through a warehouse (catalog) query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_QUERY = "SELECT content FROM java_files"


def scan_table_query(spark: SparkSession, query: str = CORPUS_QUERY, limit: int | None = None) -> DataFrame:
    """The rows of a SQL query against the session catalog, optionally capped at ``limit`` rows.

    The query is planned by Catalyst like any other, so its projection and
    filters reach the underlying scan.
    """
    df = spark.sql(query)
    return df.limit(limit) if limit is not None else df


def read_jdbc_query(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    """The rows of a query run by an external database over JDBC."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()

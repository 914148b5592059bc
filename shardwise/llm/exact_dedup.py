"""Exact deduplication of whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.words import SPACE_PATTERN
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table


def exact_duplicates(docs: DataFrame, fingerprint: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document with the document that stands for all equal texts.

    Texts are equal when they are the same bytes after every run of white space
    became one space. They are grouped by a 128-bit hash and, inside it, by the
    text itself, so a hash collision joins nothing. Copies combine before the
    shuffle; of each group only hashes, the smallest ``doc_id`` and the size are
    written, and documents find their group by both hashes. Adaptive execution
    splits the rows of a very large group in that join.

    A null text counts as empty, and all empty texts are equal. Rows that repeat
    a ``doc_id`` count as copies, and each is marked kept if its id is. A null
    ``doc_id`` is kept only where its whole group has no id. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    body = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_PATTERN, " ")
    texts = docs.select("doc_id", body.alias("body")).withColumn("hash", fingerprint(F.col("body")))
    groups = materialize(
        texts.groupBy("hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-groups",
    )
    return (
        texts.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of exact copies: which document stays, and how many there are."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM bodies
WINDOW same AS (PARTITION BY body)
"""

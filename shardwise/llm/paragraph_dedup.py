"""Substring deduplication by paragraphs and passages: what repeats is cut from all documents but the first.

Paragraphs are lines and may differ a little. Passages start where the words say
so, whatever the line breaks, so text that two different paragraphs share is found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.llm.near_dedup import Banding, near_duplicates
from shardwise.llm.words import WORD_PATTERN, WordHashes, shingles, words_of
from shardwise.sinks.files import materialize, working_copies
from shardwise.sources.tables import read_table

# Two paragraphs of similarity 0.8 share one of 20 bands of 4 samples in all but 1 of 30,000 pairs.
HIGH_RECALL = Banding(bands=20, rows=4)


def repeated_paragraphs(docs: DataFrame, min_words: int = 20, similarity: float = 0.8, banding: Banding = HIGH_RECALL) -> DataFrame:
    """``doc_id, paragraph, first_doc, first_paragraph`` for every paragraph that an earlier one repeats.

    A paragraph is a line of at least ``min_words`` words; ``paragraph`` counts
    all lines of the text from 0. Equal paragraphs stand behind their first place
    (smallest ``doc_id``, then line). Bands of MinHash samples find the different
    ones that may be alike, and the exact Jaccard similarity of their sets of
    five-word runs confirms them. All that links join form one cluster, of which
    the first place stays.

    Null texts and null ids give no rows, and rows that repeat a ``doc_id`` count
    as repeats of one document, whose paragraphs stay if it is the first. Other
    columns are ignored, and an empty table gives an empty result.
    """
    lines = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    lines = lines.where(F.regexp_count("line", F.lit(WORD_PATTERN)) >= min_words)
    place = F.struct("doc_id", "paragraph")
    places = lines.select(place.alias("place"), F.md5("line").alias("hash"), "line")
    firsts = materialize(
        places.groupBy("hash")
        .agg(F.min("place").alias("first"), F.any_value("line").alias("text"))
        .select(F.monotonically_increasing_id().alias("doc_id"), "hash", "first", "text"),
        "paragraphs",
    )
    with working_copies(docs.sparkSession):
        groups = near_duplicates(firsts, similarity=similarity, banding=banding).select("doc_id", "component_id")
        grouped = materialize(firsts.select("doc_id", "hash", "first").join(groups, "doc_id"), "paragraph-groups", outlives=True)
    clusters = grouped.groupBy("component_id").agg(F.min("first").alias("kept"))
    stays = materialize(grouped.join(clusters, "component_id").select("hash", "kept"), "paragraph-clusters")
    return (
        places.select("place", "hash")
        .join(stays, "hash")
        .where("place > kept")
        .select("place.doc_id", "place.paragraph", F.col("kept.doc_id").alias("first_doc"), F.col("kept.paragraph").alias("first_paragraph"))
    )


def passage_starts(hashes: np.ndarray, words: int, sure_words: int) -> np.ndarray:
    """Where passages of ``words`` words start: at the smallest hash of five words in every window of starts.

    A window spans ``sure_words`` words with its last passage, so two texts that
    share as many words in a row choose the same start in them.
    """
    places = len(hashes) - words + 1
    if places < 1:
        return np.empty(0, np.int64)
    marks = shingles(hashes, 5)[:places]
    windows = np.lib.stride_tricks.sliding_window_view(marks, min(sure_words - words + 1, places))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def _passages(words: int, sure_words: int):
    factors = np.random.default_rng(20240102).integers(0, 2**64, (2, words), np.uint64) | np.uint64(1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for part in (batch[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
            texts = [hashes.of(words_of(text)) for text in part["text"]]
            starts = [passage_starts(text, words, sure_words) for text in texts]
            runs = np.concatenate([text[at[:, None] + np.arange(words)] if len(at) else np.empty((0, words), np.uint64) for text, at in zip(texts, starts)])
            key, check = ((runs * factor).sum(axis=1, dtype=np.uint64).view(np.int64) for factor in factors)
            doc_ids = np.repeat(part["doc_id"].to_numpy(np.int64), [len(at) for at in starts])
            yield pd.DataFrame({"key": key, "check": check, "doc_id": doc_ids, "start": np.concatenate(starts)})

    return cut


def repeated_passages(docs: DataFrame, min_words: int = 20, sure_words: int = 50) -> DataFrame:
    """``doc_id, start_word, n_words, first_doc, first_word`` for every run of words that an earlier place has too.

    Words count from 0 in the whole text; letters' case and the kind of white
    space don't matter. Passages of ``min_words`` words are compared by 128-bit
    hashes, and those that follow each other in both places become one run. Every
    run of ``sure_words`` words or more that two places share is found, and many
    of the shorter ones down to ``min_words``. Each passage stays in its first
    place (smallest ``doc_id``, then word).

    Null texts and null ids give no rows, and rows that repeat a ``doc_id`` count
    as one document. Other columns are ignored, and an empty table gives an
    empty result.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    passages = materialize(texts.mapInPandas(_passages(min_words, sure_words), "key long, check long, doc_id long, start long"), "passages")
    place = F.struct("doc_id", "start")
    firsts = passages.groupBy("key", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    firsts = materialize(firsts.select("key", "check", F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start")), "first-passages")
    # A passage that overlaps its own first place would take that place's words away.
    repeats = passages.join(firsts, ["key", "check"]).where((F.col("doc_id") > F.col("first_doc")) | (F.col("start") >= F.col("first_start") + min_words))
    repeats = repeats.select("doc_id", "first_doc", "start", (F.col("start") - F.col("first_start")).alias("shift"))
    aligned = Window.partitionBy("doc_id", "first_doc", "shift").orderBy("start")
    opens = F.coalesce(F.col("start") > F.lag("start").over(aligned) + min_words, F.lit(True))
    runs = repeats.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(aligned))
    return (
        runs.groupBy("doc_id", "first_doc", "shift", "run")
        .agg(F.min("start").alias("start_word"), (F.max("start") - F.min("start") + min_words).alias("n_words"))
        .select("doc_id", "start_word", "n_words", "first_doc", (F.col("start_word") - F.col("shift")).alias("first_word"))
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of 20 words or more and every passage that repeats an earlier one, with the place that stays.

    Rows of passages have no ``paragraph``; those of paragraphs have no ``start_word``.
    """
    docs = read_table(spark, tables_dir, "documents")
    return repeated_paragraphs(docs).unionByName(repeated_passages(docs), allowMissingColumns=True)

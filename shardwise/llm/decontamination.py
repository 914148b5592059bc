"""Benchmark decontamination: aligned windows, SimHash distance and weighted-shingle similarity, all in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.words import SPACE_PATTERN
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table

SHINGLE_WORDS = 5
FINGERPRINT_BITS = 64


def lowered_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), SPACE_PATTERN), "")


def shingle_hashes(words: Column) -> Column:
    """A hash of every run of five words, in order; null for fewer words."""
    last = F.size(words) - SHINGLE_WORDS

    def run(at: Column) -> Column:
        return F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE_WORDS)))

    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run))


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint whose bits are the majority of the hashes' bits; repeated shingles vote each time."""

    def with_bit(fingerprint: Column, bit: Column) -> Column:
        votes = F.aggregate(hashes, F.lit(0), lambda total, value: total + F.getbit(value, bit).cast("int") * 2 - 1)
        return fingerprint.bitwiseOR(F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)), F.lit(0).cast("long"), with_bit)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 20, broadcast_rows: int = 2_000_000) -> DataFrame:
    """``doc_id, item_id, start_word, similarity`` for every document that holds a benchmark item.

    A document is compared with an item in windows of the item's length in
    words. Only windows that line up a run of five words with the same run in
    the item are looked at, as others have no shingle in common there. Their
    SimHash must lie within ``radius`` bits of the item's; then the exact similarity decides: shared five-word
    shingles, repeats counted, over all of both. The best window of each document
    and item is returned. Letters' case and the kind of white space don't matter.

    At a similarity of 0.8 fingerprints differ in about 10 of 64 bits, and in
    more than 20 about once in 5,000 windows. The items' shingles go to every
    task while there are at most ``broadcast_rows``; more are joined by a shuffle.

    Items of fewer than five words, nulls among them, match nothing, and neither
    do such texts. Repeated items count once. Documents that share a ``doc_id``
    are reported under it together. Other columns are ignored; empty tables give
    an empty result.
    """
    texts = docs.select("doc_id", "text")
    items = materialize(
        benchmark.select("item_id", lowered_words(F.col("text")).alias("words"))
        .where(F.size("words") >= SHINGLE_WORDS)
        .distinct()
        .select(F.monotonically_increasing_id().alias("item"), "item_id", F.size("words").alias("n_words"), shingle_hashes(F.col("words")).alias("hashes")),
        "benchmark-items",
    )
    index = materialize(items.select("item", "n_words", F.posexplode("hashes").alias("offset", "hash")), "benchmark-shingles")
    lookup = F.broadcast(index) if index.count() <= broadcast_rows else index
    runs = texts.select("doc_id", lowered_words(F.col("text")).alias("words")).select("doc_id", F.posexplode(shingle_hashes(F.col("words"))).alias("at", "hash"))
    starts = materialize(
        runs.join(lookup, "hash").select("doc_id", "item", "n_words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct(),
        "window-starts",
    )
    whole = texts.select("doc_id", lowered_words(F.col("text")).alias("words")).join(starts, "doc_id")
    windows = materialize(
        whole.select("doc_id", "item", "start", shingle_hashes(F.slice("words", F.col("start") + 1, F.col("n_words"))).alias("hashes")).where("hashes is not null"),
        "windows",
    )

    prints = items.select("item", simhash(F.col("hashes")).alias("item_print"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius
    near = windows.select("doc_id", "item", "start", simhash(F.col("hashes")).alias("print")).join(prints, "item").where(close).select("doc_id", "item", "start").distinct()

    counted = windows.join(near, ["doc_id", "item", "start"]).select("doc_id", "item", "start", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    counted = counted.groupBy("doc_id", "item", "start", "n", "hash").agg(F.count(F.lit(1)).alias("here"))
    expected = index.groupBy("item", "hash").agg(F.count(F.lit(1)).alias("there"))
    shared = counted.join(expected, ["item", "hash"]).groupBy("doc_id", "item", "start", "n").agg(F.sum(F.least("here", "there")).alias("both"))
    scored = shared.join(items.select("item", "item_id", F.size("hashes").alias("m")), "item")
    scored = scored.withColumn("similarity", F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.start")).alias("start_word"), "best.similarity")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and the place."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

"""Ranked word search: terms from the rarest to the most frequent, with a limit on who may still enter.

Every document that holds one of an item's terms gets a running score for it. The
terms are added from the rarest on. Once all terms still to come cannot lift a new
document to the k-th best score so far, no more documents get one; those that have
one and can still reach that score are then updated with all terms left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.session import fresh_path
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z is lower-cased.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TERM_BYTES = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def terms_of(text: str | None) -> list[bytes]:
    """The search terms of a text, with repeats; none for a null."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        terms = batch["text"].map(lambda text: list(set(terms_of(text))))
        yield pd.DataFrame({"item": batch["item"], "term": terms}).explode("term").dropna()


def _matches(ids: dict[bytes, int]):
    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                terms = terms_of(text)
                lengths.append(len(terms))
                found.append(Counter(ids[term] for term in terms if term in ids))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64").array,
                "length": lengths,
                "terms": [list(counts) for counts in found],
                "counts": [list(counts.values()) for counts in found],
            })

    return matches


def _best(scores: DataFrame, k: int, *ties: str) -> DataFrame:
    """The ``k`` best scores of each item with their ``rank``; each task passes on at most ``k`` rows an item."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), *ties)
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(texts: DataFrame, item_terms: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents, as ``item, rank, doc_id, score``, for items whose terms fit into the memory of a task."""
    terms = materialize(item_terms.select("term").distinct().withColumn("id", F.monotonically_increasing_id()), "terms")
    ids = {bytes(row.term): row.id for row in terms.toLocalIterator()}
    found = texts.mapInPandas(_matches(ids), "doc_id long, length long, terms array<long>, counts array<long>")
    found = materialize(found.withColumn("doc", F.monotonically_increasing_id()), "term-matches")
    n_docs, n_terms = found.agg(F.count(F.when(F.col("length") > 0, 1)), F.coalesce(F.sum("length"), F.lit(0))).first()

    gain = F.expr(f"(1000000000 * count) div (1000 * count + 8 * (100 - 90 + (90 * length * {n_docs}L) div {max(1, n_terms)}L))")
    postings = found.select("doc", "length", F.explode(F.arrays_zip(F.col("terms").alias("id"), F.col("counts").alias("count"))).alias("match"))
    postings = postings.select("doc", "match.id", "length", "match.count").select("doc", "id", gain.alias("gain"))
    holders = postings.groupBy("id").agg(F.count("*").alias("holders"), F.max("gain").alias("most"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("holders") + 1)))
    # Terms of one step are held by about as many documents, those of the next by up to eight times as many.
    weights = materialize(holders.select("id", weight.alias("weight"), "most", F.floor(F.log2("holders") / 3).cast("int").alias("step")), "term-weights")
    path = fresh_path(texts.sparkSession, "postings")
    postings.join(weights.select("id", "step", "weight"), "id").select("doc", "id", (F.col("gain") * F.col("weight")).alias("gain"), "step").write.partitionBy("step").parquet(path)
    postings = texts.sparkSession.read.schema("doc long, id long, gain long, step int").parquet(path)
    wanted = item_terms.join(terms, "term").join(weights, "id")
    wanted = materialize(wanted.select("item", "id", "step", (F.col("weight") * F.col("most")).alias("most")), "item-terms")

    entering = wanted.select("item").distinct()
    scores, done = None, []
    for (step,) in wanted.select("step").distinct().orderBy("step").collect():
        gains = postings.where(F.col("step") == step).join(wanted.where(F.col("step") == step).join(entering, "item").select("item", "id"), "id")
        gains = gains.select("item", "doc", F.col("gain").alias("score"))
        gains = gains if scores is None else gains.union(scores)
        scores = materialize(gains.groupBy("item", "doc").agg(F.sum("score").alias("score")), "running-scores")
        bars = _best(scores, k, "doc").where(F.col("rank") == k).select("item", F.col("score").alias("bar"))
        to_come = wanted.where(F.col("step") > step).groupBy("item").agg(F.sum("most").alias("to_come"))
        state = entering.join(bars, "item", "left").join(to_come, "item", "left")
        state = materialize(state.select("item", F.coalesce("bar", F.lit(0)).alias("bar"), F.coalesce("to_come", F.lit(0)).alias("to_come")), "bars")
        closed = state.where("to_come < bar or to_come = 0")
        # Later terms can still lift these documents to the k-th best score.
        done.append(scores.join(closed, "item").where("score + to_come >= bar").select("item", "doc", "score", F.lit(step).alias("step")))
        entering = state.join(closed, "item", "left_anti").select("item")
        scores = scores.join(entering, "item")
    if not done:
        return terms.sparkSession.createDataFrame([], "item long, rank int, doc_id long, score long")
    survivors = done[0]
    for more in done[1:]:
        survivors = survivors.union(more)
    survivors = materialize(survivors, "survivors")
    held = postings.join(survivors.select("doc").distinct(), "doc", "left_semi")
    later = survivors.select("item", "doc", F.col("step").alias("reached")).join(held, "doc").where("step > reached")
    later = later.join(wanted.select("item", "id"), ["item", "id"]).select("item", "doc", F.col("gain").alias("score"))
    whole = survivors.select("item", "doc", "score").union(later).groupBy("item", "doc").agg(F.sum("score").alias("score")).where("score > 0")
    return _best(whole.join(found.select("doc", "doc_id"), "doc"), k, "doc_id", "doc").select("item", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, terms_at_once: int = 500_000) -> DataFrame:
    """The ``k`` best documents for the words of each item: ``item_id, rank, doc_id, score``.

    A term that few documents hold weighs more, ``floor(1000 ln((2N + 2) / (2 df + 1)))``,
    and counts less with each repeat and in longer documents. All sums are integers,
    so results do not depend on their order. Equal scores rank by ascending ``doc_id``.
    Items come in blocks of about ``terms_at_once`` terms; each block takes a pass over
    the texts.

    A text without terms (null, empty, only punctuation) finds nothing and is never
    found. Rows that repeat an ``item_id``, or have none, are searched together with the
    terms of all. Rows that repeat a ``doc_id`` are documents of their own; one without
    an id ranks before others of its score. Other columns are ignored; without items or
    documents there are no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    numbers = materialize(items.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    named = items.select(F.col("item_id").alias("id"), F.col("text").cast("string").alias("text")).join(numbers, F.expr("id <=> item_id"))
    terms = materialize(named.select("item", "text").mapInPandas(_item_terms, "item long, term binary").distinct(), "item-terms")
    blocks = max(1, -(-terms.count() // terms_at_once))
    found = None
    for block in range(blocks):
        part = _search(texts, terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k)
        found = part if found is None else found.union(part)
    return found.join(numbers, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, out of the whole ``documents`` table."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

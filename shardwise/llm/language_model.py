"""Language-model scores from a hierarchical Pitman-Yor process.

Every token is drawn in the restaurant of its context, the word right before it
(a text starts after the end of another). All context restaurants share one
parent, whose own base is uniform over the known words and one unknown. Gibbs
sweeps seat the tokens of each pair of words at tables, and tables are the
parent's customers; probabilities are averaged over several seatings.

Pairs, words and contexts are distributed tables, and a sweep joins them: each pair
is seated with the table totals of the sweep before. A pair that occurs once always
has one table, so only the others take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.words import ODD, WordHashes, mixed, words_of
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table

END = np.uint64(xxhash.xxh3_64_intdigest(b" "))


@dataclass(frozen=True)
class Settings:
    """Discounts and strengths of the restaurants, and how many seatings are drawn and how often.

    Without ``contexts`` all tokens sit in one restaurant.
    """

    discount: float = 0.8
    strength: float = 10.0
    root_discount: float = 0.5
    root_strength: float = 1.0
    sweeps: int = 3
    draws: int = 3
    contexts: bool = True

    def each(self, name: str) -> list[str]:
        """The columns of a value that every seating has."""
        return [f"{name}_{draw}" for draw in range(self.draws)]


@dataclass(frozen=True)
class LanguageModel:
    """Tables of the seated ``pairs``, and of ``words`` and ``contexts`` with their weights in each seating.

    ``unknown`` is the parent's probability of an unknown word in each seating.
    """

    pairs: DataFrame
    words: DataFrame
    contexts: DataFrame
    unknown: list[float]
    n_words: int
    n_tokens: int
    settings: Settings


def token_stream(texts: list[str | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by the end token, and the start of each text."""
    lines = [hashes.of(words_of(text)) for text in texts]
    starts = np.cumsum([0] + [len(line) + 1 for line in lines[:-1]])
    return np.concatenate([part for line in lines for part in (line, [END])]).astype(np.uint64), starts


def contexts_before(tokens: np.ndarray, settings: Settings) -> np.ndarray:
    """The token before each one; the first of a text follows the end token."""
    return np.append(END, tokens[:-1]) if settings.contexts else np.zeros(len(tokens), np.uint64)


def pair_counts(texts: DataFrame, settings: Settings) -> DataFrame:
    """``context, word, n`` over all tokens of the ``text`` column, added up in each task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for part in (batch[at : at + 2500] for batch in batches for at in range(0, len(batch), 2500)):
            tokens, _ = token_stream(part["text"].tolist(), hashes)
            context = contexts_before(tokens, settings)
            _, first, n = np.unique(mixed(tokens + context * ODD), return_index=True, return_counts=True)
            yield pd.DataFrame({"context": context[first].view(np.int64), "word": tokens[first].view(np.int64), "n": n})

    counts = texts.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "context long, word long, n long")
    return counts.groupBy("context", "word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, keys: np.ndarray) -> np.ndarray:
    """Tables that ``customers`` of one dish take when a new table has the weight ``new_table``.

    Customers sit down one by one; after the 32nd, in groups of a thirty-second
    of those seated, so the work grows with the logarithm of their number.
    ``keys`` fix the random numbers.
    """
    tables, seated = np.ones(len(customers)), np.ones(len(customers))
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        n, t, new = seated[waiting], tables[waiting], new_table[waiting]
        group = np.minimum(np.maximum(1, n // 32), customers[waiting] - n)
        keys[waiting] = mixed(keys[waiting] + ODD)
        chance = (keys[waiting] >> np.uint64(11)) / 2.0**53
        tables[waiting] = np.minimum(t + np.floor(group * new / (new + n - discount * t) + chance), n + group)
        seated[waiting] = n + group
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


def _seated(rows: DataFrame, customers: list[str], weights: list[str], tables: list[str], keys: list[str], discount: float, salt: int) -> DataFrame:
    """``rows`` with new ``tables`` for the customers and new-table weights of each seating; the weights go."""
    kept = [name for name in rows.columns if name not in (*weights, *tables)]

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = np.zeros(len(batch), np.uint64)
            for key in keys:
                place = place * ODD + batch[key].to_numpy(np.int64).view(np.uint64)
            out = batch[kept].copy()
            for draw, (n, weight, name) in enumerate(zip(customers, weights, tables)):
                drawn = seat(batch[n].to_numpy(float), batch[weight].to_numpy(float), discount, mixed(place + np.uint64(1000 * salt + draw)))
                out[name] = drawn.astype(np.int64)
            yield out

    types = dict(rows.dtypes)
    return rows.mapInPandas(sample, ", ".join([f"{name} {types[name]}" for name in kept] + [f"{name} long" for name in tables]))


def _with_tables(totals: DataFrame, repeated: DataFrame, key: str, settings: Settings) -> DataFrame:
    """``totals`` with the tables of all pairs of each ``key``; pairs that occur once have one each."""
    more = repeated.groupBy(key).agg(*(F.sum(F.col(tables) - 1).alias(tables) for tables in settings.each("tables")))
    return totals.join(more, key, "left").select(
        *totals.columns, *((F.col("n_pairs") + F.coalesce(tables, F.lit(0))).alias(tables) for tables in settings.each("tables"))
    )


def learn(training: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Seat all tokens of the ``text`` column; null texts count as empty."""
    each = settings.each
    pairs = materialize(pair_counts(training, settings), "word-pairs")
    sums = [F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_pairs")]
    word_totals = materialize(pairs.groupBy("word").agg(*sums), "word-totals")
    context_totals = materialize(pairs.groupBy("context").agg(*sums), "context-totals")
    n_words, n_tokens = word_totals.agg(F.count("word"), F.coalesce(F.sum("n"), F.lit(0))).first()
    repeated = pairs.where("n > 1").select("*", *(F.lit(1).cast("long").alias(tables) for tables in each("tables")))
    roots = [n_words] * settings.draws
    for sweep in range(settings.sweeps + 1):
        new_root = [(settings.root_strength + settings.root_discount * root) / (n_words + 1) for root in roots]
        words = _with_tables(word_totals, repeated, "word", settings).select("*", *(F.lit(new).alias(name) for new, name in zip(new_root, each("new"))))
        words = materialize(_seated(words, each("tables"), each("new"), each("roots"), ["word"], settings.root_discount, sweep), "word-tables")
        found = words.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in each("tables") + each("roots"))).first()
        tables, roots = found[: settings.draws], found[settings.draws :]
        new_root = [(settings.root_strength + settings.root_discount * root) / (n_words + 1) for root in roots]
        shared = [
            ((F.col(t) - settings.root_discount * F.col(r) + new) / (settings.root_strength + total)).alias(name)
            for t, r, new, total, name in zip(each("tables"), each("roots"), new_root, tables, each("shared"))
        ]
        words = words.select("word", F.col("n").alias("n_word"), *shared)
        contexts = _with_tables(context_totals, repeated, "context", settings).select(
            "context",
            F.col("n").alias("n_context"),
            *((settings.strength + settings.discount * F.col(t)).alias(name) for t, name in zip(each("tables"), each("open"))),
        )
        if sweep == settings.sweeps:
            break
        weights = [(F.col(opened) * F.col(base)).alias(name) for opened, base, name in zip(each("open"), each("shared"), each("new"))]
        waiting = repeated.select("context", "word", "n").join(words, "word").join(contexts, "context").select("context", "word", "n", *weights)
        repeated = materialize(_seated(waiting, ["n"] * settings.draws, each("new"), each("tables"), ["context", "word"], settings.discount, sweep), "seating")
    once = pairs.where("n = 1").select("*", *(F.lit(1).cast("long").alias(name) for name in each("tables")))
    unknown = [new / (settings.root_strength + total) for new, total in zip(new_root, tables)]
    return LanguageModel(once.union(repeated), words, materialize(contexts, "context-tables"), unknown, n_words, n_tokens, settings)


def pair_scores(asked: DataFrame, model: LanguageModel) -> DataFrame:
    """``context, word, n_word, base, score`` for pairs ``context, word``: log10 probabilities of the word without and with its context.

    ``n_word`` is null for a word that was not learned. A context that was not
    learned leaves the parent's probability.
    """
    settings = model.settings
    each = settings.each
    mean_tables = sum((F.col(name) for name in each("tables")), F.lit(0)) / settings.draws
    own = model.pairs.select("context", "word", (F.col("n") - settings.discount * mean_tables).alias("own"))
    rows = asked.join(own, ["context", "word"], "left").join(model.words, "word", "left").join(model.contexts, "context", "left")
    passed_on = sum(
        (
            F.coalesce(opened, F.lit(settings.strength)) * F.coalesce(shared, F.lit(float(unknown)))
            for opened, shared, unknown in zip(each("open"), each("shared"), model.unknown)
        ),
        F.lit(0.0),
    )
    probability = (F.coalesce("own", F.lit(0.0)) + passed_on / settings.draws) / (settings.strength + F.coalesce("n_context", F.lit(0)))
    base = (F.coalesce("n_word", F.lit(0)) + 1) / F.lit(float(model.n_tokens + model.n_words + 1))
    return rows.select("context", "word", "n_word", F.log10(base).alias("base"), F.log10(probability).alias("score"))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the whole text with its end,
    ``base_score`` that of a unigram model with add-one smoothing, and
    ``n_known`` the tokens that occur in the training texts. Words that do not
    share the probability of one unknown word.

    A null or empty text has only its end. Rows that repeat a ``doc_id`` are
    scored each, and null ids stay null. Other columns are ignored; an empty
    table gives an empty result. With nothing learned, every score is 0.
    """
    settings = model.settings

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for part in (batch[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
            tokens, starts = token_stream(part["text"].tolist(), hashes)
            context = contexts_before(tokens, settings)
            text = np.repeat(np.arange(len(part)), np.diff(np.append(starts, len(tokens))))
            _, first, times = np.unique(mixed(mixed(tokens + context * ODD) + text.astype(np.uint64)), return_index=True, return_counts=True)
            rows = part[["row", "doc_id"]].astype({"doc_id": "Int64"}).iloc[text[first]]
            yield rows.assign(context=context[first].view(np.int64), word=tokens[first].view(np.int64), times=times)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = texts.mapInPandas(split, "row long, doc_id long, context long, word long, times long")
    scores = materialize(pair_scores(pair_counts(docs, settings).select("context", "word"), model), "pair-scores")

    def total(value: Column) -> Column:
        return F.sum(F.col("times") * value)

    return (
        tokens.join(scores, ["context", "word"])
        .groupBy("row", "doc_id")
        .agg(
            F.sum("times").alias("n_tokens"),
            F.coalesce(F.sum(F.when(F.col("n_word") > 0, F.col("times"))), F.lit(0)).alias("n_known"),
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            total(F.col("base")).alias("base_score"),
            total(F.col("score")).alias("score"),
        )
        .drop("row")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, learn(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

"""Language identification by mixtures of character n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.sources.tables import read_table

UNDETERMINED = "und"
GRAM_BITS = 16
# Everything in ASCII but letters separates words; bytes of other characters stay.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def word_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes of the lower-cased words, each with a space on both sides; where each word starts."""
    line = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split())
    codes = np.frombuffer(b" " + line + b" ", np.uint8).astype(np.uint32)
    grams = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D) >> (32 - GRAM_BITS)
    return grams, np.concatenate([[0], np.flatnonzero(codes[1:-2] == 32)])


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all labelled texts; each task sums its own counts first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                grams, _ = word_grams(text)
                totals.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                totals[lang] += np.bincount(grams, minlength=1 << GRAM_BITS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    return rows.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Language names and the log-probability of every hashed gram in each.

    All labelled texts are counted. What reaches the driver is bounded: at most
    65,536 counts for each language.
    """
    counts = gram_counts(labelled).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(names)), smoothing)
    table[counts["gram"].to_numpy(int), np.searchsorted(names, counts["lang"])] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixture(words: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, float]:
    """Shares of the languages that make a text's words likeliest, and the log-likelihood.

    ``words`` has the log-likelihood of each word in each language. Each round of
    expectation-maximisation splits every word among the languages by how well
    they explain it, and takes the mean split as the new shares.
    """
    best = words.max(axis=1, keepdims=True)
    odds = np.exp(words - best)
    shares = np.full(words.shape[1], 1 / words.shape[1])
    for _ in range(rounds):
        split = odds * shares
        shares = (split / split.sum(axis=1, keepdims=True)).mean(axis=0)
    return shares, float(np.log(odds @ shares).sum() + best.sum())


def language_set(words: np.ndarray, penalty: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """The languages of a text by penalised likelihood, largest share first, and their shares.

    Languages join in the order of their shares among all; one stays only if it
    raises the log-likelihood by more than ``penalty`` times the log of the
    number of words.
    """
    shares, _ = mixture(words)
    order = np.argsort(-shares, kind="stable")
    best = (order[:1], np.ones(1), float(words[:, order[0]].sum()))
    for size in range(2, len(order) + 1):
        chosen = order[:size]
        within, likelihood = mixture(words[:, chosen])
        if likelihood - best[2] <= penalty * np.log(len(words) + 1):
            break
        best = (chosen, within, likelihood)
    place = np.argsort(-best[1], kind="stable")
    return best[0][place], best[1][place]


def identify_languages(docs: DataFrame, names: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (that language's share of the text) and ``languages`` (all found, largest first).

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0, and so is every text where no language was learned. Only ``text``
    is used; other columns pass through, and of their names those three may not
    be taken.
    """

    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not names or not has_letter(text):
                rows.append((UNDETERMINED, 0.0, []))
                continue
            grams, starts = word_grams(text)
            chosen, shares = language_set(np.add.reduceat(log_probabilities[grams], starts, axis=0).astype(np.float64))
            rows.append((names[chosen[0]], min(1.0, float(shares[0])), [names[i] for i in chosen]))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    found = F.pandas_udf(identify, "lang_pred string, score double, languages array<string>")
    return docs.withColumn("_found", found(F.col("text").cast("string"))).select(*docs.columns, "_found.*")


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    names, log_probabilities = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), names, log_probabilities).drop("text")

"""Phrases whose words occur together far more often than apart.

Tasks count phrases in a trie of word ids: below each first word lies a hash
container of the words that followed. A container that grows too large bursts into
one for each second word, and when a task holds too many phrases, whole subtrees
leave it as sorted runs, which Spark adds up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.llm.shared_keys import key_filter, passes
from shardwise.llm.words import WordHashes, mixed
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table

#: A piece of text ends at each of these; words end at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BYTES = bytes.maketrans(PIECE_ENDS + b"\t" + bytes(range(65, 91)), b"\n" * len(PIECE_ENDS) + b" " + bytes(range(97, 123)))
UNKNOWN_LANGUAGE = "und"
CHUNK_CHARS = 2_000_000
ID_BYTES = 8


def words_and_breaks(texts: list[str]) -> list[bytes]:
    """The lower-cased words of all texts with a line feed between pieces; some entries are empty."""
    joined = "\n".join(texts).encode("utf-8", "surrogatepass").translate(_BYTES)
    return joined.replace(b"\n", b" \n ").split(b" ")


def language_seed(lang: str) -> np.uint64:
    """A number for each language, other than the hash of a word spelled like its code."""
    return np.uint64(xxhash.xxh3_64_intdigest(lang, seed=1))


def word_ids(hashes: np.ndarray, lang: str) -> np.ndarray:
    """Ids of words in one language, from their hashes; never 0."""
    return np.maximum(mixed(hashes + language_seed(lang)), np.uint64(1))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of one language after the other, a few megabytes of text at a time."""
    for batch in batches:
        for at, part in batch.groupby(batch["text"].str.len().cumsum() // CHUNK_CHARS):
            for lang, texts in part.groupby("lang")["text"]:
                yield lang, words_and_breaks(texts.tolist())


def _count_words(most: int):
    def run(counts: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for lang, words in counts.items():
            words.pop(b"", None), words.pop(b"\n", None)
            ids = word_ids(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), lang)
            yield pd.DataFrame({"lang": lang, "id": ids.view(np.int64), "word": [w.decode("utf-8", "replace") for w in words], "count": list(words.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for lang, words in _chunks(batches):
            counts.setdefault(lang, Counter()).update(words)
            if sum(map(len, counts.values())) > most:
                yield from run(counts)
                counts.clear()
        yield from run(counts)

    return count


class PhraseTrie:
    """Counts of phrases: a hash container of following word ids below each first word.

    ``size`` is the number of different phrases. A container with more than
    ``burst`` of them becomes a node with a container for each second word.
    """

    def __init__(self, burst: int = 50_000):
        self.burst = burst
        self.size = 0
        self.containers: dict[int, dict[bytes, int]] = {}
        self.nodes: dict[int, dict[bytes, Counter]] = {}

    def add(self, phrases: np.ndarray) -> None:
        """Count the rows of word ids in ``phrases``, which all have the same length of two or more."""
        phrases = phrases[np.argsort(phrases[:, 0])]
        firsts = phrases[:, 0]
        starts = np.flatnonzero(np.diff(firsts, prepend=firsts[:1] + np.uint64(1)))
        following = np.ascontiguousarray(phrases[:, 1:]).view(f"V{ID_BYTES * (phrases.shape[1] - 1)}").ravel().tolist()
        for first, start, end in zip(firsts[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(firsts)]):
            if first in self.nodes:
                self._add_below(self.nodes[first], Counter(following[start:end]))
                continue
            container = self.containers.get(first)
            before = len(container or ())
            if end - start == 1:  # so it is with most words, for which a counter costs more than it saves
                container = {} if container is None else container
                container[following[start]] = container.get(following[start], 0) + 1
            elif isinstance(container, Counter):
                container.update(following[start:end])
            else:
                counts = Counter(following[start:end])
                for words, count in (container or {}).items():
                    counts[words] += count
                container = counts
            self.containers[first] = container
            self.size += len(container) - before
            if len(container) > self.burst:
                self.size -= len(container)
                self._add_below(self.nodes.setdefault(first, {}), self.containers.pop(first))

    def _add_below(self, node: dict[bytes, Counter], counts: dict[bytes, int]) -> None:
        for words, count in counts.items():
            container = node.setdefault(words[:ID_BYTES], Counter())
            self.size += words[ID_BYTES:] not in container
            container[words[ID_BYTES:]] += count

    def spill(self, keep: int) -> Iterator[pd.DataFrame]:
        """Take out whole subtrees, the largest first, until at most ``keep`` phrases are left: sorted runs of ``first, rest, count``."""
        sizes = {first: len(container) for first, container in self.containers.items()}
        sizes |= {first: sum(map(len, node.values())) for first, node in self.nodes.items()}
        firsts, rests, counts = [], [], []
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            if first in self.nodes:
                below = {second + rest: n for second, container in self.nodes.pop(first).items() for rest, n in container.items()}
            else:
                below = self.containers.pop(first)
            self.size -= len(below)
            run = sorted(below) if len(below) > 1 else below
            firsts += [first] * len(below)
            rests += run
            counts += map(below.__getitem__, run)
            if len(firsts) > 100_000:
                yield self._run(firsts, rests, counts)
                firsts, rests, counts = [], [], []
        yield self._run(firsts, rests, counts)

    @staticmethod
    def _run(firsts: list[int], rests: list[bytes], counts: list[int]) -> pd.DataFrame:
        return pd.DataFrame({"first": np.array(firsts, np.uint64).view(np.int64), "rest": pd.Series(rests, dtype=object), "count": np.array(counts, np.int64)})


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """One hash for each id and the one after it."""
    return mixed(mixed(ids[:-1]) + ids[1:])


def _count_phrases(lengths: tuple[int, ...], words: np.ndarray | None, pairs: np.ndarray | None, most: int):
    """Count phrases of the given lengths; those with a word or pair that the bitmaps know to be too rare are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, trie = WordHashes(), PhraseTrie()
        empty, end = hashes[b""], hashes[b"\n"]
        for lang, tokens in _chunks(batches):
            found = hashes.of(tokens)
            found = found[found != np.uint64(empty)]
            ids = np.where(found == np.uint64(end), np.uint64(0), word_ids(found, lang))
            usable = ids != 0
            if words is not None:
                usable &= passes(ids, words)
            joined = usable[:-1] & usable[1:]
            if pairs is not None:
                joined &= passes(pair_keys(ids), pairs)
            for length in lengths:
                whole = joined[: len(ids) - length + 1].copy()
                for step in range(1, length - 1):
                    whole &= joined[step : step + len(whole)]
                starts = np.flatnonzero(whole)
                if len(starts):
                    trie.add(np.column_stack([ids[starts + step] for step in range(length)]))
            if trie.size > most:
                yield from trie.spill(most // 2)
        yield from trie.spill(0)

    return count


def _pair_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = np.frombuffer(b"".join(map(bytes, batch["phrase"])), np.uint64).reshape(-1, 2)
        yield pd.DataFrame({"key": mixed(mixed(ids[:, 0]) + ids[:, 1]).view(np.int64)})


def collocations(
    docs: DataFrame, longest: int = 4, min_count: int = 30, best: int = 2000, absorbed_percent: int = 80, phrases_at_once: int = 1_000_000
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is a run of 2 to ``longest`` words inside a piece of text that occurs
    ``a >= min_count`` times. It is cut where its parts, which occur ``l`` and ``r``
    times, hold together least; ``score`` is two million times ``a / (l + r)`` there,
    rounded down, and ``n`` the number of all words of the language. A phrase inside a
    longer one that accounts for ``absorbed_percent`` of its occurrences is left out.

    Documents without a language count as ``und``, null texts as empty; repeated rows
    count each time. Other columns are ignored; no rows give no rows. A task keeps
    about ``phrases_at_once`` phrases in memory.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text")).where("text <> ''")
    words = texts.mapInPandas(_count_words(phrases_at_once), "lang string, id long, word string, count long")
    words = materialize(words.groupBy("lang", "id", "word").agg(F.sum("count").alias("count")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = words.where(F.col("count") >= min_count)
    known_words = key_filter(frequent, "id")

    def counted(lengths: tuple[int, ...], pairs: np.ndarray | None) -> DataFrame:
        runs = texts.mapInPandas(_count_phrases(lengths, known_words, pairs, phrases_at_once), "first long, rest binary, count long")
        sums = runs.groupBy("first", "rest").agg(F.sum("count").alias("a")).where(F.col("a") >= min_count)
        return materialize(sums.select("first", as_bytes("first", "rest").alias("phrase"), "a"), "phrase-counts")

    def as_bytes(first: str, *rest: str):
        # Ids are little-endian in the trie, so their hexadecimal bytes turn round.
        digits = F.lpad(F.hex(first), 16, "0")
        return F.concat(F.unhex(F.concat(*(F.substring(digits, at, 2) for at in range(15, 0, -2)))), *rest)

    phrases = counted((2,), None)
    if longest > 2:
        pairs = materialize(phrases.select("phrase").mapInPandas(_pair_keys, "key long"), "pair-keys")
        phrases = phrases.union(counted(tuple(range(3, longest + 1)), key_filter(pairs, "key")))

    length = (F.length("phrase") / ID_BYTES).cast("int")
    counts = phrases.select("phrase", "a").union(frequent.select(as_bytes("id").alias("phrase"), F.col("count").alias("a")))
    left, right = (counts.select(F.col("phrase").alias(part), F.col("a").alias(count)) for part, count in (("head", "l"), ("tail", "r")))
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("phrase", "a", "k", F.expr(f"substring(phrase, 1, {ID_BYTES} * k)").alias("head"), F.expr(f"substring(phrase, {ID_BYTES} * k + 1)").alias("tail"))
    score = F.expr("(cast(a as decimal(25, 0)) * 2000000) div cast(l + r as decimal(25, 0))")
    weakest = cuts.join(left, "head").join(right, "tail").groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(length > 2).select("phrase", "a", length.alias("words"), F.explode(F.sequence(F.lit(2), length - 1)).alias("size"))
    inner = inner.select("phrase", "a", "size", F.explode(F.expr("sequence(0, words - size)")).alias("at"))
    inner = inner.groupBy(F.expr(f"substring(phrase, {ID_BYTES} * at + 1, {ID_BYTES} * size)").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(inner, "phrase", "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
    kept = materialize(kept.select("phrase", "a", "cut.*"), "kept-phrases")

    spelled = kept.select("phrase", F.posexplode(F.expr(f"transform(sequence(1, length(phrase), {ID_BYTES}), at -> substring(phrase, at, {ID_BYTES}))")).alias("at", "word_id"))
    names = frequent.select(as_bytes("id").alias("word_id"), "lang", "word")
    spelled = spelled.join(names, "word_id").groupBy("phrase").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = kept.join(spelled, "phrase").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the whole ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))

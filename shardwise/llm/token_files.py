"""Token ids in files of directly addressable codes.

Each id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every
id, and a bitmap says which ids go on in level 1, and so forth; leading zero
chunks are never stored. A directory holds the number of set bits before every
512th bit, so the place of an id in the next level is one look-up and one short
count away, and any token can be read without decoding its neighbours.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.session import fresh_path
from shardwise.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
DIRECTORY_STEP = 512
# ASCII marks that end words; those that a special token's name ends in are left out.
MARKS = b"!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
FILE_COLUMNS = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, chunks array<binary>, marks array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The levels of an array of ids: chunks, continuation bitmaps and rank directories."""
    chunks, marks, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & 255).astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        if not more.any():
            return chunks, marks, ranks
        marks.append(np.packbits(more, bitorder="little").tobytes())
        before = np.concatenate([[0], np.add.reduceat(more.astype(np.uint32), np.arange(0, len(more), DIRECTORY_STEP))[:-1]])
        ranks.append(np.cumsum(before).astype("<u4").tobytes())
        rest = rest[more]


def unpack(chunks: list[bytes], marks: list[bytes]) -> np.ndarray:
    """All ids of a packed array."""
    ids = np.frombuffer(chunks[-1], np.uint8).astype(np.uint32)
    for level in range(len(marks) - 1, -1, -1):
        upper, ids = ids, np.frombuffer(chunks[level], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(marks[level], np.uint8), count=len(ids), bitorder="little").astype(bool)
        ids[more] |= upper << 8
    return ids


def token_at(chunks: list[bytes], marks: list[bytes], ranks: list[bytes], place: int) -> int:
    """The id at one place of a packed array, read without decoding others."""
    value, shift = 0, 0
    for level, chunk in enumerate(chunks):
        value |= chunk[place] << shift
        if level == len(marks) or not marks[level][place >> 3] >> (place & 7) & 1:
            break
        block = place // DIRECTORY_STEP
        before = int.from_bytes(marks[level][block * DIRECTORY_STEP // 8 : place // 8 + 1], "little")
        before &= (1 << (place - block * DIRECTORY_STEP)) - 1
        place = int.from_bytes(ranks[level][4 * block : 4 * block + 4], "little") + before.bit_count()
        shift += 8
    return value


class WordIds:
    """Token ids of words as little-endian bytes, for texts that repeat most of their words.

    The vocabulary never joins characters across white space, so a text's ids
    are those of its words in order. New words of a batch are encoded in one
    call. The first ``remember`` words stay for later batches.
    """

    def __init__(self, vocabulary: str, remember: int = 600_000):
        from tokenizers import Tokenizer

        self.known: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.remember = remember
        tokens = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(tokens.values()) + 1, bool)
        self.closes_word[[i for token, i in tokens.items() if token.endswith("</w>")]] = True

    def _store(self, words: list[bytes], ids: list[int], cuts: np.ndarray) -> None:
        codes, cuts = np.array(ids, "<u4").tobytes(), (4 * cuts).tolist()
        self.known.update(zip(words, map(codes.__getitem__, map(slice, cuts, cuts[1:]))))

    def _learn_letters(self, words: list[bytes]) -> bool:
        """Learn words of letters alone, which end where a token closes a word; false if any is more than one word to the tokenizer."""
        encoded = self.tokenizer.encode_batch_fast([b" ".join(words).decode("utf-8")], add_special_tokens=False)[0]
        ends = np.flatnonzero(self.closes_word[np.array(encoded.ids, np.int64)]) + 1
        if len(ends) == len(words):
            self._store(words, encoded.ids, np.concatenate([[0], ends]))
        return len(ends) == len(words)

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode("utf-8") for word in words]
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        word_starts = np.cumsum([0] + [len(text) + 1 for text in texts])
        id_starts = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded.ids))
        self._store(words, encoded.ids, np.searchsorted(id_starts, word_starts))

    def _learn_new(self, new: set[bytes]) -> None:
        """Learn words by their parts: letters, and the marks after them, which never share a token with letters."""
        letters, others, marked = set(), set(), []
        for word in new:
            stem = word.rstrip(MARKS)
            if not stem.decode("utf-8").lower().isalpha():  # a capital dotted I becomes a letter and a mark
                others.add(word)
            elif len(stem) == len(word):
                letters.add(word)
            else:
                marked.append((word, stem, word[len(stem) :]))
        letters.update(stem for _, stem, _ in marked if stem not in self.known)
        others.update(marks for _, _, marks in marked if marks not in self.known)
        if not self._learn_letters(list(letters)):
            others |= letters
        self._learn(list(others))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, stem, marks in marked)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null."""
        lines = [text.encode("utf-8").split() if text else [] for text in texts]
        self._learn_new(set().union(*lines).difference(self.known))
        found = [b"".join(map(self.known.__getitem__, line)) for line in lines]
        while len(self.known) > self.remember:
            self.known.popitem()
        return found


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The words that a Python worker has met, kept between its tasks."""
    return WordIds(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode whole texts and write their ids to ``path`` in ascending ``doc_id`` order.

    ``vocabulary`` is the content of a tokenizer file that drops white space;
    ``end_id`` closes every document. Texts are dealt by ranges of ``doc_id``
    once, then each task sorts, encodes and writes its own range. A null text
    has only the end id, a null ``doc_id`` comes first, and rows that repeat a
    ``doc_id`` follow each other. Other columns are not written.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, shard, start = word_ids(vocabulary), TaskContext.get().partitionId(), 0
        for part in (batch[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
            rows = []
            for doc_id, encoded in zip(part["doc_id"], words.encode(part["text"].tolist())):
                ids = np.frombuffer(encoded + end, "<u4")
                rows.append((doc_id, shard, start, len(ids), *pack(ids)))
                start += len(ids)
            yield pd.DataFrame(rows, columns=["doc_id", "shard", "start_in_shard", "n_tokens", "chunks", "marks", "ranks"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, FILE_COLUMNS).write.mode("errorifexists").parquet(path)


def token_directory(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``, the number of ids before each document in the whole corpus.

    Only one total per shard is summed across shards and sent to all tasks.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return files.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("start_in_shard"))


def token_checksums(directory: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [unpack(chunks, marks) for chunks, marks in zip(batch["chunks"], batch["marks"])]
            batch["n_tokens"] = [len(x) for x in ids]
            batch["ids_crc32"] = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            yield batch[["doc_id", "start", "n_tokens", "ids_crc32"]].astype({"doc_id": "Int64"})

    columns = directory.select("doc_id", "start", "chunks", "marks")
    return columns.mapInPandas(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_checksums(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Write token files for ``docs`` under the shared output folder and return what reading them back gives."""
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    path = fresh_path(spark, "token-files")
    write_token_files(docs, path, vocabulary, end_id)
    return token_checksums(token_directory(spark, path))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    return encoded_checksums(read_table(spark, tables_dir, "documents"))

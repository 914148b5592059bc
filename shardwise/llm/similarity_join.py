"""Documents with similar word shingles, joined on signatures of partitions of the shingles.

Two sets whose Jaccard similarity reaches the threshold differ in few shingles for
their size. Shingles are dealt to groups of parts by their hash, and there are more
groups than the differences can fill: in some group so few parts differ that one of
its listed choices of parts holds the same shingles in both sets. Each choice gives a
signature, so similar sets always share one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.components import connected_components, merged_components
from shardwise.llm.shared_keys import key_filter, passes
from shardwise.llm.words import ODD, WordHashes, mixed, text_shingles, words_of
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table


PARITY_BITS = 1024


@dataclass(frozen=True)
class Partitioning:
    """How sets are cut into signatures.

    A group has ``parts`` parts, and all choices of ``parts - differing`` of them are
    listed. Sets are compared within a band of sizes, whose ends are ``band_growth``
    apart; a set also joins the next band if a set there may be similar to it.
    """

    parts: int = 3
    differing: int = 1
    band_growth: float = 1.5

    @property
    def choices(self) -> np.ndarray:
        return np.array(list(combinations(range(self.parts), self.parts - self.differing)))


@cache
def band_starts(growth: float) -> np.ndarray:
    """The smallest set size of each band."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * growth)))
    return np.array(starts)


def _choice_signatures(values: np.ndarray, groups: int, needed: int, name: np.uint64, how: Partitioning) -> tuple[np.ndarray, bool]:
    """Signatures of sorted ``values`` from as many groups as it takes to have ``needed`` full enough ones, and whether there were as many.

    A group is full enough if every choice of its parts holds something: an equal
    choice without shingles would tell nothing, so it gives no signature.
    """
    part = ((values >> np.uint64(32)) * np.uint64(groups * how.parts) >> np.uint64(32)).astype(np.int64)
    sizes = np.bincount(part, minlength=groups * how.parts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values))])
    content = np.diff(sums[np.concatenate([[0], np.cumsum(sizes)])]).reshape(groups, how.parts)
    filled = sizes.reshape(groups, how.parts) > 0
    full = np.cumsum(filled.sum(axis=1) > how.differing)
    used = int(np.searchsorted(full, needed)) + 1
    chosen = content[:used][:, how.choices].sum(axis=2)
    names = np.arange(chosen.size, dtype=np.uint64).reshape(chosen.shape) + name
    return mixed(chosen * ODD + mixed(names))[filled[:used][:, how.choices].any(axis=2)], used <= groups


def set_signatures(shingles: np.ndarray, percent: int, how: Partitioning = Partitioning()) -> np.ndarray:
    """Signatures of a set of sorted 64-bit shingles; sets of a similarity of ``percent`` or more that are not equal share one.

    Where too many parts are empty to be sure of that, the set is dealt out again by
    other hashes. Of two similar sets, the one with fewer deals finds the other in its
    last one.
    """
    if not 80 <= percent <= 100:
        raise ValueError("signatures are made for similarities from 80 to 100 percent")
    starts, size = band_starts(how.band_growth), len(shingles)
    largest = size * 100 // percent
    found = []
    for band in range(*np.searchsorted(starts, [size, largest], side="right") - [1, 0]):
        top = int(starts[band + 1]) - 1
        differences = (size + min(top, largest)) * (100 - percent) // (100 + percent)
        if not differences:
            continue  # only equal sets are as similar
        if starts[band] * percent <= 200 * (how.differing + 1):
            found.append(mixed(shingles + np.uint64(band)))  # too small to cut: every shingle is a signature
            continue
        groups = 2 * top * (100 - percent) // (100 + percent) // (how.differing + 1) + 1
        deal, enough, values = 0, False, shingles
        while not enough:
            name = np.uint64((band << 48) + (deal << 40))
            more, enough = _choice_signatures(values, groups + groups // 16, differences // (how.differing + 1) + 1, name, how)
            found.append(more)
            deal += 1
            values = np.sort(mixed(shingles + np.uint64(deal)))
    return np.concatenate(found) if found else shingles[:0]


def _shingle_sets(texts: Iterable[str | None], width: int, hashes: WordHashes) -> list[np.ndarray]:
    return [np.unique(runs) for runs in text_shingles([hashes.of(words_of(text)) for text in texts], width)]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit. Two sets differ in at least as many shingles as their bitmaps in bits."""
    flips = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def may_be_similar(one: str, other: str, percent: int) -> Column:
    """False for rows (``size, parity``) whose sets surely differ too much; true for all similar ones."""
    bits = sum((F.bit_count(F.col(f"{one}.parity")[i].bitwiseXOR(F.col(f"{other}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return bits * (100 + percent) <= (F.col(f"{one}.size") + F.col(f"{other}.size")) * (100 - percent)


def _mark(width: int, percent: int, how: Partitioning):
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for part in (batch[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
            sets = _shingle_sets(part["text"], width, hashes)
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"].astype("Int64").array,
                    "n_shingles": [len(one) for one in sets],
                    "set_hash": [xxhash.xxh3_128_digest(one.tobytes()) if len(one) else None for one in sets],
                    "parity": [parity_bits(one) for one in sets],
                    "signatures": [set_signatures(one, percent, how).view(np.int64) if len(one) else None for one in sets],
                }
            )

    return mark


def _shared(found: np.ndarray):
    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.concatenate([np.zeros(0, np.int64), *batch["signatures"]])
            owners = np.repeat(batch["node"].to_numpy(), batch["signatures"].map(len))
            keep = passes(keys.view(np.uint64), found)
            yield pd.DataFrame({"node": owners[keep], "signature": keys[keep]})

    return shared


def _wanted(width: int, found: np.ndarray | None):
    """The texts of documents that the bitmap of ids lets through, with the hash of their shingle sets."""

    def wanted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            if found is not None:
                batch = batch[passes(batch["doc_id"].to_numpy(np.int64).view(np.uint64), found)]
            if len(batch):
                yield batch.assign(set_hash=[xxhash.xxh3_128_digest(one.tobytes()) for one in _shingle_sets(batch["text"], width, hashes)])

    return wanted


def _compare(width: int, percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()

        @lru_cache(maxsize=64)
        def shingles(text: str) -> np.ndarray:
            return _shingle_sets([text], width, hashes)[0]

        for batch in batches:
            linked = []
            for one, other in zip(map(shingles, batch["text_a"]), map(shingles, batch["text_b"])):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[linked, ["a", "b"]]

    return compare


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, how: Partitioning = Partitioning()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked when 100 times the intersection of their shingle sets is
    at least ``percent`` times the union. Equal sets stand behind one of them. Sets
    that share a signature are compared whole, unless their parity bitmaps rule the
    pair out: first each with one set of those that
    share it, then, where that leaves sets apart, the ones outside the largest
    component with all others, a few at a time while components still grow.

    A text without words (null, empty or blank) has no shingles and is linked with
    nothing; one with fewer words than ``width`` has one shingle. Rows that repeat an
    id are each judged by their own text. Rows without an id come back with a null
    component and link nothing. Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_hash binary, parity array<long>, signatures array<long>"
    marks = materialize(texts.mapInPandas(_mark(width, percent, how), schema).withColumn("node", F.monotonically_increasing_id()), "set-signatures")
    named = marks.where("doc_id is not null and n_shingles > 0")
    first = F.min(F.struct("doc_id", "node")).alias("first")
    sets = materialize(named.groupBy("set_hash").agg(first, F.max("n_shingles").alias("size")).select("set_hash", "first.*", "size"), "sets")

    signed = named.select("node", F.explode("signatures").alias("signature"))
    # Forty bits tell nearly all signatures apart and are less to shuffle; buckets go by whole ones.
    short = F.col("signature").bitwiseAND(F.lit((1 << 40) - 1)).alias("short")
    twice = materialize(signed.groupBy(short).count().where("count > 1").select("short"), "shared-signatures")
    found = key_filter(twice, "short")
    if found is None:
        signed = signed.join(twice, short == twice.short, "left_semi")
    else:
        signed = named.select("node", "signatures").mapInPandas(_shared(found), "node long, signature long")
    members = materialize(signed.join(sets.select("node", "size"), "node"), "signature-members")
    buckets = members.groupBy("signature").agg(
        F.min(F.struct("node", "size")).alias("pivot"),
        F.max("node").alias("last"),
        F.count("*").alias("members"),
        *(F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"all{salt}") for salt in (0, 1)),
    ).where("pivot.node < last")
    # Sets that share one signature mostly share many: one bucket of the same members is enough.
    buckets = buckets.groupBy("pivot", "last", "members", "all0", "all1").agg(F.min("signature").alias("signature"))
    members = materialize(members.join(buckets.select("signature", "pivot"), "signature"), "signature-members")
    wanted = materialize(sets.join(members.select("node").distinct(), "node", "left_semi").join(marks.select("node", "parity"), "node"), "compared-sets")
    own = texts.where("doc_id is not null").mapInPandas(_wanted(width, key_filter(wanted, "doc_id")), "doc_id long, text string, set_hash binary")
    content = materialize(own.join(wanted.select("doc_id", "set_hash", "node"), ["doc_id", "set_hash"]).dropDuplicates(["doc_id", "set_hash"]).select("node", "text"), "compared-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = (content.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")) for end in "ab")
        return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInPandas(_compare(width, percent), "a long, b long")

    def alike(one: str, other: str):
        return 100 * F.least(one, other) >= percent * F.greatest(one, other)

    firsts = members.where("node <> pivot.node").where(alike("size", "pivot.size"))
    firsts = firsts.select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct()
    p, o = wanted.alias("p"), wanted.alias("o")
    firsts = firsts.join(p, F.col("a") == F.col("p.node")).join(o, (F.col("b") == F.col("o.node")) & may_be_similar("p", "o", percent))
    tried = materialize(firsts.select("a", "b"), "pairs")
    groups = materialize(connected_components(linked(tried)), "groups")
    pivots, complete = 1, False
    while not complete:
        labelled = members.select("signature", "node", "size").join(groups, members.node == groups.id, "left")
        labelled = materialize(labelled.select("signature", "node", "size", F.coalesce("component", "node").alias("label")), "labelled")
        apart = labelled.groupBy("signature", "label").count().groupBy("signature")
        apart = apart.agg(F.max_by("label", "count").alias("main"), (F.sum("count") - F.max("count")).alias("outside"), F.sum("count").alias("members"))
        apart = materialize(apart.where("outside > 0 and members > 2"), "open-buckets")
        most = apart.agg(F.max("outside")).first()[0]
        if most is None:
            break
        pivots *= 8 if pivots == 1 else 512  # a few join large families; then hardly any pairs are left to compare
        complete = pivots >= most
        around = materialize(labelled.join(apart, "signature").join(wanted.select("node", "parity"), "node"), "open-members")
        one_in = F.ceil(F.col("outside") / F.lit(pivots))
        chosen = around.where((F.col("label") != F.col("main")) & (F.pmod(F.xxhash64("node", F.lit(pivots)), one_in) == 0))
        p, o = chosen.alias("p"), around.alias("o")
        pairs = p.join(o, (F.col("p.signature") == F.col("o.signature")) & (F.col("p.label") != F.col("o.label")) & alike("p.size", "o.size") & may_be_similar("p", "o", percent))
        pairs = pairs.select(F.least("p.node", "o.node").alias("a"), F.greatest("p.node", "o.node").alias("b")).distinct()
        fresh = materialize(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = tried.union(fresh)
        groups = materialize(merged_components(groups, linked(fresh)), "groups")
    by_node = sets.join(groups, sets.node == groups.id, "left").select("set_hash", "doc_id", F.coalesce("component", "node").alias("label"))
    smallest = by_node.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    by_set = materialize(by_node.join(smallest, "label").select("set_hash", "component_id"), "set-groups")
    return marks.join(by_set, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over the whole ``documents`` table, on runs of five words."""
    return similar_documents(read_table(spark, tables_dir, "documents"))

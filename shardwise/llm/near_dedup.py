"""Near-duplicate documents: MinHash bands, odd sketches and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.components import connected_components, merged_components
from shardwise.llm.words import WordHashes, mixed, shingles, text_shingles, words_of
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table

MARKS = "doc_id long, n_shingles long, set_hash string, bands array<long>, filled int, sketch array<long>"


@dataclass(frozen=True)
class Banding:
    """How sets are sampled and compared.

    With 25 bands of 5 samples, two sets of similarity 0.8 share no band once in
    20,000 pairs. The odd sketch only spares exact comparisons: it folds one more
    sample from each of ``sketch_bins`` parts of the hash range, and lets through
    what its estimate leaves possible within ``deviations`` standard deviations.
    """

    bands: int = 25
    rows: int = 5
    sketch_bins: int = 2048
    sketch_bits: int = 1536
    deviations: float = 4.0

    @property
    def samples(self) -> int:
        return self.bands * self.rows


def odd_sketches(parts: np.ndarray, sizes: np.ndarray, banding: Banding) -> tuple[np.ndarray, np.ndarray]:
    """Number of samples and parity bitmap of each set: the smallest hash of each bin flips the bit that it names.

    ``parts`` holds the sorted hashes of one set after the other, ``sizes`` their numbers.
    """
    owners = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    bins = owners * np.uint64(banding.sketch_bins) + ((parts >> np.uint64(32)) * np.uint64(banding.sketch_bins) >> np.uint64(32))
    first = np.ones(len(bins), bool)
    np.not_equal(bins[1:], bins[:-1], out=first[1:])
    owners, bits = owners[first].astype(np.int64), (parts[first] % np.uint64(banding.sketch_bits)).astype(np.int64)
    sketches = np.zeros((len(sizes), banding.sketch_bits // 8), np.uint8)
    np.bitwise_xor.at(sketches.reshape(-1), owners * sketches.shape[1] + (bits >> 3), (128 >> (bits & 7)).astype(np.uint8))
    return np.bincount(owners, minlength=len(sizes)), sketches.view(np.int64)


def distinct_parts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of one text after the other, and how many each has."""
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    runs = np.concatenate(texts)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        runs[start:end].sort()
    new = np.ones(len(runs), bool)
    np.not_equal(runs[1:], runs[:-1], out=new[1:])
    new[(ends - sizes)[sizes > 0]] = True
    return runs[new], np.diff(np.concatenate([[0], np.cumsum(new)])[ends], prepend=0)


def may_reach(similarity: float, a: str, b: str, banding: Banding) -> Column:
    """Whether rows ``a`` and ``b`` (``n_shingles, filled, sketch``) may have the similarity, by their odd sketches.

    Samples that both have cancel out in the exclusive or, so its set bits tell
    how many differ. Sets of the given similarity share that part of the bins
    that their union fills; the rest is the spread of samples and of bits.
    """
    bits, bins = float(banding.sketch_bits), float(banding.sketch_bins)
    flipped = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(banding.sketch_bits // 64)), F.lit(0))
    differing = -F.log(F.greatest(1 - 2 * flipped / bits, F.lit(1e-9))) * bits / 2
    shared = (F.col(f"{a}.filled") + F.col(f"{b}.filled") - differing) / 2
    union = (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) / (1 + similarity)
    filled = bins * (1 - F.exp(-union / bins))
    expected = 2 * (1 - similarity) * filled
    by_samples = similarity * (1 - similarity) * filled * (1 - filled / union)
    by_bits = (bits / 4 * (F.exp(4 * expected / bits) - 1) - expected) / 4
    return shared >= similarity * filled - banding.deviations * F.sqrt(by_samples + by_bits) - 2


def _marks(width: int, banding: Banding):
    rng = np.random.default_rng(20240101)
    factors = rng.integers(0, 2**32, (banding.samples, 1), np.uint32) | np.uint32(1)
    offsets = rng.integers(0, 2**32, (banding.samples, 1), np.uint32)
    band_numbers = np.arange(banding.bands, dtype=np.uint64)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes(remember=200_000)
        for part in (batch[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
            samples = np.full((len(part), banding.samples), np.uint32(2**32 - 1))
            parts, sizes = distinct_parts(text_shingles([hashes.of(words_of(text)) for text in part["text"]], width))
            short, ends = (parts >> np.uint64(32)).astype(np.uint32), np.cumsum(sizes).tolist()
            set_hashes = []
            for row, (start, end) in enumerate(zip([0, *ends], ends)):
                for at in range(start, end, 2048):
                    values = short[at : min(at + 2048, end)] * factors
                    values += offsets
                    np.minimum(samples[row], values.min(axis=1), out=samples[row])
                set_hashes.append(xxhash.xxh3_128_hexdigest(parts[start:end]) if end > start else None)
            bands = np.broadcast_to(band_numbers, (len(part), banding.bands))
            for column in np.moveaxis(samples.reshape(len(part), banding.bands, banding.rows), 2, 0):
                bands = mixed(bands * np.uint64(31) + column)
            filled, sketches = odd_sketches(parts, sizes, banding)
            marks = pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "n_shingles": sizes, "set_hash": set_hashes})
            for name, values in (("bands", bands.view(np.int64)), ("filled", filled), ("sketch", sketches)):
                marks[name] = values if values.ndim == 1 else [value if size else None for value, size in zip(values, sizes)]
            yield marks

    return mark


def _confirm(width: int, similarity: float):
    percent = round(similarity * 100)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()

        @lru_cache(maxsize=32)
        def parts(text: str) -> np.ndarray:
            return np.unique(shingles(hashes.of(words_of(text)), width))

        for batch in batches:
            linked = []
            for left, right in zip(batch["text_a"], batch["text_b"]):
                one, other = parts(left), parts(right)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[linked, ["a", "b"]]

    return confirm


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, banding: Banding = Banding()) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is the document itself). Two documents are linked when the Jaccard
    similarity of their shingle sets reaches ``similarity``.

    Documents with equal sets stand behind one of them. Bands of MinHash samples
    propose pairs, odd sketches sort out the dissimilar ones, and whole sets
    decide. Within a band, documents are compared with pivots rather than all
    with all: first with the smallest id, then with ever more of the documents
    that are still outside the band's largest component. The last step takes
    all of those as pivots, so no pair that could join two components is left
    out, however large a band is.

    A document without words (null, empty or blank text) has no shingles and is
    linked with nothing; one with fewer words than ``width`` has one shingle.
    Rows that repeat a ``doc_id`` each come back; null ids have a null component.
    Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = materialize(texts.mapInPandas(_marks(width, banding), MARKS), "set-marks")
    sets = materialize(marks.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("id")).where("id is not null"), "sets")
    firsts = marks.join(sets, (marks.set_hash == sets.set_hash) & (marks.doc_id == sets.id))
    rows = firsts.select("id", F.explode("bands").alias("band"))
    shared = materialize(rows.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last"), "shared-bands")
    members = materialize(rows.join(shared.select("band", "pivot"), "band"), "band-members")
    sketches = firsts.join(members.select("id").distinct(), "id", "left_semi").select("id", "n_shingles", "filled", "sketch")
    sketches = materialize(sketches, "sketches")
    first_pairs = members.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    p, o = sketches.alias("p"), sketches.alias("o")
    possible = first_pairs.join(p, F.col("a") == F.col("p.id")).join(o, (F.col("b") == F.col("o.id")) & may_reach(similarity, "p", "o", banding))
    tried = materialize(possible.select("a", "b"), "pairs")
    candidates = materialize(texts.join(sketches.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        first, second = (candidates.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")) for end in "ab")
        return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInPandas(_confirm(width, similarity), "a long, b long")

    def proposed(pivots: DataFrame, others: DataFrame) -> DataFrame:
        p, o = pivots.alias("p"), others.alias("o")
        pairs = p.join(o, (F.col("p.band") == F.col("o.band")) & (F.col("p.label") != F.col("o.label")) & may_reach(similarity, "p", "o", banding))
        return pairs.select(F.least("p.id", "o.id").alias("a"), F.greatest("p.id", "o.id").alias("b")).distinct()

    groups = materialize(connected_components(linked(tried)), "groups")
    pivots_per_band = 1
    while True:
        labelled = materialize(members.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("label")), "band-members")
        unsettled = materialize(
            labelled.groupBy("band", "label").count()
            .groupBy("band").agg(F.max_by("label", "count").alias("main"), (F.sum("count") - F.max("count")).alias("outside"), F.sum("count").alias("size"))
            .where("outside > 0 and size > 2"),
            "unsettled-bands",
        )
        most = unsettled.agg(F.max("outside")).first()[0]
        if most is None:
            break
        pivots_per_band *= 4 if pivots_per_band == 1 else 16  # a few join large families; then hardly any pairs are left to compare
        open_rows = materialize(labelled.join(unsettled, "band").join(sketches, "id"), "open-members")
        # An id has the same draw in all bands, so they choose the same pivots and propose the same pairs.
        draw = F.pmod(F.xxhash64("id", F.lit(pivots_per_band)), F.lit(1 << 40)) / F.lit(float(1 << 40))
        pivots = open_rows.where((F.col("label") != F.col("main")) & (draw * F.col("outside") < pivots_per_band))
        fresh = materialize(proposed(pivots, open_rows).join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = tried.union(fresh)
        groups = materialize(merged_components(groups, linked(fresh)), "groups")
        if most <= pivots_per_band:
            break
    by_set = materialize(sets.join(groups, "id", "left").select("set_hash", F.coalesce("component", "id").alias("component")), "set-groups")
    return marks.join(by_set, "set_hash", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)

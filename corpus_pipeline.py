"""A training corpus from raw documents: known languages, one of each near-duplicate group, no benchmark text, mixed sources, token files.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and works
on all documents that the one before it kept; all but the last return the columns
of ``documents``. ``run`` writes every stage's result as Parquet and reads it back
for the next, so a lost executor never sends the work back to the start. What a
stage wrote on its way there is removed as soon as its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.llm.decontamination import benchmark_leaks
from shardwise.llm.language import UNDETERMINED, identify_languages, learn_languages
from shardwise.llm.mixing import mix_sources
from shardwise.llm.near_dedup import near_duplicates
from shardwise.llm.token_files import encoded_checksums
from shardwise.sinks.files import materialize, working_copies
from shardwise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, wanted: list[str] | None = None) -> DataFrame:
    """Documents in one of the ``wanted`` languages, by default all that the labels teach; texts without letters go.

    A document's language is the one with the largest share of its text, whatever
    its own label says. Without labels all documents stay.
    """
    names, log_probabilities = learn_languages(docs)
    if not names:
        return docs
    found = identify_languages(docs.select("text", F.struct("*").alias("document")), names, log_probabilities)
    known = F.col("lang_pred") != UNDETERMINED if wanted is None else F.col("lang_pred").isin(wanted)
    return found.where(known).select("document.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Each ``document`` whole with a unique ``row``, in a written table.

    ``doc_id`` may be null or repeat, and columns of any name may be there.
    """
    return materialize(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")


def by_row(rows: DataFrame) -> DataFrame:
    """Texts of numbered documents with the number as their ``doc_id``."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more: that with the smallest ``doc_id``."""
    rows = numbered(docs)
    groups = near_duplicates(by_row(rows)).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = materialize(rows.select("row", "document.doc_id").join(groups, "row").groupBy("component_id").agg(first).select("first.row"), "kept")
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = numbered(docs)
    found = benchmark_leaks(by_row(rows), read_table(spark, tables_dir, "benchmark"))
    leaks = materialize(found.select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return rows.join(leaks, "row", "left_anti").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources starts them: never, once or twice."""
    rows = numbered(docs)
    texts = rows.select(F.col("row").alias("number"), "document.doc_id", "document.text", "document.source")
    taken = mix_sources(texts, weights=[3, 1, 2], name="number").where("copies > 0")
    copies = materialize(taken.select(F.col("number").alias("row"), "copies"), "mix-copies")
    repeated = rows.join(copies, "row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix; returns each document's place, length and checksum in them."""
    return encoded_checksums(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with working_copies(spark):
            docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"), outlives=True)
    return docs

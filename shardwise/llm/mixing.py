"""Mixing sources to target weights by a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardwise.llm.words import WORD_PATTERN
from shardwise.sinks.files import materialize
from shardwise.sources.tables import read_table

GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: list[int], budget: float, repeats: float) -> DataFrame:
    """``source, source_size, target``: how many words the mix takes from each source.

    ``sizes`` has one row for each source, with its words as ``source_size``.
    Sources share ``budget`` times all words by weights that repeat in code point
    order, null last. None gets more than ``repeats`` times its size: in the
    order in which sources fill up, those before a certain one get their most,
    and the rest share what is left by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    most = F.col("source_size") * repeats
    filling = Window.orderBy((most / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    rows = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", most)
        .withColumn("filled", F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * budget)
        .withColumn("level", (F.col("budget") - F.col("filled")) / F.col("open_weight"))
    )
    # The level stops rising at the first source that does not fill up; it holds for all after it.
    stays = F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))
    level = F.first(stays, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))).select("source", "source_size", "target")


def block_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``source_no, pass, block, slot``: which block of its source each slot of the mix takes.

    ``targets`` needs ``source_no``, ``source_size`` and ``target``. Slot i stands
    at the fraction of i times the golden ratio; the source whose stretch of the
    cumulative shares holds that point gets the slot. Slots are ranked in each
    source by counts per run of slots first, so no task ranks a whole source.
    """
    spark = targets.sparkSession
    so_far = Window.orderBy("source_no")
    total = F.sum("target").over(Window.partitionBy())
    blocks = F.ceil(F.col("source_size") / F.lit(block_words))
    full = F.floor(F.col("target") / F.col("source_size"))
    needed = full * blocks + F.ceil((F.col("target") - full * F.col("source_size")) / F.lit(block_words))
    sources = materialize(
        targets.where("target > 0")
        .withColumns({"blocks": blocks, "needed": needed.cast("long"), "high": F.sum("target").over(so_far) / total})
        .withColumn("low", F.coalesce(F.lag("high").over(so_far), F.lit(0.0))),
        "mix-shares",
    )
    slots = spark.range(sources.agg(F.coalesce(F.sum("needed"), F.lit(0))).first()[0]).withColumnRenamed("id", "slot")
    point = F.pmod((F.col("slot") + 1) * F.lit(GOLDEN), F.lit(1.0))
    slots = slots.withColumn("point", point).withColumn("step", F.floor(F.col("point") * 1024))
    stretches = sources.select(
        "source_no", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * 1024), F.least(F.floor(F.col("high") * 1024), F.lit(1023)))).alias("step")
    )
    dealt = slots.join(stretches, "step").where("low <= point and point < high").select("source_no", "slot", F.floor(F.col("slot") / 4096).alias("run"))
    dealt = materialize(dealt, "mix-slots")
    runs = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(
        dealt.groupBy("source_no", "run").count().withColumn("before", F.coalesce(F.sum("count").over(runs), F.lit(0))), "mix-runs"
    )
    in_run = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot"))
    ranked = dealt.join(counts, ["source_no", "run"]).select("source_no", "slot", (F.col("before") + in_run - 1).alias("rank"))
    short = (
        sources.join(counts.groupBy("source_no").agg(F.sum("count").alias("had")), "source_no", "left")
        .withColumn("had", F.coalesce("had", F.lit(0)))
        .where("had < needed")
        .select("source_no", F.lit(None).cast("long").alias("slot"), F.explode(F.sequence(F.col("had"), F.col("needed") - 1)).alias("rank"))
    )
    return (
        ranked.union(short)
        .join(sources.select("source_no", "blocks", "needed"), "source_no")
        .where("rank < needed")
        .select("source_no", F.floor(F.col("rank") / F.col("blocks")).alias("pass"), (F.col("rank") % F.col("blocks")).alias("block"), "slot")
    )


def mix_sources(
    docs: DataFrame, weights: list[int], budget: float = 1.5, repeats: float = 2.0, block_words: int = 4096, seed: int = 17, name: str = "doc_id"
) -> DataFrame:
    """One row per document with the number of words that the mix takes from it.

    Returns ``doc_id``, ``size`` (words of the text), ``source_size``, ``target``
    (its source's words in the mix), ``taken`` (its own words in the mix, repeats
    counted), ``copies`` (how often the mix starts the document) and
    ``first_slot`` (where in the schedule it is first taken; null if never, or
    only in what completes a source).

    The words of a source's documents, in hashed order, form equal blocks; the
    k-th slot of a source takes its k-th block, and starts over when all are
    used. What the schedule leaves short of a target is made up at its end, so
    each source gives its target to the word. Positions come from sums over
    cells of the hashed order, so no task holds a whole source.

    A null text has size 0 and is never taken; a null source is a source of its
    own. Rows that repeat a ``doc_id`` count separately; to tell them apart, let
    ``name`` be a column that is returned in place of ``doc_id``. The order always
    comes from ``doc_id`` and text. Other columns are ignored, and an empty table
    gives an empty result. Reruns agree.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", F.coalesce("text", F.lit("")))
    sizes = materialize(
        docs.select(
            F.col(name),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            place.alias("place"),
            F.shiftrightunsigned(place, 54).alias("cell"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "mix-sizes",
    )
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbers = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no")
    targets = materialize(source_targets(per_source, weights, budget, repeats).select("*", numbers), "mix-targets")
    named = targets.withColumnRenamed("source", "name")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")

    cells = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        rows.groupBy("source_no", "cell").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(cells), F.lit(0))).drop("words"),
        "mix-cells",
    )
    in_cell = Window.partitionBy("source_no", "cell").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(in_cell), F.lit(0))
    placed = rows.join(starts, ["source_no", "cell"]).withColumn("start", start)
    last = F.greatest("start", F.col("start") + F.col("size") - 1)
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))))

    piece_start = F.greatest("start", F.col("block") * block_words)
    piece_end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    before = F.col("pass") * F.col("source_size")
    whole_target = F.floor("target")
    taken = F.when(F.col("pass").isNotNull(), F.greatest(F.least(piece_end, whole_target - before) - piece_start, F.lit(0)))
    started = (F.col("size") > 0) & (piece_start == F.col("start")) & (before + F.col("start") < whole_target)
    return (
        pieces.join(block_schedule(targets, block_words), ["source_no", "block"], "left")
        .groupBy("row", name, "size", "source_size", "target")
        .agg(
            F.coalesce(F.sum(taken), F.lit(0)).alias("taken"),
            F.count_if(started).alias("copies"),
            F.min(F.when(taken > 0, F.col("slot"))).alias("first_slot"),
        )
        .drop("row")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document; sources weigh 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=[3, 1, 2])

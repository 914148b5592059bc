"""Source-corpus jobs: line search, package popularity, marker density and help scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.operators import corpus
from shardwise.operators.graph import page_rank
from shardwise.operators.sketches import heavy_hitters
from shardwise.session import fresh_path
from shardwise.sinks import files
from shardwise.sources.tables import read_table
from shardwise.sources.warehouse import CORPUS_QUERY, scan_table_query

HEAVY_HITTER_EPSILON = 0.001
HEAVY_HITTER_SUPPORT = 0.01


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "java_files")


def scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every source file: ``file_id, line_no, line``; copies of a file give their own rows."""
    return corpus.source_lines(_files(spark, tables_dir))


def filter_prefix(spark: SparkSession, tables_dir: str, term: str = corpus.PACKAGE_KEYWORD) -> DataFrame:
    """Source lines starting with ``term`` (default ``package``) at the first character."""
    return corpus.lines_starting_with(scan_text(spark, tables_dir), term)


def filter_contains(spark: SparkSession, tables_dir: str, term: str = "TODO") -> DataFrame:
    """Source lines containing ``term`` (default ``TODO``), case-sensitive."""
    return corpus.lines_containing(scan_text(spark, tables_dir), term)


def search_lines_prefix(
    spark: SparkSession, tables_dir: str, term: str = corpus.IMPORT_KEYWORD, output: str | None = None
) -> DataFrame:
    """Source lines starting with ``term`` (a grep); the matches are written as text files."""
    matches = files.materialize(corpus.lines_starting_with(scan_text(spark, tables_dir), term), "grep-prefix-rows")
    files.write_text(matches, output or fresh_path(spark, "grep-prefix"))
    return matches


def search_lines_contains(
    spark: SparkSession, tables_dir: str, term: str = "California", output: str | None = None
) -> DataFrame:
    """Catalogue lines, headers included, containing ``term``; the matches are written as text files."""
    matches = files.materialize(corpus.lines_containing(read_table(spark, tables_dir, "wine_csv"), term), "grep-rows")
    files.write_text(matches, output or fresh_path(spark, "grep-contains"))
    return matches


def extract_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per import line that yields a name: ``file_id, line_no, name``."""
    return corpus.import_names(scan_text(spark, tables_dir))


def expand_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (import statement, package prefix): ``file_id, line_no, package``."""
    return corpus.expand_hierarchy(extract_imports(spark, tables_dir))


def package_use_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of every imported package and prefix, with no top-k cut: ``package, uses``."""
    return corpus.package_use_counts(expand_hierarchy(spark, tables_dir))


def popular_packages_top(spark: SparkSession, tables_dir: str, k: int = corpus.POPULAR_K) -> DataFrame:
    """The ``k`` (default 1,000) most used packages and prefixes: ``package, uses, rank``."""
    return corpus.popular_packages(package_use_counts(spark, tables_dir), k)


def popular_packages(spark: SparkSession, tables_dir: str, k: int = 5, output: str | None = None) -> DataFrame:
    """The ``k`` most imported packages and prefixes; written as ``package,uses`` text lines."""
    top = files.materialize(popular_packages_top(spark, tables_dir, k).select("package", "uses", "rank"), "popular")
    lines = top.repartition(1).sortWithinPartitions("rank").select(F.concat_ws(",", "package", F.col("uses").cast("string")).alias("line"))
    files.write_text(lines, output or fresh_path(spark, "popular-packages"))
    return top


def count_marker_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with a package line: ``file_id, package, markers`` (TODO/FIXME lines)."""
    return corpus.marker_lines_per_file(_files(spark, tables_dir))


def help_per_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker lines credited to every prefix of each file's package, positive totals only: ``package, help``."""
    return corpus.help_per_package(count_marker_lines(spark, tables_dir))


def lookup_join_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Help score for every imported package, without the popularity cut.

    Both measures aggregate one written set of per-file summaries, so the
    corpus text is scanned once; neither side is bounded, so Spark chooses the
    join from their measured sizes.
    """
    summaries = files.materialize(corpus.file_summaries(_files(spark, tables_dir)), "file-summaries")
    return corpus.score_packages(corpus.uses_from_summaries(summaries), corpus.help_from_summaries(summaries))


def package_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``package, importers, rank``: packages by their place in the import graph, where use by important packages counts for more."""
    links = files.materialize(corpus.package_links(corpus.file_summaries(_files(spark, tables_dir))), "package-links")
    return page_rank(links).select(F.col("node").alias("package"), F.col("links_in").alias("importers"), "rank")


def packages_needing_help_from(spark: SparkSession, corpus_files: DataFrame, k: int = corpus.POPULAR_K) -> DataFrame:
    """Help scores of the ``k`` most popular packages found in ``corpus_files`` (a ``content`` column).

    The corpus text is scanned once into small per-file summaries (import
    names, package, marker count), written to shared storage; popularity and
    help both aggregate those. The top-k side is bounded by ``k`` rows, so it
    is broadcast to the help side.
    """
    with_ids = corpus_files.select(F.monotonically_increasing_id().alias("file_id"), "content")
    summaries = files.materialize(corpus.file_summaries(with_ids), "file-summaries")
    popular = corpus.popular_packages(corpus.uses_from_summaries(summaries), k)
    help_rows = corpus.help_from_summaries(summaries)
    return corpus.score_packages(popular.select("package", "uses"), help_rows, broadcast_uses=True).select(
        "package", "score"
    )


def packages_needing_help(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The help score job: read the corpus through a warehouse query, score the top 1,000
    packages, and write the result as one unsharded CSV file."""
    read_table(spark, tables_dir, "java_files").createOrReplaceTempView("java_files")
    scored = packages_needing_help_from(spark, scan_table_query(spark, CORPUS_QUERY))
    path = output or fresh_path(spark, "help-score") + ".csv"
    files.write_single_csv(scored, path, ["package"])
    return files.read_csv(spark, path, "package string, score double")


def write_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The help scores written as exactly one CSV file at a fresh path, read back."""
    return packages_needing_help(spark, tables_dir, output=fresh_path(spark, "help-score-file") + ".csv")


def limit_input(spark: SparkSession, tables_dir: str, n: int = 3000) -> DataFrame:
    """The ``n`` files with the smallest ids, for a quick trial run that picks the same files every time."""
    return corpus.first_files(read_table(spark, tables_dir, "java_files"), n)


def scan_corpus_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``SELECT content FROM java_files`` through the session catalog."""
    read_table(spark, tables_dir, "java_files").createOrReplaceTempView("java_files")
    return scan_table_query(spark, CORPUS_QUERY)


def approx_popular_packages(
    spark: SparkSession,
    tables_dir: str,
    epsilon: float = HEAVY_HITTER_EPSILON,
    support: float = HEAVY_HITTER_SUPPORT,
) -> DataFrame:
    """Heavy-hitter packages with over-estimated use counts, in bounded memory per task."""
    hitters = heavy_hitters(expand_hierarchy(spark, tables_dir), "package", epsilon, support)
    return hitters.withColumnRenamed("estimate", "uses_estimate")


def write_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The import lines written as sharded text, the folder read back."""
    path = fresh_path(spark, "import-lines")
    files.write_text(corpus.lines_starting_with(scan_text(spark, tables_dir), corpus.IMPORT_KEYWORD), path)
    return files.read_text(spark, path)

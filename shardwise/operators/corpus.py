"""Source-corpus mining: imports, package popularity, marker density and help scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions.lines import split_lines
from shardwise.functions.names import package_prefixes, statement_name
from shardwise.operators.relational import keep_rows, top_k
from shardwise.sources.text import file_lines

IMPORT_KEYWORD = "import"
PACKAGE_KEYWORD = "package"
MARKERS = ("TODO", "FIXME")
POPULAR_K = 1000


def source_lines(files: DataFrame) -> DataFrame:
    """``file_id, line_no, line`` for every line of every file."""
    return file_lines(files, key="file_id", content="content")


def lines_starting_with(lines: DataFrame, term: str) -> DataFrame:
    """Lines that start with ``term`` at the first character; case-sensitive, no trimming."""
    return lines.where(F.col("line").startswith(term))


def lines_containing(lines: DataFrame, term: str) -> DataFrame:
    """Lines that contain ``term`` as a literal, case-sensitive substring."""
    return lines.where(F.col("line").contains(term))


def import_names(lines: DataFrame, keyword: str = IMPORT_KEYWORD) -> DataFrame:
    """``file_id, line_no, name``: one row per import line that yields a name."""
    named = lines_starting_with(lines, keyword).select(
        "file_id", "line_no", statement_name(F.col("line"), keyword).alias("name")
    )
    return keep_rows(named, F.col("name").isNotNull())


def expand_hierarchy(rows: DataFrame, name_col: str = "name", out_col: str = "package") -> DataFrame:
    """One row per (input row, package prefix of ``name_col``); the name column is replaced."""
    keep = [c for c in rows.columns if c != name_col]
    return rows.select(*keep, F.explode(package_prefixes(F.col(name_col))).alias(out_col))


def package_use_counts(expanded: DataFrame) -> DataFrame:
    """``package, uses``: (statement, prefix) rows per exact package text.

    A few library packages dominate the imports; the partial aggregation on
    each task collapses them before the shuffle, so a hot package costs one
    row per task on the wire.
    """
    return expanded.groupBy("package").agg(F.count(F.lit(1)).alias("uses"))


def popular_packages(uses: DataFrame, k: int = POPULAR_K) -> DataFrame:
    """The ``k`` most used packages, ties by package: ``package, uses, rank``."""
    return top_k(uses, "uses", k, tie_keys=["package"])


def _contains_any(line: Column, markers: Sequence[str]) -> Column:
    test = line.contains(markers[0])
    for marker in markers[1:]:
        test = test | line.contains(marker)
    return test


def marker_lines_per_file(
    files: DataFrame, markers: Sequence[str] = MARKERS, keyword: str = PACKAGE_KEYWORD
) -> DataFrame:
    """``file_id, package, markers`` for every file that declares a package.

    The package line is the last line starting with ``keyword``; its name runs
    to the next ``;``, stripped. ``markers`` counts the lines containing any of
    the marker terms (a line with several counts once). Evaluated with array
    functions on each file's own lines, so there is no explode and no shuffle.
    """
    lines = split_lines(F.col("content"))
    package_line = F.try_element_at(F.filter(lines, lambda l: l.startswith(keyword)), F.lit(-1))
    per_file = files.where(F.col("content").isNotNull()).select(
        "file_id",
        statement_name(package_line, keyword).alias("package"),
        F.size(F.filter(lines, lambda l: _contains_any(l, markers))).cast("bigint").alias("markers"),
    )
    return keep_rows(per_file, F.col("package").isNotNull())


def file_summaries(
    files: DataFrame, markers: Sequence[str] = MARKERS, import_keyword: str = IMPORT_KEYWORD,
    package_keyword: str = PACKAGE_KEYWORD,
) -> DataFrame:
    """One compact row per file with content: ``file_id, imports, package, markers``.

    ``imports`` holds the names of the file's import lines in order; ``package``
    and ``markers`` are as in :func:`marker_lines_per_file` (package null when
    the file declares none). Both the popularity and the help side of the help
    score derive from these rows, so the corpus text is scanned once.
    """
    lines = split_lines(F.col("content"))
    import_lines = F.filter(lines, lambda l: l.startswith(import_keyword))
    names = F.filter(F.transform(import_lines, lambda l: statement_name(l, import_keyword)), lambda n: n.isNotNull())
    package_line = F.try_element_at(F.filter(lines, lambda l: l.startswith(package_keyword)), F.lit(-1))
    return files.where(F.col("content").isNotNull()).select(
        "file_id",
        names.alias("imports"),
        statement_name(package_line, package_keyword).alias("package"),
        F.size(F.filter(lines, lambda l: _contains_any(l, markers))).cast("bigint").alias("markers"),
    )


def uses_from_summaries(summaries: DataFrame) -> DataFrame:
    """``package, uses`` from per-file summaries: every import name expanded to its prefixes."""
    names = summaries.select(F.explode("imports").alias("name"))
    return package_use_counts(expand_hierarchy(names))


def help_from_summaries(summaries: DataFrame) -> DataFrame:
    """``package, help`` from per-file summaries of files that declare a package."""
    return help_per_package(keep_rows(summaries, F.col("package").isNotNull(), ["file_id", "package", "markers"]))


def help_per_package(marker_rows: DataFrame) -> DataFrame:
    """``package, help``: each file's marker count credited to every prefix of its package,
    summed, keeping prefixes whose total is positive."""
    expanded = expand_hierarchy(marker_rows, name_col="package", out_col="package_prefix")
    return (
        expanded.groupBy(F.col("package_prefix").alias("package"))
        .agg(F.sum("markers").alias("help"))
        .where(F.col("help") > 0)
    )


def package_links(summaries: DataFrame) -> DataFrame:
    """``source, target``: each pair of a file's package and another package it imports from, once.

    The package of an import is its name up to the last dot, without a leading
    ``static``. Names without a dot and empty packages give no link.
    """
    imported = F.regexp_extract(F.regexp_replace("name", r"(?U)^static\s+", ""), r"(?s)^(.*)\.[^.]*$", 1)
    named = summaries.select(F.col("package").alias("source"), F.explode("imports").alias("name")).select("source", imported.alias("target"))
    return keep_rows(named, (F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))).distinct()


def help_score(help_col: Column, uses_col: Column) -> Column:
    """``ln(help) x ln(uses)`` with natural logarithms."""
    return F.ln(help_col) * F.ln(uses_col)


def score_packages(uses: DataFrame, help_rows: DataFrame, broadcast_uses: bool = False) -> DataFrame:
    """``package, uses, help, score`` for packages in both inputs with a positive score.

    With ``broadcast_uses`` the uses side must be bounded (a top-k result);
    otherwise both sides are shuffled on the package and Spark picks the join.
    """
    side = F.broadcast(uses) if broadcast_uses else uses
    joined = help_rows.join(side, "package")
    return (
        joined.select("package", "uses", "help", help_score(F.col("help"), F.col("uses")).alias("score"))
        .where(F.col("score") > 0)
    )


def first_files(files: DataFrame, n: int) -> DataFrame:
    """The ``n`` files with the smallest ``file_id``: the same files on every run.

    Only ids are ranked; contents stay with the task that reads them.
    """
    first = files.select("file_id").orderBy("file_id").limit(n)
    return files.select("file_id", "content").join(first, "file_id", "left_semi")


def word_places(files: DataFrame) -> DataFrame:
    """Each word of each file: ``word, file_id, occurrences, first_line``.

    A word is a longest run of Unicode letters, decimal digits and underscores in a
    line, compared exactly. Occurrences are counted in each task before the shuffle.
    """
    words = F.regexp_extract_all("line", F.lit(r"[\p{L}\p{Nd}_]+"), F.lit(0))
    # Spark would guard a plain explode with a filter that searches every line a second time.
    found = source_lines(files).select("file_id", "line_no", F.explode_outer(words).alias("word")).where("word is not null")
    return found.groupBy("word", "file_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").cast("bigint").alias("first_line")
    )

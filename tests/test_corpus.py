"""Import, prefix, marker and score rules on hand-written source files."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shardwise.functions.names import package_prefixes
from shardwise.operators import corpus


def _files(spark, contents):
    return spark.createDataFrame(list(enumerate(contents, start=1)), "file_id bigint, content string")


def test_lines_split_at_line_feeds(spark):
    files = _files(spark, ["a\r\nb\n\nc\n", "x\ry", None, "\n", "last\r"])
    got = [(r.file_id, r.line_no, r.line) for r in corpus.source_lines(files).orderBy("file_id", "line_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, ""), (1, 4, "c"), (2, 1, "x\ry"), (4, 1, ""), (5, 1, "last\r")]


def test_import_names(spark):
    # Made-up source lines, some deliberately malformed, for the test.
    text = "\n".join([
        "import a.b.*;", "  import indented.x;", "import no.semicolon", "import .a.b;", "important;",
        "import static a.B.*;", "import;", "import ;", "import x.y; // trailing", "imports z;",
    ])
    names = [r.name for r in corpus.import_names(corpus.source_lines(_files(spark, [text]))).orderBy("line_no").collect()]
    assert names == ["a.b.*", ".a.b", "ant", "static a.B.*", "", "x.y", "s z"]


def test_prefixes(spark):
    df = spark.createDataFrame([(n,) for n in ["a.b.*", "static a.B", ".a.b", "a..b", "", "plain"]], "n string")
    got = [list(r.p) for r in df.select(package_prefixes(F.col("n")).alias("p")).collect()]
    assert got == [["a", "a.b", "a.b.*"], ["static a", "static a.B"], [".a.b"], ["a", "a.", "a..b"], [""], ["plain"]]


def test_marker_lines_use_the_last_package_line(spark):
    # Made-up source files for the test.
    files = _files(spark, [
        "package first.one;\n// TODO FIXME both\npackage second.two;\n// todo lower\n// FIXME\n",
        "// TODO but no package\n",
        None,
        "  package indented;\n// TODO\n",
    ])
    got = [(r.file_id, r.package, r.markers) for r in corpus.marker_lines_per_file(files).collect()]
    assert got == [(1, "second.two", 2)]


def test_help_credits_every_prefix(spark):
    rows = spark.createDataFrame([(1, "a.b", 3), (2, "a", 0), (3, "c", 0)], "file_id bigint, package string, markers bigint")
    got = {r.package: r.help for r in corpus.help_per_package(rows).collect()}
    assert got == {"a": 3, "a.b": 3}


def test_scores_need_both_counts_above_one(spark):
    uses = spark.createDataFrame([("p", 50), ("q", 2)], "package string, uses bigint")
    help_rows = spark.createDataFrame([("p", 1), ("q", 2)], "package string, help bigint")
    got = {r.package: r.score for r in corpus.score_packages(uses, help_rows).collect()}
    assert list(got) == ["q"] and math.isclose(got["q"], math.log(2) ** 2)
    assert round(got["q"], 6) == 0.480453


def test_first_files_are_the_smallest_ids(spark):
    files = _files(spark, [f"f{i}" for i in range(10)])
    assert [r.file_id for r in corpus.first_files(files, 3).collect()] == [1, 2, 3]


def test_file_summaries_give_the_same_uses_and_help(spark, tables):
    from tests.comparison import differences

    files = spark.read.parquet(f"{tables}/java_files.parquet")
    summaries = corpus.file_summaries(files)
    by_lines = corpus.package_use_counts(corpus.expand_hierarchy(corpus.import_names(corpus.source_lines(files))))
    a, b = differences([tuple(r) for r in corpus.uses_from_summaries(summaries).collect()], [tuple(r) for r in by_lines.collect()])
    assert not a and not b
    help_lines = corpus.help_per_package(corpus.marker_lines_per_file(files))
    a, b = differences([tuple(r) for r in corpus.help_from_summaries(summaries).collect()], [tuple(r) for r in help_lines.collect()])
    assert not a and not b


def _python_prefixes(name):
    if name.startswith(".") or "." not in name:
        return [name]
    return [name[:i] for i, ch in enumerate(name) if ch == "."] + [name]


def _python_statement(line, keyword):
    if not line.startswith(keyword):
        return None
    end = line.find(";", len(keyword))
    return line[len(keyword):end].strip() if end > len(keyword) else None


def test_prefixes_and_statements_follow_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from shardwise.functions.names import statement_name

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.text(alphabet="ab.; \t*import", max_size=14), min_size=1, max_size=25))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(
            "t", package_prefixes(F.col("t")).alias("p"), statement_name(F.col("t"), "import").alias("s")
        ).collect()
        for row in rows:
            assert list(row.p) == _python_prefixes(row.t), row.t
            assert row.s == _python_statement(row.t, "import"), row.t

    check()

"""The word index against a search of every file."""

from __future__ import annotations

from collections import Counter

import regex

from shardwise.plans import word_index
from shardwise.sources.tables import read_table

WORD = regex.compile(r"[\p{L}\p{Nd}_]+")


def places(files):
    found = {}
    for file_id, content in files:
        words = [(word, number) for number, line in enumerate((content or "").split("\n"), 1) for word in WORD.findall(line)]
        for word, times in Counter(word for word, _ in words).items():
            found[word, file_id] = (times, next(number for other, number in words if other == word))
    return found


def indexed(rows):
    return {(r.word, r.file_id): (r.occurrences, r.first_line) for r in rows.collect()}


def test_words_of_made_up_files(spark, scratch_dir):
    files = [(1, "int x_1 = 2;\r\n// TODO todo\n\nint y;"), (2, None), (3, ""), (4, "café café Ⅷ ٣٤ 𝒳y a-b"), (5, "int int"), (6, "int int")]
    table = spark.createDataFrame(files, "file_id bigint, content string")
    word_index.write_word_index(table, f"{scratch_dir}/index")
    assert indexed(spark.read.parquet(f"{scratch_dir}/index")) == places(files)
    assert indexed(word_index.find_word(spark, f"{scratch_dir}/index", "int")) == {("int", 1): (2, 1), ("int", 5): (2, 1), ("int", 6): (2, 1)}
    assert not indexed(word_index.find_word(spark, f"{scratch_dir}/index", "Int"))


def test_the_whole_corpus_is_indexed_and_a_search_reads_one_folder(spark, tables, scratch_dir, capsys):
    path = f"{scratch_dir}/index"
    files = [(r.file_id, r.content) for r in read_table(spark, tables, "java_files").select("file_id", "content").collect()]
    assert indexed(word_index.source_word_index(spark, tables, path)) == places(files)
    found = word_index.find_word(spark, path, "import")
    assert {r.file_id for r in found.collect()} == {n for n, text in files if regex.search(r"(?<![\p{L}\p{Nd}_])import(?![\p{L}\p{Nd}_])", text or "")}
    found.explain()
    assert regex.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d+", capsys.readouterr().out)

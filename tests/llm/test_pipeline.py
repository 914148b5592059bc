"""Stages of the corpus pipeline on rows without an id and rows that repeat one."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from shardwise.sinks.files import session_settings
from tests.llm.frames import documents, near_copies

CLASHING = ["score", "copies", "languages", "lang_pred", "row", "document", "component_id", "size"]


def texts_of(rows):
    return Counter((row.doc_id, row.text) for row in rows.collect())


def test_stages_tell_rows_apart_without_their_ids(spark, scratch_dir):
    texts = near_copies(seed=12, groups=6, copies=1)
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[2]), (3, texts[3]), (3, texts[4])]

    single = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), scratch_dir)
    assert texts_of(single) == Counter([rows[0], *rows[3:]])

    leaking = documents(spark, [*rows, (None, texts[5]), (3, texts[5])])
    assert texts_of(corpus_pipeline.drop_benchmark_text(spark, leaking, scratch_dir)) == Counter(rows)

    # One source is taken one and a half times: every row once or twice.
    mixed = texts_of(corpus_pipeline.mix(spark, documents(spark, rows), scratch_dir))
    given = Counter(rows)
    assert set(mixed) == set(given) and all(given[row] <= n <= 2 * given[row] for row, n in mixed.items())


def test_documents_stay_when_no_language_was_learned(spark, scratch_dir):
    rows = [(1, "some words"), (2, "12 %")]
    assert texts_of(corpus_pipeline.keep_known_languages(spark, documents(spark, rows), scratch_dir)) == Counter(rows)


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    texts = near_copies(seed=5, groups=4, copies=1)
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(n, text, "en", "web") for n, text in enumerate(texts[:3])]
    docs = documents(spark, rows).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in CLASHING})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            kept = stage(spark, given, scratch_dir)
            assert kept.columns == docs.columns
            assert set(kept.collect()) == set(given.collect())


def test_only_wanted_languages_stay(spark, scratch_dir):
    # Made-up texts; the last label is wrong.
    english, german = "the weather is nice and they walk through the town", "das Wetter ist schön und sie gehen durch die Stadt"
    rows = [(n, text, lang, "web") for n, (text, lang) in enumerate([(english, "en"), (german, "de")] * 20)] + [(99, german, "en", "web"), (100, "12 %", "de", "web")]
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), scratch_dir, ["de"])
    assert {row.text for row in kept.collect()} == {german} and kept.where("doc_id = 99").count() == 1
    assert corpus_pipeline.keep_known_languages(spark, documents(spark, rows), scratch_dir).count() == 41


def test_only_results_of_stages_stay(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])
    texts = near_copies(seed=21, groups=4, copies=2)
    spark.createDataFrame([(1, texts[-1])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    documents(spark, [(n, text, "en", "web") for n, text in enumerate(texts)]).write.parquet(f"{scratch_dir}/documents.parquet")
    with session_settings(spark, {"shardwise.output.dir": f"{scratch_dir}/out"}):
        assert corpus_pipeline.run(spark, scratch_dir).count() > 0
    assert {name.rsplit("-", 1)[0] for name in os.listdir(f"{scratch_dir}/out")} == {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}

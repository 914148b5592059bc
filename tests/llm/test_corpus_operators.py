"""Language, language model, decontamination, mixing, token files and licences."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardwise.llm.decontamination import benchmark_leaks
from shardwise.llm.language import identify_languages, learn_languages
from shardwise.llm.language_model import Settings, learn, pair_scores, score_texts
from shardwise.llm.license_scan import RULES, SENTENCES, scan_licenses
from shardwise.llm.mixing import mix_sources
from shardwise.llm.token_files import encoded_checksums, pack, token_at, unpack
from tests.llm.frames import documents, near_copies, odd_rows


def test_languages_of_plain_and_mixed_texts(spark):
    english, german = "the house and the garden with this thing ", "der hund und das haus mit einem garten für ihn "
    learned = learn_languages(documents(spark, [(1, english * 5, "en"), (2, german * 5, "de"), (3, None, "en"), (4, "x", None)]))
    rows = [(1, english), (2, german * 2), (3, english * 9 + german * 3), (4, None), (5, ""), (6, "12 %"), (7, english * 2000)]
    found = {row.doc_id: row for row in identify_languages(documents(spark, rows), *learned).collect()}
    assert [found[i].lang_pred for i in range(1, 8)] == ["en", "de", "en", "und", "und", "und", "en"]
    assert found[3].languages == ["en", "de"] and 0.6 < found[3].score < 0.9
    assert all(0 <= row.score <= 1 for row in found.values())
    nothing = learn_languages(documents(spark, []))
    assert identify_languages(documents(spark, rows[:1]), *nothing).first().lang_pred == "und"


def test_model_is_a_distribution_and_learns_from_context(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(words, range(1, 41), k=50))) for i in range(30)] + [(99, None)]
    no_contexts = learn(documents(spark, rows), Settings(contexts=False))
    scores = {r.doc_id: r for r in score_texts(documents(spark, [(-1, ""), (-2, "new"), *enumerate(words)]), no_contexts).collect()}
    end = 10 ** scores[-1].score
    assert math.isclose(end + sum(10 ** r.score / end for i, r in scores.items() if i != -1), 1, rel_tol=1e-4)
    assert (scores[-2].n_known, scores[-2].n_tokens, scores[0].n_known) == (1, 2, 2)

    after = [(i, "a " + " ".join(rng.choices(words[:20], k=9)) + " b " + " ".join(rng.choices(words[20:], k=9))) for i in range(60)]
    model = learn(documents(spark, after))
    right, wrong = score_texts(documents(spark, [(1, "a w1 w2 b w30 w31"), (2, "a w30 w31 b w1 w2")]), model).orderBy("doc_id").collect()
    # Ten times as likely where every word follows the context it was learned in.
    assert right.score > wrong.score + 1 and math.isclose(right.base_score, wrong.base_score, abs_tol=1)


def test_rare_words_are_contexts_too(spark):
    rng = random.Random(7)
    follows = {f"a{i}": f"b{i}" for i in range(300)}
    rows = [(i, " ".join(f"{a} {follows[a]}" for a in rng.sample(sorted(follows), 60))) for i in range(50)]
    model = learn(documents(spark, rows))
    right, wrong = score_texts(documents(spark, [(1, "a1 b1 a2 b2"), (2, "a1 b2 a2 b1")]), model).orderBy("doc_id").collect()
    assert right.score > wrong.score + 2 and math.isclose(right.base_score, wrong.base_score, abs_tol=1e-9)
    # After each context, the known words, the end and one unknown word share all probability.
    contexts = model.contexts.select("context").limit(5).union(spark.createDataFrame([(12345,)], "context long"))
    asked = contexts.crossJoin(model.words.select("word").union(spark.createDataFrame([(12345,)], "word long")))
    sums = pair_scores(asked, model).groupBy("context").agg(F.sum(F.pow(F.lit(10.0), "score")).alias("all")).collect()
    assert len(sums) == 6 and all(math.isclose(r["all"], 1, rel_tol=1e-6) for r in sums)


def test_model_of_nothing(spark):
    model = learn(documents(spark, []))
    assert [(r.n_tokens, r.score, r.base_score) for r in score_texts(documents(spark, [(1, "a b"), (2, None)]), model).orderBy("doc_id").collect()] == [(3, 0, 0), (1, 0, 0)]
    assert score_texts(documents(spark, []), model).collect() == []


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    item, near, clean, *_ = near_copies(groups=1, copies=2) + near_copies(seed=8, groups=1, copies=1)
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id long, text string")
    rows = [(1, f"before {item} after"), (2, f"{clean} {near.upper()}"), (3, clean), (4, item[: len(item) // 2]), (5, None), (6, ""), (7, "word " * 20000)]
    found = benchmark_leaks(documents(spark, rows), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.start_word) for r in found] == [(1, 1, 1), (2, 1, 60)]
    assert found[0].similarity == 1
    assert benchmark_leaks(documents(spark, []), benchmark).collect() == []
    assert benchmark_leaks(documents(spark, rows), benchmark.limit(0)).collect() == []


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randrange(200), None, rng.choice("aaaaab")) for i in range(400)] + [(900, None, None, "c"), (901, "w " * 3000, None, None)]
    mixed = mix_sources(documents(spark, rows), weights=[3, 1, 2], block_words=64).orderBy("doc_id")
    found = mixed.collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    sums = mixed.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in sums)
    assert math.isclose(sum(r.target for r in sums), 1.5 * sum(r.size for r in found))
    assert mix_sources(documents(spark, rows), weights=[3, 1, 2], block_words=64).orderBy("doc_id").collect() == found
    assert mix_sources(documents(spark, []), weights=[1]).collect() == []


def test_packed_ids_come_back_whole_and_one_by_one():
    ids = np.random.default_rng(1).choice(np.array([0, 1, 255, 256, 49151, 65536, 2**32 - 1], np.uint32), 3000)
    packed = pack(ids)
    assert (unpack(*packed[:2]) == ids).all()
    assert all(token_at(*packed, place) == ids[place] for place in range(0, 3000, 7))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of vocabulary files")
def test_token_files_hold_what_the_tokenizer_gives(spark):
    import zlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    rows = [r for r in odd_rows(["Hello, world. It's 3.5%!", "naïve  façade x", "日本語 a,b. c", "end.,", "e.g. U.S.A.", "don't, it's' İ. é*** x<|endoftext|>"]) if r[0] is not None]
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, encoded_checksums(documents(spark, rows)).collect())) == expected
    assert encoded_checksums(documents(spark, [])).collect() == []


def test_licences_by_the_order_of_their_sentences(spark):
    mit = [SENTENCES[name] for name in ("mit-grant", "mit-notice", "mit-as-is")]
    wrapped = "\n".join("# " + line for line in "  ".join(mit).replace(", ", ",\n").split("\n"))
    rows = [(1, "Copyright\n" + wrapped), (2, " ".join(mit[::-1])), (3, "Released under the MIT licence"), (4, None), (5, ""), (6, "text.\nLicensed under CC BY-NC 4.0.\nmore")]
    found = {(r.doc_id, r.license): list(r.sentences) for r in scan_licenses(documents(spark, rows)).collect()}
    assert found == {(1, "MIT"): ["mit-grant", "mit-notice", "mit-as-is"], (6, "CC-BY-NC-4.0"): ["cc-by-nc-4-named"]}
    assert {name for _, rule in RULES for name in rule} == set(SENTENCES)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_grants_alone_tags_and_further_licences(spark):
    texts = {
        "MIT": SENTENCES["mit-grant"] + " No warranty is given.",
        "ISC": SENTENCES["isc-grant"],
        "BSD-3-Clause": f"{SENTENCES['bsd-grant']} Keep this notice. The name {SENTENCES['bsd-endorse']}",
        "LGPL-2.1-or-later": "This library is free software; " + SENTENCES["lgpl-2.1-free"],
        "AGPL-3.0-or-later": "This program is free software: " + SENTENCES["agpl-3-free"],
        "EPL-2.0": "made available under the terms of the\n * Eclipse Public License v. 2.0 which",
        "Unlicense": SENTENCES["unlicense-free"],
        "Apache-2.0": "# SPDX-License-Identifier: apache-2.0\nimport os",
        "GPL-2.0-or-later": "/* SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 */",
    }
    rows = [*enumerate(texts.values()), (50, "// SPDX-License-Identifier: (MIT OR GPL-2.0) AND Zlib\nMIT or BSD")]
    found = sorted((r.doc_id, r.license) for r in scan_licenses(documents(spark, rows)).collect())
    assert found == [*enumerate(texts), (50, "GPL-2.0-only"), (50, "MIT"), (50, "Zlib")]

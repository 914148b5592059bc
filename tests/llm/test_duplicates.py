"""Exact, near, paragraph and string deduplication against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from shardwise.llm.exact_dedup import exact_duplicates
from shardwise.llm.near_dedup import Banding, distinct_parts, near_duplicates, odd_sketches
from shardwise.llm.paragraph_dedup import repeated_paragraphs, repeated_passages
from shardwise.sinks.files import materialize, session_settings
from tests.llm.frames import documents, near_copies, odd_rows


@pytest.mark.parametrize("fingerprint", [F.md5, lambda body: F.lit("same")], ids=["hash", "all hashes collide"])
def test_equal_texts_share_the_smallest_id(spark, fingerprint):
    rows = [r for r in odd_rows(["a  b", "a b", "a\tb ", "c", "a b"]) if r[0] is not None]
    bodies = {}
    for doc_id, text in rows:
        bodies.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    expected = sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(body.encode()).hexdigest()) for body, ids in bodies.items() for i in ids
    )
    assert sorted(map(tuple, exact_duplicates(documents(spark, rows), fingerprint).collect())) == expected


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark):
    rows = odd_rows(near_copies())
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        if doc_id is not None and words:
            sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    component = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in component:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(documents(spark, rows)).where("doc_id is not null").collect()
    assert len(found) == len(rows) - 1
    for row in found:
        expected = (len(sets.get(row.doc_id, ())), component[row.doc_id], component[row.doc_id] == row.doc_id)
        assert (row.n_shingles, row.component_id, row.kept) == expected


def test_repeated_passages_stay_in_their_first_place_only(spark):
    passage = near_copies(groups=1, copies=2)
    other = near_copies(seed=9, groups=1, copies=1)[0]
    rows = [(1, f"intro\n{passage[0]}"), (2, f"{passage[1]}\n{other}\n{passage[0]}"), (3, other.upper()), (4, None), (5, "short\nshort")]
    found = {tuple(row) for row in repeated_paragraphs(documents(spark, rows)).collect()}
    assert found == {(2, 0, 1, 1), (2, 2, 1, 1), (3, 0, 2, 1)}


def test_passages_repeat_inside_different_paragraphs(spark):
    rng = random.Random(6)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    rows, expected = [], {}
    for pair in range(0, 60, 2):
        shared, before, after = words(50), words(rng.randrange(70)), words(rng.randrange(70))
        rows.append((pair, " ".join(before + shared + words(40))))
        rows.append((pair + 1, " ".join(after) + "\n" + "\n".join(shared).upper() + " " + " ".join(words(60))))
        expected[pair + 1] = (pair, len(after), len(before))
    clean = [(100, " ".join(words(300))), (101, None), (102, ""), (None, rows[0][1]), (103, "w " * 19), rows[0]]
    found = repeated_passages(documents(spark, rows + clean)).collect()
    assert {r.doc_id for r in found} == set(expected)
    for r in found:
        first, start, first_start = expected[r.doc_id]
        assert r.first_doc == first and r.start_word - start == r.first_word - first_start >= 0
        assert 20 <= r.n_words <= 50 - (r.start_word - start)
    looped = repeated_passages(documents(spark, [(1, "a b c d e f g " * 30)])).collect()
    assert looped and all(r.start_word >= r.first_word + 20 for r in looped)


def brute_force_strings(rows):
    first, result = {}, []
    for doc_id, text in rows:
        codes = (text or "").encode()
        for at in range(len(codes) - 49 if doc_id is not None else 0):
            key = codes[at : at + 50]
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        codes = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(codes) + 1, bool)
        for at in range(len(codes) - 49 if doc_id is not None else 0):
            if first[codes[at : at + 50].tobytes()] < doc_id:
                gone[at : at + 50] = True
        n_spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = hashlib.sha256(codes[~gone[:-1]].tobytes()).hexdigest()
        result.append((doc_id or 0, len(codes), int(gone.sum()), n_spans, kept))
    return sorted(result)


def test_sets_marked_together_are_marked_as_alone():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 2**64, size, np.uint64) for size in (0, 1, 40, 0, 5000, 0)]
    texts[2] = np.concatenate([texts[2], texts[2][:9], texts[1]])
    parts, sizes = distinct_parts(texts)
    assert sizes.tolist() == [0, 1, 41, 0, 5000, 0]
    assert (parts == np.concatenate([np.unique(text) for text in texts])).all()
    filled, sketches = odd_sketches(parts, sizes, Banding())
    for text, samples, sketch in zip(texts, filled, sketches):
        smallest = {}
        for value in sorted(text.tolist(), reverse=True):
            smallest[(value >> 32) * 2048 >> 32] = value
        flips = np.bincount([value % 1536 for value in smallest.values()], minlength=1536) % 2 if smallest else np.zeros(1536, int)
        assert samples == len(smallest) and (np.unpackbits(sketch.view(np.uint8)) == flips).all()


def test_paragraph_search_leaves_no_copies_of_its_comparisons(spark, scratch_dir):
    texts = near_copies(seed=3, groups=3, copies=2)
    with session_settings(spark, {"shardwise.output.dir": scratch_dir}):
        found = repeated_paragraphs(documents(spark, list(enumerate(texts))))
        assert found.count() > 0
        assert {name.rsplit("-", 1)[0] for name in os.listdir(scratch_dir)} == {"paragraphs", "paragraph-groups", "paragraph-clusters"}

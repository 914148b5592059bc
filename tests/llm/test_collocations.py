"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from shardwise.llm.collocations import PhraseTrie, collocations
from tests.llm.frames import documents


def mined(rows, min_count, best):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            of_lang = counts.setdefault(lang or "und", Counter())
            of_lang.update(words[i : i + n] for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        kept = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("phrases_at_once", [1_000_000, 300])
def test_phrases_are_those_of_a_full_count(spark, phrases_at_once):
    rng = random.Random(9)
    # Made-up words; some phrases are planted, one of them only inside a longer one.
    words = ["É", "é", "The", "of", "x y", "a\x1cb", *(f"w{i}" for i in range(30))]
    planted = ["New York City", "new york", "red Hot chili Peppers", "hot chili", "the of"]

    def text():
        parts = [rng.choice(planted) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(80))]
        return "".join(part + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n"]) for part in parts)

    rows = [(i, text(), rng.choice(["en", "en", "fr", None, "und"]), None) for i in range(400)]
    rows += [(900, None, "en", None), (901, "", "de", None), (902, "only one", "it", None), (None, rows[0][1], "en", None), rows[1], (903, "w1 w1 " * 9000, "fr", None)]
    found = collocations(documents(spark, rows), min_count=6, best=80, phrases_at_once=phrases_at_once).collect()
    expected = mined(rows, 6, 80)
    assert sorted(map(tuple, found)) == expected and len(expected) > 100
    assert collocations(documents(spark, rows[:0])).count() == 0


def test_words_spelled_like_language_codes_stay_apart(spark):
    rows = [(1, "the es the es und de", "en", None), (2, "la en la en und de", "es", None), (3, "der und der und", "de", None), (4, "le de le de", None, None)] * 3
    found = collocations(documents(spark, rows), min_count=3).collect()
    assert sorted(map(tuple, found)) == mined(rows, 3, 2000)


def test_trie_bursts_and_spills_without_losing_counts():
    phrases = np.random.default_rng(3).integers(1, 9, (5000, 3)).astype(np.uint64)
    trie, total = PhraseTrie(burst=10), Counter()
    for at in range(0, len(phrases), 500):
        trie.add(phrases[at : at + 500])
        trie.add(phrases[at : at + 500, :2])
        for run in trie.spill(keep=100):
            total.update({(first, rest): n for first, rest, n in run.itertuples(index=False)})
        assert trie.size <= 100
    for run in trie.spill(keep=0):
        for first, rest, n in run.itertuples(index=False):
            total[first, rest] += n
    expected = Counter((int(p[0]), p[1:].tobytes()) for p in phrases) + Counter((int(p[0]), p[1:2].tobytes()) for p in phrases)
    assert trie.size == 0 and total == expected


def test_words_with_one_or_many_followers_are_counted_alike():
    rng = np.random.default_rng(5)
    trie, expected = PhraseTrie(burst=6), Counter()
    for size in (1, 1, 2, 1, 40, 1, 300, 1, 2):
        phrases = rng.integers(1, 5, (size, 2)).astype(np.uint64)
        trie.add(phrases)
        expected.update((int(first), second.tobytes()) for first, second in phrases)
        assert trie.size == len(expected)
    runs = list(trie.spill(keep=0))
    assert {(first, rest): n for run in runs for first, rest, n in run.itertuples(index=False)} == expected

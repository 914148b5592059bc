"""Similar documents found by partition signatures, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shardwise.llm.shared_keys import key_filter, passes
from shardwise.llm.similarity_join import parity_bits, set_signatures, similar_documents
from tests.llm.frames import documents, near_copies, odd_rows


def similar(one, other, percent):
    return 100 * len(one & other) >= percent * len(one | other)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(8)
    checked = 0
    for size in [*range(1, 40), 100, 333, 2000]:
        for _ in range(20):
            base = rng.integers(0, 2**64, size * 2, np.uint64)
            # The worst case: as many shingles differ as the threshold lets through.
            apart = int(rng.integers(0, size * (100 - percent) // percent + 1))
            dropped = int(rng.integers(0, apart + 1))
            one, other = base[:size], base[dropped : size + apart - dropped]
            if similar(set(one.tolist()), set(other.tolist()), percent) and set(one.tolist()) != set(other.tolist()):
                checked += 1
                assert np.intersect1d(set_signatures(np.sort(one), percent), set_signatures(np.sort(other), percent)).size
    assert checked > 200


def test_components_are_those_of_all_similar_pairs(spark):
    rng = random.Random(5)
    # A large family around one text, each member with its own changes, so that many pairs are just below the threshold.
    base = [f"b{i}" for i in range(150)]
    family = []
    for _ in range(60):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3])):
            words[rng.randrange(150)] = f"y{rng.randrange(10**6)}"
        family.append(" ".join(words))
    rows = odd_rows(near_copies(seed=4, groups=6, copies=8, words=60) + near_copies(seed=7, groups=5, copies=6, words=12) + family)
    rows.append((700, rows[0][1].upper()))
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc_id: doc_id for doc_id in sets if doc_id is not None}
    linked = [(a, b) for a in component for b in component if a < b and sets[a] and similar(sets[a], sets[b], 80)]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    expected = sorted((doc_id, len(sets[doc_id]), component[doc_id]) for doc_id, _ in rows if doc_id is not None)
    found = [tuple(row) for row in similar_documents(documents(spark, rows)).collect()]
    assert sorted(row for row in found if row[0] is not None) == expected
    assert [row[2] for row in found if row[0] is None] == [None]


def test_parity_bits_never_exceed_the_differences():
    rng = np.random.default_rng(2)
    for size in (5, 200, 3000):
        base = rng.integers(0, 2**64, 2 * size, np.uint64)
        for apart in (0, 1, size // 3, size):
            bits = np.bitwise_count((parity_bits(base[:size]) ^ parity_bits(base[apart : size + apart])).view(np.uint64)).sum()
            assert bits <= 2 * apart and (bits or not apart)


def test_repeated_ids_and_empty_tables(spark):
    texts = near_copies(groups=3, copies=1)
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (3, texts[1]), (3, texts[2])]
    found = sorted(row.component_id for row in similar_documents(documents(spark, rows)).collect())
    assert found == [1, 1, 1, 1, 3]
    assert similar_documents(documents(spark, [])).count() == 0


def test_key_filter_passes_its_own_keys(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    table = spark.createDataFrame([(int(key),) for key in keys[:1000]], "key long")
    found = key_filter(table, "key")
    passed = passes(keys.view(np.uint64), found)
    assert passed[:1000].all() and passed[1000:].mean() < 0.1
    assert key_filter(table, "key", max_bytes=100) is None

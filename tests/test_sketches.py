"""Heavy hitters keep their error bounds against exact counts."""

from __future__ import annotations

from collections import Counter

import pytest

from shardwise.operators.sketches import heavy_hitters
from shardwise.plans import corpus


def _check(result, exact, epsilon, support):
    n = sum(exact.values())
    got = {r[0]: r[1] for r in result.collect()}
    for item, count in exact.items():
        if count >= support * n:
            assert item in got, item
    for item, estimate in got.items():
        true = exact.get(item, 0)
        assert true >= (support - epsilon) * n, item
        assert true <= estimate <= true + epsilon * n, (item, true, estimate)


@pytest.mark.parametrize("partitions", [1, 7])
def test_skewed_stream_with_small_capacity(spark, partitions):
    # A made-up skewed stream: one item holds a third of the rows, a long tail of singletons.
    items = ["hot"] * 3000 + [f"warm{i % 5}" for i in range(2000)] + [f"cold{i}" for i in range(4000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(partitions)
    _check(heavy_hitters(df, "item", epsilon=0.01, support=0.05), Counter(items), 0.01, 0.05)


def test_corpus_packages(spark, tables):
    exact = {r.package: r.uses for r in corpus.package_use_counts(spark, tables).collect()}
    _check(corpus.approx_popular_packages(spark, tables), exact, 0.001, 0.01)

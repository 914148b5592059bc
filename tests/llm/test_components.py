"""Connected components that grow by further links."""

from __future__ import annotations

from shardwise.llm.components import connected_components, merged_components


def test_components_grow_by_further_links(spark):
    def links(pairs):
        return spark.createDataFrame(pairs, "a long, b long")

    groups = connected_components(links([(5, 6), (6, 7), (1, 2), (8, 9)]))
    found = merged_components(groups, links([(7, 2), (10, 11), (11, 9), (5, 6)])).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (5, 1), (6, 1), (7, 1), (8, 8), (9, 8), (10, 8), (11, 8)]
    assert sorted(map(tuple, merged_components(groups, links([])).collect())) == [(1, 1), (2, 1), (5, 5), (6, 5), (7, 5), (8, 8), (9, 8)]

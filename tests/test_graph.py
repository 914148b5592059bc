"""Node ranks against the exact solution of their equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shardwise.operators.corpus import file_summaries, package_links
from shardwise.operators.graph import page_rank


@pytest.mark.parametrize("cyclic", [False, True])
def test_ranks_solve_their_equations(spark, cyclic):
    rng = random.Random(3)
    links = {(f"n{rng.randrange(20 if cyclic else 60)}", f"n{rng.randrange(20 if cyclic else 90)}") for _ in range(200)}
    links = sorted({(a, b) for a, b in links if a != b} | {("only", "n1"), ("n2", "end")})
    nodes = sorted({node for link in links for node in link})
    matrix = np.zeros((len(nodes), len(nodes)))
    for source in nodes:
        targets = [b for a, b in links if a == source]
        matrix[[nodes.index(t) for t in targets] or slice(None), nodes.index(source)] = 1 / (len(targets) or len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * matrix, np.full(len(nodes), 0.15 / len(nodes)))
    found = {r.node: r for r in page_rank(spark.createDataFrame(links, "source string, target string")).collect()}
    assert sorted(found) == nodes and sum(r.rank for r in found.values()) == pytest.approx(1)
    for node, rank in zip(nodes, exact):
        assert found[node].rank == pytest.approx(rank, rel=1e-4)
        assert found[node].links_in == sum(target == node for _, target in links)


def test_no_links_give_no_ranks(spark):
    assert page_rank(spark.createDataFrame([], "source string, target string")).count() == 0


def test_links_between_packages(spark):
    # Made-up source files.
    files = [
        (1, "package a.b;\nimport x.y.Z;\nimport static  x.y.Z.run;\nimport x.*;\nimport .q;\nimport Top;\nimport a.b.Own;\nimport staticx.A;"),
        (2, "package a.b;\nimport x.y.Z;"), (3, "import x.y.Z;"), (4, None),
    ]
    found = package_links(file_summaries(spark.createDataFrame(files, "file_id long, content string"))).collect()
    assert sorted(map(tuple, found)) == [("a.b", "staticx"), ("a.b", "x"), ("a.b", "x.y"), ("a.b", "x.y.Z")]

"""Ranking the nodes of a graph by who links to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.sinks.files import materialize

STEPS_PER_TABLE = 4


def page_rank(links: DataFrame, damping: float = 0.85, precision: float = 1e-4) -> DataFrame:
    """``node, links_in, rank`` for every node of the distinct ``links (source, target)``; ranks sum to 1.

    The PageRank in which nodes without outgoing links pass their rank on to all.
    That part, like the random jump, is the same for every node, so it scales all
    ranks alike: they are worked out without it and divided by their sum. Only nodes
    with outgoing links then have anything to pass on, and only they take part in
    the steps. Each step passes on what the last one added. The steps end when all
    that is still to come, added to one node, would change it by less than
    ``precision``; a few steps at a time are written as a table, so a lost executor
    does not send the work back to the start.

    ``links`` are read several times; pass a written table.
    """
    sources = materialize(links.groupBy(F.col("source").alias("node")).agg(F.count(F.lit(1)).alias("links_out")), "link-sources")
    share = F.lit(damping) / F.col("links_out")
    shares = materialize(links.join(sources, links.source == sources.node).select("source", "target", share.alias("share")), "link-shares")
    inner = materialize(shares.join(sources.select("node"), F.col("target") == F.col("node"), "left_semi"), "inner-links")
    state = sources.select("node", F.lit(1.0).alias("score"), F.lit(1.0).alias("added"))
    remaining = float("inf")
    while remaining > precision / 2:
        for _ in range(STEPS_PER_TABLE):
            passed = inner.join(state.select(F.col("node").alias("source"), "added"), "source").where("added > 0")
            passed = passed.groupBy(F.col("target").alias("node")).agg(F.sum(F.col("added") * F.col("share")).alias("more"))
            more = F.coalesce("more", F.lit(0.0))
            state = state.join(passed, "node", "left").select("node", (F.col("score") + more).alias("score"), more.alias("added"))
        state = materialize(state, "node-scores")
        remaining = (state.agg(F.sum("added")).first()[0] or 0.0) * damping / (1 - damping)
    received = shares.join(state, shares.source == state.node).groupBy("target").agg(F.count(F.lit(1)).alias("links_in"), F.sum(F.col("score") * F.col("share")).alias("received"))
    nodes = received.select(F.col("target").alias("node"), "links_in", "received").join(sources.select("node"), "node", "full")
    scores = materialize(nodes.select("node", F.coalesce("links_in", F.lit(0)).alias("links_in"), (1 + F.coalesce("received", F.lit(0.0))).alias("score")), "all-scores")
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select("node", "links_in", (F.col("score") / total).alias("rank"))

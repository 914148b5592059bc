"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.sinks.files import materialize


def _rank(step: int, node: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(step), node).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; the component is its smallest id.

    Each step gives every node that one of the nodes within two links which comes
    first in an order drawn anew from a hash, and merges nodes that chose the same
    one. A star becomes one node at once, and the random order makes any other
    graph shrink by a constant factor, so the steps grow with the logarithm of its
    size. Links and labels stay in written tables.

    Links with a null end and links from a node to itself are ignored.
    """
    edges = materialize(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links")
    labels = None
    step = 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(_rank(step, F.col("b"))).alias("first"))
        near = near.select(F.col("a").alias("b"), F.least("first", _rank(step, F.col("a"))).alias("first"))
        chosen = materialize(both.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("first")["node"].alias("to")), "labels")
        if labels is None:
            labels = chosen.select(F.col("node").alias("id"), F.col("to").alias("label"))
        else:
            labels = labels.join(chosen, labels.label == chosen.node, "left").select("id", F.coalesce("to", "label").alias("label"))
        labels = materialize(labels, "labels")
        left = chosen.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        right = chosen.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        edges = materialize(
            edges.join(left, "a").join(right, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a <> b").distinct(),
            "links",
        )
        step += 1
        if edges.isEmpty():
            break
    smallest = materialize(labels.groupBy("label").agg(F.min("id").alias("component")), "labels")
    return labels.join(smallest, "label").select("id", "component")


def merged_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups (id, component)`` of earlier links after further ``links (a, b)``; only what those touch is worked out anew."""
    ends = links
    for end in "ab":
        known = groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_in"))
        ends = ends.join(known, end, "left")
    joined = materialize(connected_components(ends.select(F.coalesce("a_in", "a").alias("a"), F.coalesce("b_in", "b").alias("b"))), "joined-groups")
    changed = joined.select(F.col("id").alias("old"), F.col("component").alias("new"))
    moved = groups.join(changed, groups.component == changed.old, "left").select("id", F.coalesce("new", "component").alias("component"))
    return moved.union(joined.join(groups, "id", "left_anti").select("id", "component"))

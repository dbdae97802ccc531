"""Connected components of large graphs by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.session import checkpoint_root


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node, and the node, to the least of them.

    The larger neighbours hang on from both sides of an edge, the smaller ones
    from its larger end; no step lists pairs of neighbours."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if larger_only:
        both = both.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("next")))
    least = both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("least"))
    linked = both.join(least, "node")
    if larger_only:
        linked = linked.filter("next > node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("next").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return linked.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)`` with an edge to another node.

    ``component`` is the least node reachable.  Large and small stars alternate
    until every node hangs on the least one directly, which takes a number of
    rounds that grows with the logarithm of the graph's size; each round's edges
    are checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
               .distinct().checkpoint())
    before = None
    while True:
        # Equal edges give equal sums; both stars leave a finished graph as it is.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = _stars(_stars(current, True), False).checkpoint()
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())

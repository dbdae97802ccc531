"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlens.llm.staging import written


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links ``a[i]``-``b[i]``: the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links (a, b)``: the smallest id reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, over to its smallest neighbour.  Links
    stay about as many as before and trees flatten in logarithmically many
    rounds.  Self-links only name a node; null ends are ignored.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a is not null and b is not null")
    edges = written(pairs.distinct(), "links")
    before = None
    while True:
        # Larger neighbours of each node to the smallest of its neighbourhood.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.unionByName(both.filter("a = b")).distinct()
        # Smaller neighbours and the node itself to the smallest of them.
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id"))

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import saved


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each component over ``0 .. n - 1`` with the edges ``a[i] - b[i]``."""
    root = np.arange(n)
    while True:
        ends = root[a], root[b]
        apart = ends[0] != ends[1]
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(*ends)[apart], np.minimum(*ends)[apart])
        while not np.array_equal(up := root[root], root):
            root = up


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component is its smallest node.

    Alternates two steps that keep the graph's components: every node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones. The
    edges turn into stars around the smallest nodes within a few rounds. A hub
    costs no more than its edges, and each round is written to shared storage.
    """
    def tie(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs`` holds (node, neighbour); ties neighbours on one side of each node to the least one."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = pairs.join(least, "a")
        if larger:
            tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            own = least.where("least < a").select("a", F.col("least").alias("b"))
            tied = tied.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
        return tied.distinct()

    both = edges.select("a", "b").where("a <> b")
    stars = saved(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    for step in range(most_rounds):
        mirrored = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = saved(tie(tie(mirrored, larger=True), larger=False), f"stars-{step}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())

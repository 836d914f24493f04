"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Smallest node reachable from each node of the links (a, b).

    Returns ``node, label``.  Each round hangs every node and its neighbours under
    the smallest of them; trees fold quickly, so the rounds follow the logarithm of
    the longest chain.  A round that changes no link ends the search.
    """
    edges = work.keep(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct(),
        f"{name}-0")
    step, before = 0, None
    while True:
        step += 1
        # Larger neighbours of a node move to its smallest neighbour ...
        both = edges.union(edges.select("label", "node"))
        low = both.groupBy("node").agg(F.min("label").alias("low")) \
            .select("node", F.least("node", "low").alias("low"))
        large = (both.filter("label > node").join(low, "node")
                 .select(F.col("label").alias("node"), F.col("low").alias("label")).distinct())
        large = work.keep(large, f"{name}-{step}-a")
        # ... then its smaller ones do, and the node itself.
        low = large.groupBy("node").agg(F.min("label").alias("low"))
        small = (large.join(low, "node").filter("label != low")
                 .select(F.col("label").alias("node"), F.col("low").alias("label"))
                 .union(low.select("node", "low")).distinct())
        edges = work.keep(small, f"{name}-{step}-b")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))) \
            .first()
        if state == before:
            return edges
        before = state

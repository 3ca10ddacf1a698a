"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.layout import checkpoint_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate: each node's neighbours are tied to
    its smallest neighbour instead, first the larger ones, then the smaller ones,
    until every node hangs on the smallest of its component.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    c = F.col
    edges = checkpoint_table(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # a node's smallest neighbour takes its larger neighbours
        both = edges.unionByName(edges.select(c("b").alias("a"), c("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), c("a")).alias("least"))
        edges = both.filter("b > a").join(least, "a").select(c("b").alias("a"), c("least").alias("b"))
        # and, along edges that lead down, the smaller ones and the node itself
        edges = edges.filter("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a").select(c("b").alias("a"), c("least").alias("b")).filter("a <> b")
        edges = checkpoint_table(down.unionByName(least.select("a", c("least").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(c("b").alias("node")).distinct().select("node", c("node").alias("component"))
    return edges.select(c("a").alias("node"), c("b").alias("component")).unionByName(roots)

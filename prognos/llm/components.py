"""Connected components of a graph that lies in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.session import pin


def _hook(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest node among them.

    One pass takes each node's larger neighbours, the other its smaller ones;
    in turn they flatten every component to a star around its smallest node.
    """
    if not smaller_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a")
    if smaller_only:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionByName(least.select("a", F.col("least").alias("b")))
    else:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach.

    Returns ``node, component`` for every node but the smallest of each
    component. The edges never leave the executors; the driver sees two numbers
    per round, and the rounds grow with the logarithm of the longest path.
    """
    edges = pin(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = pin(_hook(_hook(edges, False), True))

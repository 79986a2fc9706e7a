"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmind.llm.rows import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the smallest of node and neighbours."""
    ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = stored(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "components")
    linked = ways.join(least, "a")
    if larger:
        linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return linked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the component's smallest node.

    Neighbours are linked to the smallest node nearby, first the larger and then
    the smaller ones, until nothing changes. Minima are combined before the
    shuffle, so a node may have any number of neighbours, and every round is
    written to the shared folder.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a > b").distinct(), "components")
    state = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))

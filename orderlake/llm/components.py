"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import RunTables


def _large_star(run: RunTables, edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its least neighbour."""
    both = run.keep(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "both-ways")
    least = run.keep(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(run: RunTables, edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    least = run.keep(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
    smaller = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(run: RunTables, edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its least node.

    ``edges`` has two integer columns, a and b.  Alternating star operations end
    with each node connected to its component's least node alone.  Only counts
    reach the driver, and no step gathers a node's neighbours.
    """
    edges = run.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        edges = run.keep(_small_star(run, run.keep(_large_star(run, edges), "large-star")), "small-star")
        # Unchanged edges have an unchanged sum of hashes.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()

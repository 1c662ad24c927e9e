"""Connected components of an edge table, by repeated joins in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns a, b of one type).

    The component is its smallest node.  Each round links all larger neighbours of
    a node to its smallest neighbour, then all smaller ones, until nothing changes;
    rounds grow with the logarithm of the longest chain.  Nodes that many edges
    meet are reduced to a minimum before any shuffle.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        # Every edge (a > b): a, the larger end, moves to the smallest neighbour of b.
        large = pairs.join(lowest, pairs["b"] == lowest["node"]).select("a", F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b").where("a > b").distinct()
        pairs = stored(small, "edges")
        seen = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if seen == state:
            break
        state = seen
    roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

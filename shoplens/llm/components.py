"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.storage import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node with an edge; root is the smallest node of its component.

    Takes a table of two columns. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node around it, so the
    number of edges doesn't grow and any component becomes a star within a
    number of rounds that grows with the logarithm of its size. Rounds go on
    until nothing changes. Adaptive execution splits the joins of a node with
    very many edges.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = edges.toDF("a", "b").where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        around = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = around.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(b.alias("a"), F.col("least").alias("b")).where(a != b)
        edges = smaller.unionByName(least.toDF("a", "b")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now

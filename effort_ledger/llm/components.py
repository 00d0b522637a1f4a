"""Connected components of a link table, without gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effort_ledger.llm.frames import checkpointed


def star_forest(links: DataFrame) -> DataFrame:
    """Turn links (a, b) into one row per linked node: (node, root), where root is the smallest
    node of its component. Roots themselves have no row.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour, so paths shrink to stars in a logarithmic number of rounds. Minima combine
    before the shuffle, and the joins are plain equi-joins that Spark can split when a node
    has very many neighbours.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        either = edges.unionByName(edges.select(F.col("root").alias("node"),
                                                F.col("node").alias("root")))
        smallest = either.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = (either.join(smallest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node")
        edges = checkpointed(
            smaller.select("root", "least").where("root <> least").toDF("node", "root")
            .unionByName(smallest.toDF("node", "root")).distinct())
        before, state = state, edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges

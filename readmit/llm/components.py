"""Connected components of a table of links, by rounds of star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from readmit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has the columns a and b.  Returns node and component for all
    nodes that have a link, each component's smallest node included.  Every
    round hangs each node's larger neighbours, then all its neighbours, on the
    smallest one; links end as stars after a few rounds, long chains included.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("digest")).first()
        if state == before or not state.n:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # The smallest neighbours are written first, so that a node with very many links can be split in the join.
        least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least-neighbours")
        larger = materialize(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        least = materialize(larger.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        edges = materialize(
            larger.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.lookup import materialize, materialize_last


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find over ``links`` (a, b): node and component, its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its smallest
    one, then its smaller neighbours are. The number of links never grows and rounds are logarithmic in the
    number of nodes. The steps use minima and joins, so a node with very many links is no single task's.
    """
    return materialize_last(links.sparkSession, lambda: _contract(links), "components")


def _contract(links: DataFrame) -> DataFrame:
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = materialize(large, "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        edges = materialize(small.select("x.a", "x.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now

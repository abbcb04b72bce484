"""Connected components of a link table, as repeated joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours (only larger, or else only smaller ones) to its smallest neighbour."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger_only:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a < b").distinct()
    down = both.where("b < a")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    linked = down.join(least, "a").where("b > least").select(F.col("least").alias("a"), "b")
    return linked.unionAll(least.select(F.col("least").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is the smallest node that can be reached.

    Alternates two steps that keep the components and never add links (each
    node's larger, then its smaller neighbours move to its smallest one) until
    every component is a star round its smallest node. The rounds grow with the
    logarithm of the longest chain; each is checkpointed to the shared folder.
    An empty link table has no nodes; links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    stars = stars.checkpoint()
    digest = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, after = None, stars.agg(*digest).first()
    while after[0] and after != before:
        stars = _toward_minimum(_toward_minimum(stars, larger_only=True), larger_only=False).checkpoint()
        before, after = after, stars.agg(*digest).first()
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())

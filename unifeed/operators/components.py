"""Connected components of an undirected graph, in a number of rounds logarithmic in its depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.session import discard, written


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex below the smallest vertex of its neighbourhood."""
    both = edges.select("v", "parent").unionByName(edges.select(F.col("parent").alias("v"), F.col("v").alias("parent")))
    least = both.groupBy("v").agg(F.min("parent").alias("least")).select("v", F.least("v", "least").alias("least"))
    return both.join(least, "v").where(F.col("parent") > F.col("v")).select(
        F.col("parent").alias("v"), F.col("least").alias("parent")).distinct()


def _parent_minimum(edges: DataFrame) -> DataFrame:
    """Hang a vertex and its smaller neighbours below the smallest of them."""
    least = edges.groupBy("v").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "v").where(F.col("parent") > F.col("least")).select(
        F.col("parent").alias("v"), F.col("least").alias("parent"))
    return moved.unionByName(least.select("v", F.col("least").alias("parent"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex that has an edge with the smallest vertex of its component.

    ``edges`` has orderable columns ``src`` and ``dst``; loops, repeats and nulls are ignored. Returns
    ``v`` and ``label``. Alternating the two steps above turns each component into a star around its
    smallest vertex; the edges of a much-linked vertex stay rows of a plain join, which Spark splits when
    skewed. Only one count and checksum reach the driver in a round.
    """
    stars = written(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("parent")).distinct(), "components")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("v", "parent").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            roots = stars.select(F.col("parent").alias("v"), F.col("parent").alias("label")).distinct()
            return stars.select("v", F.col("parent").alias("label")).unionByName(roots)
        before, old = now, stars
        stars = written(_parent_minimum(_neighbour_minimum(old)), "components")
        discard(old)

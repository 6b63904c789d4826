"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b): the smallest node it can reach.

    Links are hung over to ever smaller nodes until each component is a star around its smallest
    node: in turn, every node hands its larger neighbours, then its smaller ones, to the smallest
    node it knows. Rounds grow with the logarithm of the longest path; the links are never
    collected, and a node with very many links is split over tasks by the joins. Links with a null
    end or of a node with itself are ignored.
    """

    def hang(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        lowest = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "components")
        return edges.join(lowest, "a"), lowest

    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = size
        known, _ = hang(edges.union(edges.select("b", "a")))
        larger = known.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        known, lowest = hang(stored(larger.distinct(), "components"))
        smaller = known.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest.select("a", "low")).distinct(), "components")

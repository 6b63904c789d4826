"""Importance of pages in a table of weighted links, by power iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.workspace import stored

SETTLED = 1e-5  # largest relative change of any page in the last step
STEPS_AT_ONCE = 4  # between two written tables
MOST_STEPS = 400


def importances(links: DataFrame, source: str, target: str, share: str, damping: float = 0.85) -> DataFrame:
    """``page, importance`` for every page that ``links`` lead from or to; importances sum to 1.

    A page passes on ``damping`` of its importance, split over its links by ``share`` (which sum to 1
    per source); the rest, and what pages without links hold, is spread evenly over all pages. That
    even part is the same for every page, so it is left out of the steps and put back by scaling the
    result. Steps go on until no page changes by more than one in 100,000. Pages are joined by a
    number instead of their address, and a page with very many links is combined before each shuffle.
    """
    links = links.select(F.col(source).alias("source"), F.col(target).alias("target"), F.col(share).alias("w"))
    pages = stored(links.select(F.explode(F.array("source", "target")).alias("page")).distinct(), "importance")
    pages = stored(pages.withColumn("id", F.monotonically_increasing_id()), "importance")
    numbered = lambda side, name: pages.select(F.col("page").alias(side), F.col("id").alias(name))
    edges = links.join(numbered("source", "a"), "source").join(numbered("target", "b"), "target").select("a", "b", "w")
    edges = stored(edges, "importance")
    ranks = pages.select("id", F.lit(1.0).alias("now"), F.lit(0.0).alias("last"))
    for _ in range(MOST_STEPS // STEPS_AT_ONCE):
        for _ in range(STEPS_AT_ONCE):
            passed = edges.join(ranks.select(F.col("id").alias("a"), "now"), "a").groupBy("b").agg(F.sum(F.col("w") * F.col("now")).alias("got"))
            ranks = ranks.join(passed, F.col("id") == F.col("b"), "left").select(
                "id", (1 + damping * F.coalesce("got", F.lit(0.0))).alias("next"), F.col("now").alias("last")
            ).withColumnRenamed("next", "now")
        ranks = stored(ranks, "importance")
        total, change = ranks.agg(F.sum("now"), F.max(F.abs(F.col("now") - F.col("last")) / F.col("now"))).first()
        if change is None or change <= SETTLED:
            break
    return pages.join(ranks, "id").select("page", (F.col("now") / F.lit(total or 1.0)).alias("importance"))

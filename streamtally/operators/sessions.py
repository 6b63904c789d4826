"""Visits: a visitor's clicks split wherever nothing was clicked for longer than a gap.

Time is cut into slices as long as the gap. Clicks of one visitor in one slice always belong to the
same visit, so only the first and last click of each slice decide where visits begin. A visitor with
a large share of all clicks (a crawler) is thus spread over tasks slice by slice, and what is
ordered per visitor is at most one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60_000
SLICE = ["user", "slice"]
CLICK_ORDER = ["time", "received_at", "url"]


def floor_to(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned span of ``size_ms`` that holds ``ms``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size_ms))


def sliced_clicks(clicks: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Clicks with a user and a url, identical rows once, with their ``slice``.

    They are partitioned by slice, so what is grouped by slice next needs no further shuffle."""
    named = clicks.where("user is not null and url is not null").select("user", *CLICK_ORDER, floor_to("time", gap_ms).alias("slice"))
    return named.repartition(*SLICE).distinct().select("user", *CLICK_ORDER, "slice")


def _slice_ends(sliced: DataFrame) -> DataFrame:
    place = F.struct(*CLICK_ORDER)
    return sliced.groupBy(*SLICE).agg(F.min(place).alias("first"), F.max(place).alias("last"))


def visit_starts(sliced: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """``user, slice, session_start``: the visit that each slice of ``sliced_clicks`` belongs to."""
    of_user = Window.partitionBy("user").orderBy("slice")
    pause = F.col("first") - F.lag("last").over(of_user)
    begins = F.when(F.coalesce(pause > gap_ms, F.lit(True)), F.col("first"))
    return (
        sliced.groupBy(*SLICE).agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .withColumn("begins", begins)
        .select(*SLICE, F.last("begins", ignorenulls=True).over(of_user).alias("session_start"))
    )


def sessions(sliced: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per visit of ``sliced_clicks``: its first and last time, clicks, distinct pages, entry and exit."""
    starts = visit_starts(sliced, gap_ms)
    at = F.struct("time", "received_at")
    pages = sliced.groupBy(*SLICE, "url").agg(F.count(F.lit(1)).alias("clicks"), F.min(at).alias("first"), F.max(at).alias("last"))
    place = lambda end: F.struct(f"{end}.*", "url")
    return pages.join(starts, SLICE).groupBy("user", "session_start").agg(
        F.max("last.time").alias("session_end"),
        F.sum("clicks").alias("clicks"),
        F.count_distinct("url").alias("pages"),
        F.min(place("first"))["url"].alias("entry_url"),
        F.max(place("last"))["url"].alias("exit_url"),
    )


def steps(sliced: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """``user, from_url, to_url`` for every click of ``sliced_clicks`` that another follows in its visit."""
    in_slice = Window.partitionBy(*SLICE).orderBy(*CLICK_ORDER)
    inside = sliced.select("user", F.col("url").alias("from_url"), F.lead("url").over(in_slice).alias("to_url"))
    following = F.lead("first").over(Window.partitionBy("user").orderBy("slice"))
    across = (
        _slice_ends(sliced)
        .withColumn("next", following)
        .where(F.col("next.time") - F.col("last.time") <= gap_ms)
        .select("user", F.col("last.url").alias("from_url"), F.col("next.url").alias("to_url"))
    )
    return inside.where("to_url is not null").unionByName(across)

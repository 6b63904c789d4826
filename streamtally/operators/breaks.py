"""Breaks: the hour from which an item's share of all traffic differs most from before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.workspace import stored

HOUR_MS = 3_600_000


def _part(count: Column, of: Column) -> Column:
    """count * ln(count / of), 0 for a count of 0."""
    return F.when(count > 0, count * F.log(count / of)).otherwise(F.lit(0.0))


def traffic_breaks(events: DataFrame, item: str, time: str = "time", threshold: float = 6.0, least: int = 10) -> DataFrame:
    """Items whose share of all ``events`` changed, one row each with the hour (epoch ms) it changed at.

    A break splits time at an hour with events, and its score is the log likelihood that two shares,
    before and after, gain over a single one. While an item is silent the score has no peak inside the
    silence, so only the item's own hours and the hours right after them are tried: work grows with
    the hourly counts, not with items times hours. A daily course that all items share makes no break.
    """
    hourly = events.groupBy(F.col(item).alias("item"), (F.col(time) - F.pmod(time, F.lit(HOUR_MS))).alias("hour"))
    hourly = stored(hourly.agg(F.count(F.lit(1)).alias("n")), "breaks")
    # One row per hour with events, so this table is short however many events there are.
    clock = Window.orderBy("hour")
    hours = hourly.groupBy("hour").agg(F.sum("n").alias("all")).select(
        "hour",
        F.sum("all").over(clock).alias("upto"),
        F.lead("hour").over(clock).alias("next"),
        F.col("all"),
    )
    total = F.sum("n").over(Window.partitionBy("item"))
    own = hourly.withColumn("total", total).where(F.col("total") >= least)
    own = own.withColumn("seen", F.sum("n").over(Window.partitionBy("item").orderBy("hour")))
    tried = own.join(F.broadcast(stored(hours, "breaks")), "hour").select(
        "item", "total",
        F.explode(F.array(
            F.struct(F.col("hour").alias("at"), (F.col("seen") - F.col("n")).alias("a"), (F.col("upto") - F.col("all")).alias("passed")),
            F.struct(F.col("next").alias("at"), F.col("seen").alias("a"), F.col("upto").alias("passed")),
        )).alias("x"),
    )
    everything = hours.agg(F.max("upto")).first()[0] or 0
    a, before = F.col("x.a"), F.col("x.passed")
    b, after = F.col("total") - a, F.lit(everything) - before
    score = _part(a, before) + _part(b, after) - _part(F.col("total"), F.lit(everything))
    scored = tried.where((before > 0) & (after > 0)).select(
        "item", F.struct(score.alias("score"), (-F.col("x.at")).alias("at"), a.alias("a"), b.alias("b"), (a / before).alias("before"), (b / after).alias("after")).alias("x")
    )
    best = scored.groupBy("item").agg(F.max("x").alias("x")).where(F.col("x.score") >= threshold)
    return best.select(
        F.col("item").alias(item), (-F.col("x.at")).alias("break_at"), F.col("x.a").alias("count_before"), F.col("x.b").alias("count_after"),
        F.col("x.before").alias("share_before"), F.col("x.after").alias("share_after"), "x.score",
    )

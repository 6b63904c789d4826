"""Alerts: unbroken runs of hot messages of one token."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.feeds import HOT, REJECTED


def hot_runs(judged: DataFrame) -> DataFrame:
    """One row per alert from messages with their ``outcome`` and ``volume``.

    A token's messages are ordered by broker time, then topic, partition and offset; those without
    a key and rejected ones are left out. ``ended_at`` is the time of the message that ended the
    run, null while it lasts.

    Runs are found hour by hour, so a token with very many messages is spread over tasks; then an
    hour's last run is joined with the next hour's first one where both are hot."""
    messages = judged.where(F.col("key").isNotNull() & (F.col("outcome") != REJECTED)).select(
        F.col("key").alias("token"),
        F.struct("timestamp", "topic", "partition", "offset").alias("at"),
        F.floor(F.unix_seconds("timestamp") / 3600).alias("hour"),
        (F.col("outcome") == HOT).alias("hot"),
        "volume",
    )
    hour = Window.partitionBy("token", "hour")
    changed = lambda order: F.coalesce(F.col("hot") != F.lag("hot").over(order), F.lit(True))
    runs = (
        messages.withColumn("changed", changed(hour.orderBy("at")).cast("long"))
        .withColumn("run", F.sum("changed").over(hour.orderBy("at")))
        .groupBy("token", "hour", "run", "hot")
        .agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("messages"), F.max("volume").alias("peak_volume"))
        .withColumn("next", F.lead("at.timestamp").over(hour.orderBy("run")))
        # Null for an hour's first and last run.
        .withColumn("inside", F.when((F.col("run") > 1) & F.col("next").isNotNull(), F.col("hour")))
    )
    in_order = Window.partitionBy("token", "inside").orderBy("at")
    return (
        runs.withColumn("next", F.coalesce("next", F.lead("at.timestamp").over(in_order)))
        .withColumn("changed", ((F.col("run") > 1) | changed(in_order)).cast("long"))
        .withColumn("alert", F.sum("changed").over(in_order))
        .where("hot")
        .groupBy("token", "inside", "alert")
        .agg(
            F.min("at").alias("first"),
            F.max(F.struct("at", "next")).alias("last"),
            F.sum("messages").alias("messages"),
            F.max("peak_volume").alias("peak_volume"),
        )
        .select(
            "token", "first.topic", "first.partition", "first.offset",
            F.col("first.timestamp").alias("started_at"), F.col("last.next").alias("ended_at"), "messages", "peak_volume",
        )
    )

"""Window counts that drop late clicks, and the side table of what was dropped.

One query judges every click once per window and writes the counted and the dropped pairs of a
micro-batch under the same batch id, so together they always hold every click. A click of batch k
is too late for a window that ends at or before the largest time of batches up to k-2, which each
batch records for those after it. The query keeps no Spark state and no watermark: a stop between
batches adds no batch and changes no judgement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.streaming.runner import run_available
from streamtally.streaming.tables import read_batches, write_batch

DROPPED = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("time", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("window_start", T.LongType()), T.StructField("window_end", T.LongType()),
])
_COUNTED = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()), T.StructField("count", T.LongType()),
    T.StructField("latest", T.LongType()),
])


def _latest_times(spark: SparkSession, root: str, batch_id: int) -> dict[int, int | None]:
    """The largest times up to the two batches before ``batch_id``, from what those batches wrote."""
    counted = read_batches(spark, f"{root}/counted", _COUNTED)
    last_two = counted.where(F.col("batch_id").isin(batch_id - 1, batch_id - 2))
    found = dict(last_two.groupBy("batch_id").agg(F.max("latest")).collect())
    for missing in {batch_id - 1, batch_id - 2} - found.keys():  # a batch without clicks wrote no times
        found[missing] = counted.where(F.col("batch_id") <= missing).agg(F.max("latest")).first()[0]
    return found


def late_click_judge(root: str, size_ms: int = 10_000, slide_ms: int = 5_000):
    """``foreachBatch`` function writing the counts and the dropped clicks of a batch under ``root``.

    The largest time is taken while the counts are written and kept for the
    batches that follow; after a stop it is read from the counts."""
    times: dict[int, int | None] = {-1: None}

    def judge(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not {batch_id - 1, batch_id - 2} <= times.keys():
            times.update(_latest_times(batch.sparkSession, root, batch_id))
        before = times.get(batch_id - 1)
        last = F.floor(F.col("time") / slide_ms).cast("long") * slide_ms
        starts = F.sequence(last - (size_ms // slide_ms - 1) * slide_ms, last, F.lit(slide_ms).cast("long"))
        pairs = batch.select("*", F.explode(starts).alias("window_start")).withColumn("window_end", F.col("window_start") + size_ms)
        late = F.coalesce(F.col("window_end") <= F.lit(times.get(batch_id - 2)).cast("long"), F.lit(False))
        # Clicks without a url and late ones count nowhere, but their times do.
        counts = F.count(F.when(~late, F.col("url"))).alias("count")
        counted = pairs.groupBy("url", "window_start", "window_end").agg(counts, F.greatest(F.max("time"), F.lit(before).cast("long")).alias("latest"))
        seen = Observation()
        write_batch(counted.observe(seen, F.max("latest").alias("latest")), f"{root}/counted", batch_id)
        write_batch(pairs.where(late & F.col("url").isNotNull()).select(*DROPPED.names), f"{root}/dropped", batch_id)
        latest = seen.get["latest"]
        times[batch_id] = before if latest is None else latest
        times.pop(batch_id - 3, None)
    return judge


def judge_clicks(click_stream: DataFrame, root: str, checkpoint: str) -> None:
    """Judges the clicks that have arrived; called again, it goes on where it stopped."""
    run_available(click_stream, lambda w: w.foreachBatch(late_click_judge(root)), checkpoint)


def read_counted_windows(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per URL and closed window, without those that came too late."""
    counted = read_batches(spark, f"{root}/counted", _COUNTED)
    latest = counted.agg(F.max("latest").alias("last"))
    counted = counted.where("count > 0").join(F.broadcast(latest), F.col("window_end") <= F.col("last"))
    return counted.groupBy("url", "window_start", "window_end").agg(F.sum("count").alias("count")).select(
        "url", "count", "window_start", "window_end"
    )


def read_late_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Each click and window in which it came too late to count."""
    return read_batches(spark, f"{root}/dropped", DROPPED).drop("batch_id")

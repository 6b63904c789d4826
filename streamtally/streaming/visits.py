"""Click streams whose results stay right however late a click comes: visits under way and carts left behind.

Neither job drops late clicks or waits for a watermark. Each micro-batch works out what its clicks change
and writes just that; the changes of all batches add up to the current table, so their order, their
sizes and replays make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators.asof import last_known
from streamtally.operators.sessions import GAP_MS, floor_to
from streamtally.streaming.runner import run_available
from streamtally.streaming.tables import read_batches, write_batch
from streamtally.workspace import stored

MINUTE_MS, DAY_MS = 60_000, 86_400_000
CART, CHECKOUT = "./cart", "./checkout"
_SLICES = "user string, slice long, first long, last long"
_MINUTES = "window_start long, visits long, started long"
_CLICKS = "user string, time long, paid boolean, day long"
_CARTS = "user string, cart_at long, checkout_at long"
_LATEST = "latest long"


def _visits(slices: DataFrame, gap_ms: int) -> DataFrame:
    """``user, start, end`` of every visit, from the first and last click of each visitor's time slices."""
    merged = slices.groupBy("user", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user").orderBy("slice")
    begins = F.when(F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True)), F.col("first"))
    starts = merged.withColumn("begins", begins).withColumn("start", F.last("begins", ignorenulls=True).over(in_order))
    return starts.groupBy("user", "start").agg(F.max("last").alias("end"))


def visits_writer(root: str, gap_ms: int = GAP_MS):
    """``foreachBatch`` function that corrects the minutes at ``root`` by a micro-batch of clicks.

    Visits of the batch's visitors are formed without and with its clicks. Those that went away are
    taken off their minutes and new ones are added; visits that stay as they were cost nothing more."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = batch.where("user is not null and url is not null").groupBy("user", floor_to("time", gap_ms).alias("slice"))
        new = stored(clicks.agg(F.min("time").alias("first"), F.max("time").alias("last")), "visits_under_way")
        known = read_batches(spark, f"{root}/slices", _SLICES).where(F.col("batch_id") < batch_id).drop("batch_id")
        known = stored(known.join(new.select("user").distinct(), "user", "left_semi"), "visits_under_way")
        before, after = _visits(known, gap_ms).withColumn("n", F.lit(-1)), _visits(known.unionByName(new), gap_ms).withColumn("n", F.lit(1))
        changed = before.unionByName(after).groupBy("user", "start", "end").agg(F.sum("n").alias("n")).where("n <> 0")
        first, last = floor_to("start", MINUTE_MS), floor_to("end", MINUTE_MS)
        minutes = changed.select("n", first.alias("first"), F.explode(F.sequence(first, last, F.lit(MINUTE_MS))).alias("window_start"))
        started = F.when(F.col("window_start") == F.col("first"), F.col("n")).otherwise(0)
        write_batch(minutes.groupBy("window_start").agg(F.sum("n").alias("visits"), F.sum(started).alias("started")), f"{root}/minutes", batch_id)
        write_batch(new, f"{root}/slices", batch_id)

    return write


def follow_visits(clicks: DataFrame, root: str, checkpoint: str) -> None:
    """Brings the minutes at ``root`` up to the clicks that have arrived; called again, it goes on where it stopped."""
    run_available(clicks, lambda w: w.foreachBatch(visits_writer(root)), checkpoint)


def read_visits_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Visits under way, and started, in each minute in which there is one."""
    minutes = read_batches(spark, f"{root}/minutes", _MINUTES).groupBy("window_start")
    return minutes.agg(F.sum("visits").alias("visits"), F.sum("started").alias("started")).where("visits > 0").select(
        "window_start", (F.col("window_start") + MINUTE_MS).alias("window_end"), "visits", "started"
    )


def carts_writer(root: str, patience_ms: int = DAY_MS, cart: str = CART, checkout: str = CHECKOUT):
    """``foreachBatch`` function that matches carts with the checkouts that follow them.

    A new click can only change carts of its visitor that lie within ``patience_ms``, so of the clicks
    stored by earlier batches just those days are read. Each cart gets the first checkout from its time
    on; the earliest one found in any batch is the right one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = batch.where(F.col("user").isNotNull() & F.col("url").isin(cart, checkout))
        clicks = clicks.select("user", "time", (F.col("url") == checkout).alias("paid")).distinct()
        new = stored(clicks.withColumn("day", F.floor(F.col("time") / patience_ms)), "abandoned_carts")
        near = F.explode(F.array(*[F.col("day") + k for k in (-1, 0, 1)]))
        touched = stored(new.select("user", near.alias("day")).distinct(), "abandoned_carts")
        days = [r["day"] for r in touched.select("day").distinct().collect()]  # one number per day that the batch reaches
        known = read_batches(spark, f"{root}/clicks", _CLICKS).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
        around = known.drop("batch_id").join(touched, ["user", "day"], "left_semi").unionByName(new).drop("day").distinct()
        around = stored(around, "abandoned_carts")
        # Times are negated, so the last checkout "before" a cart is the first one after it.
        paid = around.where("paid").select(F.col("user").alias("key"), (-F.col("time")).alias("at"), F.lit(0).alias("place"), F.col("time").alias("value"))
        carts = around.where("not paid").select(F.col("user").alias("key"), (-F.col("time")).alias("moment"), F.col("time").alias("id"))
        matched = last_known(paid, carts, patience_ms).select(
            F.col("key").alias("user"), F.col("id").alias("cart_at"), F.when(F.col("value") <= F.col("id") + patience_ms, F.col("value")).alias("checkout_at")
        )
        write_batch(matched, f"{root}/carts", batch_id)
        write_batch(new, f"{root}/clicks", batch_id, ["day"])
        named = batch.where("user is not null and url is not null")
        write_batch(named.agg(F.max("time").alias("latest")), f"{root}/latest", batch_id)

    return write


def follow_carts(clicks: DataFrame, root: str, checkpoint: str) -> None:
    """Brings the carts at ``root`` up to the clicks that have arrived; called again, it goes on where it stopped."""
    run_available(clicks, lambda w: w.foreachBatch(carts_writer(root)), checkpoint)


def read_carts(spark: SparkSession, root: str, patience_ms: int = DAY_MS) -> DataFrame:
    """Every cart that was paid for, with the time of its checkout, and every one left behind (null)."""
    latest = read_batches(spark, f"{root}/latest", _LATEST).agg(F.max("latest").alias("latest"))
    carts = read_batches(spark, f"{root}/carts", _CARTS).groupBy("user", "cart_at").agg(F.min("checkout_at").alias("checkout_at"))
    over = F.col("checkout_at").isNotNull() | (F.col("cart_at") + patience_ms < F.col("latest"))
    return carts.join(F.broadcast(latest), over).drop("latest")

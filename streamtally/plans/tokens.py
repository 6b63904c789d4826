"""Market-feed jobs over the ``token_feed`` table (Kafka record layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.alerts import hot_runs
from streamtally.operators.asof import last_known
from streamtally.operators.feeds import HOT, REJECTED, screen, screen_outcome, snapshot_metrics
from streamtally.functions.json import is_finite
from streamtally.operators.ranking import top_n
from streamtally.operators.windows import windowed_count
from streamtally.sources.kafka import decode_messages
from streamtally.sources.tables import read_table, table_path
from streamtally.streaming.tables import write_run
from streamtally.workspace import new_work_dir, stored

ID = ["topic", "partition", "offset"]
_HOUR_US = 3_600_000_000


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(read_table(spark, table_path(folder, "token_feed")))


def token_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its 24 h volume and circulating market cap as doubles."""
    return screen(_messages(spark, folder)).select(*ID, "value", "volume", "market_cap")


def hot_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with volume above 10 M and cap below 100 M, text unchanged."""
    return screen(_messages(spark, folder)).where(F.col("outcome") == HOT).select(*ID, "value")


def token_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the screen cannot judge (malformed, non-numeric, missing or non-finite)."""
    return screen(_messages(spark, folder)).where(F.col("outcome") == REJECTED).select(*ID, "value")


def hot_counts(hot: DataFrame, size: str = "10 seconds", slide: str | None = "5 seconds") -> DataFrame:
    """Hot messages per token key and broker-time window."""
    keyed = hot.where(F.col("key").isNotNull()).withColumn("token", F.col("key"))
    return windowed_count(keyed, ["token"], "timestamp", size, slide).select(
        "token", "count", "window_start", "window_end"
    )


def hot_token_counts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Hot messages per token in 10 s windows every 5 s of broker time."""
    return hot_counts(screen(_messages(spark, folder)).where(F.col("outcome") == HOT))


def top_hot_tokens(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` tokens with the most hot messages in each 10 s window."""
    return top_n(hot_token_counts_sliding(spark, folder), ["window_end"], "token", n).select(
        "window_start", "window_end", F.col("rank").cast("int"), "token", "count"
    )


def hot_token_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """When each token became hot, when it stopped, and its peak volume."""
    return hot_runs(screen(_messages(spark, folder)))


_PUBLISHED = "outcome string, messages long, hot long, rejected long, topic string, partition int, offset long"


def publish_hot_tokens(messages: DataFrame, table_dir: str) -> DataFrame:
    """Publishes the hot messages to the table at ``table_dir``, where they replace an earlier run's
    (``streamtally.streaming.tables.read_newest``), if every message can be judged; otherwise the
    table stays as it is.

    Returns one row: ``outcome`` (``published`` or ``failed``), the numbers of messages, hot and
    rejected ones, and the position of the first rejected message."""
    judged = stored(screen(messages).select(*ID, "value", "outcome"), "hot_token_screen")
    rejected = F.col("outcome") == REJECTED
    found = judged.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == HOT).alias("hot"),
        F.count_if(rejected).alias("rejected"),
        F.min(F.when(rejected, F.struct(*ID))).alias("first"),
    ).first()
    if not found["rejected"]:
        write_run(judged.where(F.col("outcome") == HOT).select(*ID, "value"), table_dir)
    row = ("failed" if found["rejected"] else "published", *found[:3], *(found["first"] or (None,) * 3))
    return messages.sparkSession.createDataFrame([row], _PUBLISHED)


def hot_token_screen_strict(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """The screen that publishes all or nothing to ``table_dir`` (by default a new folder in the
    session's work folder): a report of its run over the whole feed."""
    return publish_hot_tokens(_messages(spark, folder), table_dir or new_work_dir(spark, "hot_token_screen_strict"))


def hot_token_backtest(spark: SparkSession, folder: str, horizon: str = "24 hours") -> DataFrame:
    """Each hot alert with its token's price at the start and ``horizon`` later, to test the screen."""
    priced = screen_outcome(snapshot_metrics(_messages(spark, folder), others={"price": "price"}))
    judged = stored(priced.select("key", *ID, "timestamp", "outcome", "volume", "price"), "hot_token_backtest")
    alerts = hot_runs(judged).select("token", *ID, "started_at")
    prices = judged.where(F.col("key").isNotNull() & is_finite(F.col("price")) & (F.col("price") > 0)).select(
        "key", F.unix_micros("timestamp").alias("at"), F.struct(*ID).alias("place"), F.col("price").alias("value")
    )
    moments = F.array("started_at", F.col("started_at") + F.expr(f"INTERVAL {horizon}"))
    lookups = alerts.select("*", F.posexplode(moments).alias("later", "moment")).select(
        F.col("token").alias("key"), F.unix_micros("moment").alias("moment"), F.struct("token", *ID, "started_at", "later").alias("id")
    )
    until = judged.agg(F.max(F.unix_micros("timestamp")).alias("until"))
    found = last_known(prices, lookups, _HOUR_US).join(F.broadcast(until), F.lit(True)).select("id.*", "value", (F.col("moment") <= F.col("until")).alias("known"))
    start, after = F.col("later") == 0, (F.col("later") == 1) & F.col("known")
    return (
        found.groupBy("token", *ID, "started_at")
        .agg(F.max(F.when(start, F.col("value"))).alias("price_at_start"), F.max(F.when(after, F.col("value"))).alias("price_after"))
        .withColumn("growth", F.col("price_after") / F.col("price_at_start"))
    )

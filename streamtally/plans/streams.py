"""Streaming jobs over the raw tables, each run as a real Structured Streaming query.

The table is read as a file stream: by default all of its files form one micro-batch (more
when files land later); ``max_files_per_trigger`` bounds each micro-batch instead, which
is how a large backlog should be consumed. Each job runs until the available input is consumed, in a fresh
folder under the session's shared work folder, and returns what its sink then holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.streaming import jobs as J
from streamtally.streaming.alerts import SILENCE, follow_alerts, read_alerts
from streamtally.streaming.runner import job_paths, run_available
from streamtally.streaming.tables import changed_rows, parquet_append, read_batches, read_changed
from streamtally.streaming.visits import follow_carts, follow_visits, read_carts, read_visits_under_way
from streamtally.sources.tables import stream_table, table_path

_REQUESTS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
])
_PAGE_VIEWS = T.StructType([
    T.StructField("method", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("first_ts_ms", T.LongType()), T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
])
_URL_VIEWS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("window_start", T.LongType()), T.StructField("window_end", T.LongType()),
])
_TOP = T.StructType([
    T.StructField("window_start", T.LongType()), T.StructField("window_end", T.LongType()),
    T.StructField("rank", T.IntegerType()), T.StructField("url", T.StringType()),
    T.StructField("count", T.LongType()),
])
_REPORT = T.StructType([T.StructField("window_end", T.LongType()), T.StructField("report", T.StringType())])
_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
])
_METRICS = T.StructType(_MESSAGE.fields + [
    T.StructField("volume", T.DoubleType()), T.StructField("market_cap", T.DoubleType()),
])


def _counts_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.StringType()), T.StructField("count", T.LongType())])


def _parts(spark: SparkSession, partitions: int | None) -> int:
    return partitions or spark.sparkContext.defaultParallelism


def _table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files: int | None = None,
) -> DataFrame:
    return stream_table(spark, table_path(folder, name), max_files)


def log_requests_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Log lines to an appended request table, each (file, line_no) written once."""
    p = job_paths(spark, "log_requests_stream")
    stream = J.request_stream(_table_stream(spark, folder, "access_log", max_files_per_trigger))
    run_available(stream, parquet_append(p.table()), p.checkpoint, _parts(spark, partitions))
    return spark.read.schema(_REQUESTS).parquet(p.table())


def page_views_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests per method in 10 s / 5 s windows, appended once each window closes."""
    p = job_paths(spark, "page_views_stream")
    stream = J.closed_page_views(_table_stream(spark, folder, "access_log", max_files_per_trigger))
    run_available(stream, parquet_append(p.table()), p.checkpoint, _parts(spark, partitions))
    return spark.read.schema(_PAGE_VIEWS).parquet(p.table())


def url_views_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clicks per URL in 10 s / 5 s windows, appended once each window closes."""
    p = job_paths(spark, "url_views_stream")
    stream = J.closed_url_views(_table_stream(spark, folder, "click_log", max_files_per_trigger))
    run_available(stream, parquet_append(p.table()), p.checkpoint, _parts(spark, partitions))
    return spark.read.schema(_URL_VIEWS).parquet(p.table())


def _ranked_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    report: bool,
    partitions: int | None,
    max_files_per_trigger: int | None = None,
) -> str:
    p = job_paths(spark, name)
    stream = J.closed_url_views(_table_stream(spark, folder, "click_log", max_files_per_trigger))
    writer = J.rank_writer(p.table(), 2, report)
    run_available(stream, lambda w: w.outputMode("append").foreachBatch(writer), p.checkpoint,
                  _parts(spark, partitions))
    return p.table()


def top_urls_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Top-2 URLs of each window, ranked once the window has closed."""
    root = _ranked_stream(spark, folder, "top_urls_stream", False, partitions, max_files_per_trigger)
    return read_batches(spark, root, _TOP).drop("batch_id")


def top_urls_report_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Leaderboard text of each window's top-2 URLs, written once the window has closed."""
    root = _ranked_stream(spark, folder, "top_urls_report_stream", True, partitions, max_files_per_trigger)
    return read_batches(spark, root, _REPORT).drop("batch_id")


def running_url_count_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Changed click totals per URL each micro-batch; returns the latest per URL."""
    p = job_paths(spark, "running_url_count_stream")
    stream = J.url_totals(_table_stream(spark, folder, "click_log", max_files_per_trigger))
    run_available(stream, changed_rows(p.table()), p.checkpoint, _parts(spark, partitions))
    return read_changed(spark, p.table(), _counts_schema("url"), ["url"])


def url_view_counts_merge(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Changed window counts per URL each micro-batch; late clicks correct old windows."""
    p = job_paths(spark, "url_view_counts_merge")
    stream = _table_stream(spark, folder, "click_log", max_files_per_trigger)
    upsert = J.url_window_upserts(p.table(), _URL_VIEWS)
    run_available(stream, lambda w: w.foreachBatch(upsert), p.checkpoint, _parts(spark, partitions))
    return read_changed(spark, p.table(), _URL_VIEWS, ["url", "window_start"])


def running_word_count_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Changed word totals each micro-batch; returns the latest per word."""
    p = job_paths(spark, "running_word_count_stream")
    stream = J.word_totals(J.line_tokens(_table_stream(spark, folder, "text_lines", max_files_per_trigger)))
    run_available(stream, changed_rows(p.table()), p.checkpoint, _parts(spark, partitions))
    return read_changed(spark, p.table(), _counts_schema("word"), ["word"])


def running_word_count_per_record_stream(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One row per token with its word's running total, numbered across micro-batches."""
    p = job_paths(spark, "running_word_count_per_record_stream")
    lines = _table_stream(spark, folder, "text_lines", max_files_per_trigger)
    writer = J.per_token_writer(p.table(), p.table("totals"))
    run_available(J.line_tokens(lines).select("word"), lambda w: w.outputMode("append").foreachBatch(writer),
                  p.checkpoint, _parts(spark, partitions))
    return read_batches(spark, p.table(), _counts_schema("word")).drop("batch_id")


def message_tap_stream(
    spark: SparkSession,
    folder: str,
    label: str = J.RECEIVED_LABEL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every message of the topic echoed with the received-data label."""
    p = job_paths(spark, "message_tap_stream")
    stream = J.tapped_messages(_table_stream(spark, folder, "token_feed", max_files_per_trigger), label)
    run_available(stream, parquet_append(p.table()), p.checkpoint)
    return spark.read.schema(_MESSAGE).parquet(p.table())


def _screen(spark: SparkSession, folder: str, label: str, max_files_per_trigger: int | None = None):
    p = job_paths(spark, "hot_token_screen_stream")
    writer = J.screen_writer(p.table("result"), p.table("quarantine"), label)
    run_available(_table_stream(spark, folder, "token_feed", max_files_per_trigger),
                  lambda w: w.outputMode("append").foreachBatch(writer), p.checkpoint)
    return p


def hot_token_screen_stream(
    spark: SparkSession,
    folder: str,
    label: str = J.RESULT_LABEL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hot messages of the topic with the result label; rejects go to a quarantine table."""
    p = _screen(spark, folder, label, max_files_per_trigger)
    return read_batches(spark, p.table("result"), _MESSAGE).drop("batch_id")


def token_metrics_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Volume and cap of every message appended to a table; unparseable ones quarantined."""
    p = job_paths(spark, "token_metrics_stream")
    writer = J.metrics_writer(p.table(), p.table("quarantine"))
    run_available(_table_stream(spark, folder, "token_feed", max_files_per_trigger),
                  lambda w: w.outputMode("append").foreachBatch(writer), p.checkpoint)
    return read_batches(spark, p.table(), _METRICS).drop("batch_id")


def live_token_alerts(
    spark: SparkSession,
    folder: str,
    silence: str = SILENCE,
    delay: str = "0 seconds",
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """When each token became hot and how that ended: it cooled down, fell silent, or lasts."""
    p = job_paths(spark, "live_token_alerts")
    records = _table_stream(spark, folder, "token_feed", max_files_per_trigger)
    follow_alerts(records, p.table(), p.checkpoint, silence, delay, _parts(spark, partitions))
    return read_alerts(spark, p.table())


def token_board(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current market: the newest snapshot of every token that no tombstone has removed."""
    p = job_paths(spark, "token_board")
    writer = J.board_writer(p.table(), p.table("quarantine"))
    run_available(_table_stream(spark, folder, "token_feed", max_files_per_trigger), lambda w: w.foreachBatch(writer), p.checkpoint)
    board = J.newest_snapshots(read_batches(spark, p.table(), J.BOARD).drop("batch_id")).where("alive")
    return board.select("token", *[f"at.{c}" for c in J.MESSAGE_ID], F.col("at.timestamp").alias("updated_at"), "price", "volume", "market_cap", "holders")


def visits_under_way(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """How many visits are under way, and how many start, in each minute."""
    p = job_paths(spark, "visits_under_way")
    follow_visits(_table_stream(spark, folder, "click_log", max_files_per_trigger), p.table(), p.checkpoint)
    return read_visits_under_way(spark, p.table())


def abandoned_carts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Looks at the cart with the checkout that followed within a day, or none if the cart was left behind."""
    p = job_paths(spark, "abandoned_carts")
    follow_carts(_table_stream(spark, folder, "click_log", max_files_per_trigger), p.table(), p.checkpoint)
    return read_carts(spark, p.table())

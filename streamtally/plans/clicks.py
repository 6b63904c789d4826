"""Clickstream jobs over the ``click_log`` table (user, url, time, received_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.breaks import traffic_breaks
from streamtally.operators.ranking import leaderboard_reports, top_n
from streamtally.operators.running import running_count
from streamtally.operators.sketches import distinct_sketch_estimate
from streamtally.operators.windows import windowed_count
from streamtally.sinks import export_text, url_view_lines
from streamtally.sources.tables import clicks, read_table, table_path
from streamtally.workspace import new_work_dir, shuffle_partitions

URL_VIEW_COLUMNS = ["url", "count", "window_start", "window_end"]


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return clicks(read_table(spark, table_path(folder, "click_log")))


def url_view_counts(click_df: DataFrame, size: str = "10 seconds", slide: str | None = "5 seconds") -> DataFrame:
    """Clicks per URL and window, ``url, count, window_start, window_end``."""
    return windowed_count(click_df, ["url"], "ts", size, slide).select(*URL_VIEW_COLUMNS)


def url_views(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per URL in sliding 10 s windows every 5 s."""
    return url_view_counts(_clicks(spark, folder))


def url_views_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per URL per UTC day."""
    return url_view_counts(_clicks(spark, folder), "1 day", None)


def ranked_urls(counts: DataFrame, n: int = 2) -> DataFrame:
    """Top ``n`` URLs of each window, ``window_start, window_end, rank, url, count``."""
    return top_n(counts, ["window_end"], "url", n).select(
        "window_start", "window_end", F.col("rank").cast("int"), "url", "count"
    )


def top_urls(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` most clicked URLs of each sliding 10 s window."""
    return ranked_urls(url_views(spark, folder), n)


def top_urls_daily(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` most clicked URLs of each UTC day."""
    return ranked_urls(url_views_daily(spark, folder), n)


def top_urls_report(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """One printable leaderboard block per sliding window."""
    return leaderboard_reports(top_urls(spark, folder, n))


def _daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _clicks(spark, folder).where(F.col("user").isNotNull())


def unique_visitors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and clicks per URL per UTC day (exact)."""
    return windowed_count(
        _daily_visits(spark, folder), ["url"], "ts", "1 day", None,
        extra=[F.count_distinct("user").alias("visitors")],
    ).select("url", "window_start", "window_end", "visitors", F.col("count").alias("clicks"))


def unique_visitors_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per URL per UTC day from per-group HLL sketches."""
    return windowed_count(
        _daily_visits(spark, folder), ["url"], "ts", "1 day", None,
        extra=[distinct_sketch_estimate("user").alias("visitors_estimate")],
    ).select("url", "window_start", "window_end", "visitors_estimate")


def running_url_count(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """For every click, the running number of clicks on its URL in event-time order
    (time, then received_at, then user with nulls first)."""
    df = _clicks(spark, folder).select("user", "url", "time", "received_at")
    parts = partitions or shuffle_partitions(spark)
    order = [F.col("time").asc(), F.col("received_at").asc(), F.col("user").asc_nulls_first()]
    return running_count(df, "url", order, parts).select("user", "url", "time", "received_at", "count")


def url_views_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes the URL window counts as UTF-8 ``UrlViewCount{...}`` text lines to ``out_dir``
    (by default a fresh folder under the session's shared work folder) and returns the
    lines read back from the written files."""
    target = out_dir or f"{new_work_dir(spark, 'url_views_export')}/lines"
    export_text(url_view_lines(url_views(spark, folder)), target)
    return spark.read.option("lineSep", "\n").text(target)


def page_traffic_breaks(spark: SparkSession, folder: str, threshold: float = 6.0, least_clicks: int = 10) -> DataFrame:
    """Pages whose share of all clicks jumped or collapsed, with the hour and by how much."""
    clicked = _clicks(spark, folder).select("url", "time")
    return traffic_breaks(clicked, "url", "time", threshold, least_clicks).select(
        "url", "break_at", F.col("count_before").alias("clicks_before"), F.col("count_after").alias("clicks_after"), "share_before", "share_after", "score"
    )

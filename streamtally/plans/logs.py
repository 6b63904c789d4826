"""Access-log jobs over the ``access_log`` table (file, line_no, value)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.windows import event_time
from streamtally.operators import logs as L
from streamtally.operators.summaries import SUMMARIES, quantiles_over, quantiles_per_hour
from streamtally.operators.traces import stack_traces
from streamtally.operators.windows import windowed_count
from streamtally.sources.tables import read_table, table_path
from streamtally.streaming.tables import read_batches, write_run
from streamtally.workspace import new_work_dir

KEY = ["file", "line_no"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "access_log")).select("file", "line_no", "value")


def requests(lines: DataFrame, strict: bool = False, tz: str = "UTC") -> DataFrame:
    """Requests of the log lines, one per (file, line_no). The lines are parsed before the
    de-duplication shuffle, so only the short request columns are shuffled; copies of a
    line parse to identical rows, so whole-row de-duplication suffices."""
    return L.parse_requests(lines, strict=strict, tz=tz).distinct()


def log_requests(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Raw log lines to a request table: time (lenient, epoch ms; log clocks in zone ``tz``),
    method and path."""
    return requests(_lines(spark, folder), tz=tz)


def log_requests_strict(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Requests whose time text is a real date and clock time; other lines are dropped."""
    return requests(_lines(spark, folder), strict=True, tz=tz)


def log_unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every distinct line that is not a request, text unchanged."""
    return L.unparsed_lines(_lines(spark, folder)).distinct()


def log_marker_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines carrying the request-logging marker (``get url ->`` / ``post url ->``)."""
    return L.marker_lines(_lines(spark, folder)).distinct()


def total_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Grand total of distinct marker lines under the label ``TotalRequests``."""
    marker = L.marker_lines(_lines(spark, folder)).select(*KEY).distinct()
    return L.total_requests(marker)


def page_views(requests_df: DataFrame, size: str = "10 seconds", slide: str | None = "5 seconds") -> DataFrame:
    """Requests per method and window: ``method, count, first_ts_ms, window_start,
    window_end``. A tumbling window when ``slide`` is None."""
    return windowed_count(
        requests_df.withColumn("ts", event_time("ts_ms")), ["method"], "ts", size, slide,
        extra=[F.min("ts_ms").alias("first_ts_ms")],
    ).select("method", "count", "first_ts_ms", "window_start", "window_end")


def page_views_sliding(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Requests per method in 10 s windows every 5 s."""
    return page_views(log_requests(spark, folder, tz))


def page_views_daily(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Requests per method per UTC day."""
    return page_views(log_requests(spark, folder, tz), "1 day", None)


def total_page_views_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of any method in 10 s windows every 5 s."""
    return windowed_count(
        log_requests(spark, folder).withColumn("ts", event_time("ts_ms")), [], "ts", "10 seconds", "5 seconds"
    ).select("window_start", "window_end", "count")


def exception_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Stack traces per day of the log clocks and error line: how many, in how many files, from when to when."""
    return (
        stack_traces(_lines(spark, folder))
        .groupBy(F.substring("time", 1, 10).alias("day"), "error")
        .agg(
            F.count(F.lit(1)).alias("traces"),
            F.count_distinct("file").alias("files"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def service_health_hourly(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Requests, responses, server errors, median and 95th percentile response time per UTC hour.

    Lines are counted per hour, status and duration first, so the percentiles are exact and come from
    running totals over the distinct durations of an hour."""
    lines = _lines(spark, folder)
    responses = L.parse_responses(lines, tz).distinct().select("ts_ms", "status", "duration_ms")
    seen = requests(lines, tz=tz).select("ts_ms").unionByName(responses, allowMissingColumns=True)
    hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))
    counts = seen.groupBy(hour.alias("window_start"), "status", "duration_ms").agg(F.count(F.lit(1)).alias("n"))
    answered = F.when(F.col("status").isNotNull(), F.col("n")).otherwise(0)
    of_hour = Window.partitionBy("window_start")
    counts = counts.withColumn("upto", F.sum(answered).over(of_hour.orderBy("duration_ms"))).withColumn("all", F.sum(answered).over(of_hour))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("duration_ms")))

    return counts.groupBy("window_start").agg(
        F.sum(F.col("n") - answered).alias("requests"),
        F.sum(answered).alias("responses"),
        F.sum(F.when(F.col("status").between(500, 599), F.col("n")).otherwise(0)).alias("server_errors"),
        percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"),
    ).select("window_start", (F.col("window_start") + 3_600_000).alias("window_end"), "requests", "responses", "server_errors", "median_ms", "p95_ms")


def add_response_hours(lines: DataFrame, table: str, tz: str = "UTC") -> None:
    """Adds the response times in new log ``lines`` to the hourly summaries at ``table``; stored hours are not read."""
    write_run(quantiles_per_hour(L.parse_responses(lines, tz).distinct(), "duration_ms", "ts_ms"), table)


def response_times_at(spark: SparkSession, table: str, hours: int = 24) -> DataFrame:
    """Responses and estimated percentiles of their times over the last ``hours``, at the end of every hour at ``table``."""
    levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    found = quantiles_over(read_batches(spark, table, SUMMARIES), hours, levels)
    return found.select(F.col("hour_end").alias("window_end"), F.col("n").alias("responses"), *levels)


def response_times_rolling(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Summaries of the whole access log, written to ``table`` (by default a new one in the work
    folder), and the response times of the last 24 hours read from them."""
    table = table or new_work_dir(spark, "response_times")
    add_response_hours(_lines(spark, folder), table)
    return response_times_at(spark, table)

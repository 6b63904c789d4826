"""Visitor jobs over the ``click_log`` table: visits, navigation paths and returning visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators import paths
from streamtally.operators.funnels import steps_reached
from streamtally.operators.importance import importances
from streamtally.operators.partners import top_partners
from streamtally.operators.sessions import GAP_MS, floor_to, sessions, sliced_clicks, steps
from streamtally.operators.summaries import SUMMARIES, distinct_over, distinct_per_hour
from streamtally.sources.tables import read_table, table_path
from streamtally.streaming.tables import read_batches, write_run
from streamtally.workspace import new_work_dir, stored

_DAY_MS = 86_400_000


def _sliced(spark: SparkSession, folder: str, gap_ms: int) -> DataFrame:
    """The clicks in slices, stored because visits and steps read them twice."""
    return stored(sliced_clicks(read_table(spark, table_path(folder, "click_log")), gap_ms), "visits")


def click_sessions(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits separated by more than ``gap_ms`` without a click, with entry page, exit page and size."""
    sliced = sliced_clicks(read_table(spark, table_path(folder, "click_log")), gap_ms)
    return sessions(sliced, gap_ms).select(
        "user", "session_start", "session_end", "clicks", "pages", "entry_url", "exit_url"
    )


def page_transitions(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """How often visitors go from one page directly to another, and each next page's share."""
    pairs = steps(_sliced(spark, folder, gap_ms), gap_ms).groupBy("from_url", "to_url").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("user").alias("visitors")
    )
    pairs = stored(pairs, "visits")
    leaving = pairs.groupBy("from_url").agg(F.sum("steps").alias("leaving"))
    return pairs.join(leaving, "from_url").select(
        "from_url", "to_url", "steps", "visitors", (F.col("steps") / F.col("leaving")).alias("share")
    )


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors first seen on a UTC day, how many clicked on each day from then on."""
    clicks = read_table(spark, table_path(folder, "click_log")).where("user is not null and url is not null")
    days = clicks.select("user", floor_to("time", _DAY_MS).alias("day_start")).distinct()
    cohorts = days.withColumn("cohort_start", F.min("day_start").over(Window.partitionBy("user")))
    counts = cohorts.groupBy("cohort_start", "day_start").agg(F.count(F.lit(1)).alias("visitors"))
    on_first_day = F.when(F.col("day_start") == F.col("cohort_start"), F.col("visitors"))
    return counts.withColumn("cohort_size", F.max(on_first_day).over(Window.partitionBy("cohort_start"))).select(
        "cohort_start", "day_start", "visitors", "cohort_size", (F.col("visitors") / F.col("cohort_size")).alias("retention")
    )


def purchase_funnel(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """How many visits of each UTC day go from a product to the cart and on to the checkout, in that order."""
    funnel = [F.col("url").startswith("./prod?id="), F.col("url") == "./cart", F.col("url") == "./checkout"]
    reached = steps_reached(_sliced(spark, folder, gap_ms), funnel, gap_ms)
    reaching = [F.count_if(F.col("reached") >= k + 1).alias(f"step{k}") for k in range(len(funnel))]
    days = reached.groupBy(floor_to("session_start", _DAY_MS).alias("day_start")).agg(F.count(F.lit(1)).alias("all"), *reaching)
    return days.select("day_start", "all", F.posexplode(F.array(*[f"step{k}" for k in range(len(funnel))])).alias("place", "visits")).select(
        "day_start", (F.col("place") + 1).alias("step"), "visits", (F.col("visits") / F.col("all")).alias("share")
    )


def page_importance(spark: SparkSession, folder: str, damping: float = 0.85, gap_ms: int = GAP_MS) -> DataFrame:
    """How important each page is, where a page matters if visitors reach it from pages that matter."""
    links = page_transitions(spark, folder, gap_ms).select("from_url", "to_url", "share")
    return importances(links, "from_url", "to_url", "share", damping).withColumnRenamed("page", "url")


def frequent_paths(spark: SparkSession, folder: str, one_in: int = 1000, gap_ms: int = GAP_MS) -> DataFrame:
    """Typical paths through the site: every sequence of pages, of any length, that one in ``one_in`` visits follows."""
    return paths.frequent_paths(_sliced(spark, folder, gap_ms), one_in, gap_ms)


def also_viewed(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Recommendations: for each product the ``n`` others that most of its visitors also looked at."""
    product = F.regexp_extract("url", r"^\./prod\?id=([0-9]+)", 1)
    clicks = read_table(spark, table_path(folder, "click_log")).where(F.col("user").isNotNull() & F.col("url").startswith("./prod?id="))
    found = top_partners(clicks.select("user", product.alias("item")).where("item <> ''"), n)
    return found.select(F.col("item").alias("product"), "rank", F.col("partner").alias("also_viewed"), "common")


def add_visitor_hours(clicks: DataFrame, table: str) -> None:
    """Adds the visitors of new ``clicks`` to the hourly summaries at ``table``; stored hours are not read."""
    write_run(distinct_per_hour(clicks.where("user is not null and url is not null"), "user"), table)


def active_visitors_at(spark: SparkSession, table: str) -> DataFrame:
    """Estimated visitors of the last 24 hours and 7 days at the end of every hour in the summaries at ``table``."""
    hours = read_batches(spark, table, SUMMARIES)
    return distinct_over(hours, 24, "visitors_day").join(distinct_over(hours, 7 * 24, "visitors_week"), "hour_end").withColumnRenamed("hour_end", "window_end")


def active_visitors(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Summaries of the whole click log, written to ``table`` (by default a new one in the work
    folder), and the active visitors read from them."""
    table = table or new_work_dir(spark, "active_visitors")
    add_visitor_hours(read_table(spark, table_path(folder, "click_log")), table)
    return active_visitors_at(spark, table)

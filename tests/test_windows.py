from pyspark.sql import functions as F

from streamtally.operators.ranking import leaderboard_reports, top_n
from streamtally.plans import clicks
from streamtally.plans.clicks import ranked_urls, url_view_counts
from streamtally.sinks import url_view_lines
from streamtally.sources.tables import clicks as as_clicks

# Clicks made up for the test.
CLICKS = [("u", "./start", 0), ("u", "./basket", 1000), ("u", "./start", 4999), ("u", "./saved", 5000),
          ("u", "./basket", 9999), ("u", "./saved", 10000)]


def _clicks(spark, rows=CLICKS):
    return as_clicks(spark.createDataFrame(rows, "user string, url string, time long"))


def test_sliding_windows_and_top2(spark):
    counts = url_view_counts(_clicks(spark))
    got = {(r.window_start, r.url): r["count"] for r in counts.collect()}
    assert got == {
        (-5000, "./start"): 2, (-5000, "./basket"): 1,
        (0, "./basket"): 2, (0, "./start"): 2, (0, "./saved"): 1,
        (5000, "./saved"): 2, (5000, "./basket"): 1,
        (10000, "./saved"): 1,
    }
    top = {(r.window_start, r["rank"]): r.url for r in ranked_urls(counts).collect()}
    assert top == {
        (-5000, 1): "./start", (-5000, 2): "./basket",
        (0, 1): "./basket", (0, 2): "./start",
        (5000, 1): "./saved", (5000, 2): "./basket",
        (10000, 1): "./saved",
    }


def test_counts_sum_to_twice_clicks_and_ignore_partitioning(spark, sf001):
    c = clicks.url_views(spark, sf001)
    n = spark.read.parquet(f"{sf001}/click_log.parquet").where("url is not null").count()
    assert c.agg(F.sum("count")).first()[0] == 2 * n
    shuffled = url_view_counts(as_clicks(spark.read.parquet(f"{sf001}/click_log.parquet").repartition(3)))
    assert c.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(c).count() == 0


def test_top_n_is_prefix_of_top_n_plus_one(spark, sf001):
    counts = clicks.url_views(spark, sf001)
    t2 = ranked_urls(counts, 2)
    t3 = ranked_urls(counts, 3).where("rank <= 2")
    assert t2.exceptAll(t3).count() == 0 and t3.exceptAll(t2).count() == 0


def test_report_layout(spark):
    ranked = spark.createDataFrame(
        [(1709287195000, 1709287205000, 1, "./item?no=7", 3), (1709287195000, 1709287205000, 2, "./a", 1)],
        "window_start long, window_end long, rank int, url string, count long",
    )
    report = leaderboard_reports(ranked).first()["report"]
    rule = "=" * 49
    assert report == (
        f"{rule}\n窗口结束时间:2024-03-01 10:00:05.0\nNo.1 url:./item?no=7 浏览量:3\nNo.2 url:./a 浏览量:1\n{rule}\n"
    )


def test_report_time_fraction(spark):
    from streamtally.functions.render import millis_text
    df = spark.createDataFrame([(1500,), (1050,), (0,), (-1,)], "t long")
    got = [r[0] for r in df.select(millis_text(F.col("t"))).collect()]
    assert got == ["1970-01-01 00:00:01.5", "1970-01-01 00:00:01.05", "1970-01-01 00:00:00.0",
                   "1969-12-31 23:59:59.999"]


def test_url_view_count_record(spark):
    df = spark.createDataFrame([("./item?no=7", 3, 1709287195000, 1709287205000)],
                               "url string, count long, window_start long, window_end long")
    assert url_view_lines(df).first()["value"] == (
        "UrlViewCount{url='./item?no=7', count=3, windowStart=1709287195000, windowEnd=1709287205000}"
    )


def test_top_n_keeps_short_groups(spark):
    df = spark.createDataFrame([("w", "b", 1), ("w", "a", 1), ("v", "z", 5)], "g string, item string, count long")
    got = sorted((r.g, r["rank"], r.item) for r in top_n(df, ["g"], "item", 2).collect())
    assert got == [("v", 1, "z"), ("w", 1, "a"), ("w", 2, "b")]


def test_top_n_refuses_streams(spark, sf001):
    import pytest
    from streamtally.sources.tables import stream_table
    stream = stream_table(spark, f"{sf001}/click_log.parquet")
    with pytest.raises(ValueError):
        top_n(stream, ["url"], "user", 2)

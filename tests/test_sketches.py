import random

from pyspark.sql import functions as F

from streamtally.operators.sketches import approx_distinct, frequent_items
from streamtally.plans import clicks, words


def test_frequent_items_bounds_on_skewed_input(spark):
    rnd = random.Random(3)
    items = ["hot"] * 4000 + ["warm"] * 300 + [f"w{rnd.randint(0, 20000)}" for _ in range(30000)] + ["edge"] * 34
    rnd.shuffle(items)
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(12)
    support = 0.002
    got = {r.word: r.estimate for r in frequent_items(df, "word", support).collect()}
    total = len(items)
    exact = {}
    for w in items:
        exact[w] = exact.get(w, 0) + 1
    for w, c in exact.items():
        if c >= support * total:
            assert w in got
        if c < support * total / 2:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= support * total / 2


def test_top_words_approx_on_text(spark, sf001):
    counts = {r.word: r["count"] for r in words.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.estimate for r in words.top_words_approx(spark, sf001).collect()}
    s = 0.001
    for w, c in counts.items():
        if c >= s * total:
            assert w in got
        if c < s * total / 2:
            assert w not in got
    assert all(abs(got[w] - counts[w]) <= s * total / 2 for w in got)


def test_distinct_words_within_three_percent(spark, sf001):
    exact = words.word_count(spark, sf001).count()
    est = words.distinct_words_approx(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.03 * exact


def test_approx_distinct_small(spark):
    df = spark.createDataFrame([(str(i % 500),) for i in range(5000)], "word string")
    est = approx_distinct(df, "word").first()[0]
    assert abs(est - 500) <= 15


def test_unique_visitors_estimates_within_ten_percent(spark, sf001):
    exact = clicks.unique_visitors_daily(spark, sf001)
    approx = clicks.unique_visitors_daily_approx(spark, sf001)
    joined = exact.join(approx, ["url", "window_start", "window_end"], "full_outer")
    assert joined.where(F.col("visitors").isNull() | F.col("visitors_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("visitors_estimate") - F.col("visitors")) > 0.1 * F.col("visitors")).count() == 0
    assert exact.where("visitors > clicks").count() == 0


def test_empty_strings_count_as_values(spark):
    words = spark.createDataFrame([("",), ("a",), ("",)], "word string")
    assert round(approx_distinct(words, "word").first()[0]) == 2
    assert round(approx_distinct(words.where("word = ''"), "word").first()[0]) == 1

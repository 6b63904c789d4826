import random

from pyspark.sql import functions as F

from streamtally.operators.running import running_count


def test_running_count_splits_a_hot_key(spark):
    rnd = random.Random(7)  # rows made up for the test, one key holding about 40 %
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 50)}"
        rows.append((key, rnd.randint(0, 500), rnd.choice([None, "a", "b"])))
    rows += [("hot", 5, "a")] * 7 + [("z", 1, None)] * 3  # identical rows
    df = spark.createDataFrame(rows, "key string, t long, u string")
    out = running_count(df, "key", [F.col("t").asc(), F.col("u").asc_nulls_first()], partitions=16)
    got = sorted((r.key, r.t, r.u or "", r["count"]) for r in out.collect())
    expected = []
    per_key = {}
    for key, t, u in sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or "")):
        per_key[key] = per_key.get(key, 0) + 1
        expected.append((key, t, u or "", per_key[key]))
    assert got == sorted(expected)


def test_running_count_empty(spark):
    df = spark.createDataFrame([], "key string, t long")
    assert running_count(df, "key", [F.col("t").asc()], partitions=4).count() == 0


def test_running_count_keeps_times_around_the_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = [1730611800000000, 1730615400000000]  # 2024-11-03 05:30 and 06:30 UTC
        df = spark.createDataFrame([("k", m) for m in micros], "key string, m long").withColumn("at", F.timestamp_micros("m"))
        got = running_count(df, "key", [F.col("m").asc()], partitions=2).select("m", F.unix_micros("at"), "count").orderBy("m")
        assert [tuple(r) for r in got.collect()] == [(micros[0], micros[0], 1), (micros[1], micros[1], 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

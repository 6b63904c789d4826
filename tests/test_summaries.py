"""Estimates from hourly summaries against exact results over the raw rows."""

import duckdb
import numpy as np
from pyspark.sql import functions as F

from streamtally.operators.logs import parse_responses
from streamtally.plans import logs, visits

HOUR = 3_600_000


def test_active_visitors_within_five_percent(spark, sf001, tmp_path):
    clicks = spark.read.parquet(f"{sf001}/click_log.parquet")
    table = str(tmp_path / "hours")
    # Hours come in two runs that share some hours.
    visits.add_visitor_hours(clicks.where("time % 3 = 0"), table)
    visits.add_visitor_hours(clicks.where("time % 3 <> 0"), table)
    got = {r.window_end: (r.visitors_day, r.visitors_week) for r in visits.active_visitors_at(spark, table).collect()}
    exact = duckdb.sql(f"""
        WITH c AS (SELECT DISTINCT "user", floor(time / {HOUR}.0)::BIGINT * {HOUR} + {HOUR} AS h FROM '{sf001}/click_log.parquet'
                   WHERE "user" IS NOT NULL AND url IS NOT NULL), ends AS (SELECT DISTINCT h AS e FROM c)
        SELECT e, count(DISTINCT "user") FILTER (h > e - 24 * {HOUR}), count(DISTINCT "user")
        FROM ends JOIN c ON h <= e AND h > e - 168 * {HOUR} GROUP BY e""").fetchall()
    assert sorted(got) == sorted(e for e, _, _ in exact)
    for e, day, week in exact:
        assert abs(got[e][0] - day) <= 0.05 * day and abs(got[e][1] - week) <= 0.05 * week


def test_response_percentiles_within_half_a_percent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_log.parquet")
    rows = parse_responses(lines).distinct().select("ts_ms", "duration_ms").toPandas()
    end = (rows.ts_ms // HOUR * HOUR + HOUR).to_numpy()
    got = logs.response_times_rolling(spark, sf001).collect()
    assert sorted(r.window_end for r in got) == sorted(set(end.tolist()))
    for r in got:
        times = rows.duration_ms.to_numpy()[(end <= r.window_end) & (end > r.window_end - 24 * HOUR)]
        assert r.responses == len(times) and r.p50_ms <= r.p95_ms <= r.p99_ms
        for level, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert np.mean(times <= value) >= level - 0.005 and np.mean(times < value) <= level + 0.005

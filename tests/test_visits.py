"""Funnels and importances on rows made up for the tests, against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from streamtally.operators.funnels import steps_reached
from streamtally.operators.importance import importances
from streamtally.operators.sessions import GAP_MS, sliced_clicks
from streamtally.plans import visits


def test_funnel_steps_span_slices(spark):
    rng = random.Random(6)
    funnel = ["a", "b", "a", "c"]
    rows = []
    for user in range(60):
        time = 0
        for _ in range(rng.randrange(1, 14)):
            time += rng.choice([1, 60_000, GAP_MS - 1, GAP_MS, GAP_MS + 1 if rng.random() < 0.2 else 5])
            rows.append((str(user), rng.choice("abcd"), time, None))
    clicks = spark.createDataFrame(rows, "user string, url string, time long, received_at timestamp").distinct()
    expected = {}
    start = last = reached = None
    for user, url, time in sorted({r[:3] for r in rows}, key=lambda r: (r[0], r[2], r[1])):
        if last is None or last[0] != user or time - last[1] > GAP_MS:
            start, reached = time, 0
        if reached < len(funnel) and url == funnel[reached]:
            reached += 1
        expected[user, start] = reached
        last = user, time
    got = steps_reached(sliced_clicks(clicks), [F.col("url") == x for x in funnel])
    assert {(r.user, r.session_start): r.reached for r in got.collect()} == expected


def test_importances_solve_the_equations(spark, sf001):
    links = visits.page_transitions(spark, sf001).select("from_url", "to_url", "share").toPandas()
    pages = sorted({*links.from_url, *links.to_url})
    at = {page: i for i, page in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    moves[links.to_url.map(at), links.from_url.map(at)] = links.share
    moves[:, moves.sum(0) == 0] = 1 / len(pages)
    exact = np.linalg.solve(np.eye(len(pages)) - 0.85 * moves, np.full(len(pages), 0.15 / len(pages)))
    got = {r.url: r.importance for r in visits.page_importance(spark, sf001).collect()}
    assert sorted(got) == pages
    assert np.allclose([got[page] for page in pages], exact, rtol=3e-4)


def test_importances_of_a_long_chain(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1), 1.0) for i in range(60)], "a string, b string, w double")
    got = {int(r.page): r.importance for r in importances(chain, "a", "b", "w").collect()}
    raw = [1.0]
    for _ in range(60):
        raw.append(1 + 0.85 * raw[-1])
    assert np.allclose([got[i] for i in range(61)], np.array(raw) / sum(raw), rtol=3e-4)
    assert importances(chain.limit(0), "a", "b", "w").count() == 0


def test_clicks_are_shuffled_once_by_slice(spark):
    clicks = spark.createDataFrame([("a", "./home", 1, None)], "user string, url string, time long, received_at timestamp")
    pages = sliced_clicks(clicks).groupBy("user", "slice", "url").count()
    assert pages._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1

"""Frequent paths on rows made up for the tests, against every subsequence of every visit."""

import random
from collections import Counter
from itertools import combinations

from streamtally.operators.paths import frequent_paths
from streamtally.operators.sessions import GAP_MS, sliced_clicks

SCHEMA = "user string, url string, time long, received_at timestamp"


def test_paths_equal_all_subsequences(spark):
    rng = random.Random(4)
    rows, follows = [], Counter()
    for visit in range(120):
        pages = [rng.choice("aabcd") if rng.random() < 0.9 else f"rare{visit}" for _ in range(rng.randrange(1, 8))]
        start = visit % 2 * 10 * GAP_MS
        rows += [(str(visit // 2), page, start + i * GAP_MS, None) for i, page in enumerate(pages)]
        follows.update({path for n in range(2, len(pages) + 1) for path in combinations(pages, n)})
    clicks = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = {tuple(r.path): (r.visits, r.share) for r in frequent_paths(sliced_clicks(clicks), one_in=20).collect()}
    assert got == {path: (n, n / 120) for path, n in follows.items() if n >= 6}
    assert max(map(len, got)) > 3


def test_paths_have_no_longest_length(spark):
    pages = [f"p{i % 7}" if i % 3 else "home" for i in range(14)]
    clicks = spark.createDataFrame([(user, page, i, None) for user in "ab" for i, page in enumerate(pages)], SCHEMA)
    got = [tuple(r.path) for r in frequent_paths(sliced_clicks(clicks)).collect()]
    assert set(got) == {path for n in range(2, 15) for path in combinations(pages, n)} and len(got) == len(set(got))


def test_a_single_visit_makes_no_path(spark):
    clicks = spark.createDataFrame([("a", page, i, None) for i, page in enumerate("xyxy")], SCHEMA)
    assert frequent_paths(sliced_clicks(clicks)).count() == 0

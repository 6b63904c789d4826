"""Items that share users, on rows made up for the tests, against all pairs."""

import random
from collections import defaultdict

import pytest

from streamtally.operators.partners import top_partners


@pytest.mark.parametrize("most_listed", [1, 6, 500])
@pytest.mark.parametrize("most_paired", [1, 6, 500])
def test_partners_equal_all_pairs(spark, most_paired, most_listed):
    rng = random.Random(8)
    views = {(f"u{u}", str(int(rng.triangular(0, 80, 5)))) for u in range(60) for _ in range(rng.choice([2, 5, 9]))}
    views |= {(f"crawler{k}", str(i)) for k in range(3) for i in range(200) if i % 3 != k}
    users = defaultdict(set)
    for user, item in views:
        users[item].add(user)
    expected = set()
    for a in users:
        common = [(-len(users[a] & users[b]), len(users[b]), b) for b in users if b != a]
        best = sorted(c for c in common if c[0] <= -2)[:5]
        expected |= {(a, rank, b, -n) for rank, (n, _, b) in enumerate(best, 1)}
    unnamed = [(None, "1"), (None, "2"), ("u1", None), ("u2", None)]
    rows = spark.createDataFrame([*views, *list(views)[:20], *unnamed * 2], "user string, item string")
    found = [tuple(r) for r in top_partners(rows, most_paired=most_paired, most_listed=most_listed).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_no_views_make_no_partners(spark):
    assert top_partners(spark.createDataFrame([], "user string, item string")).count() == 0

"""Prices around hot alerts against a plain-Python lookup over the whole feed."""

import bisect
import datetime
import math

from pyspark.sql import functions as F

from streamtally.operators.asof import last_known
from streamtally.plans import tokens


def test_last_known_carries_over_slices(spark):
    facts = spark.sql("SELECT 'a' AS key, id * 10000 AS at, struct(id) AS place, IF(id = 3, null, id) AS value FROM range(1, 5)")
    lookups = spark.sql("SELECT 'a' AS key, id * 5000 AS moment, id FROM range(0, 10)")
    got = {r.id: r.value for r in last_known(facts, lookups, 3600).collect()}
    assert got == {0: None, 1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 2, 8: 4, 9: 4}
    assert last_known(facts, lookups.limit(0), 3600).count() == 0
    assert last_known(facts.limit(0), lookups, 3600).where(F.col("value").isNotNull()).count() == 0

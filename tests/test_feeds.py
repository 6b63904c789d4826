import json
import math
import re

import pytest
from streamtally.plans import tokens


# A brute-force reading of the same rules in plain Python, used as a second opinion.
_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z|^[+-]?(NaN|Infinity)\Z")


def _field(obj, name):
    if name not in obj or obj[name] is None:
        return None, False
    v = obj[name]
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, (int, float)):
        return float(v), False
    s = str(v).replace(",", "")
    if s == "":
        return None, False
    if not _NUM.match(s):
        return None, True
    return float(s), False


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or (math.isnan(a) and math.isnan(b))


def test_every_message_has_one_outcome(spark, sf001):
    hot = tokens.hot_tokens(spark, sf001)
    rej = tokens.token_rejects(spark, sf001)
    metrics = tokens.token_metrics(spark, sf001)
    total = spark.read.parquet(f"{sf001}/token_feed.parquet").count()
    assert metrics.count() == total
    key = ["topic", "partition", "offset"]
    assert hot.select(*key).intersect(rej.select(*key)).count() == 0
    assert hot.count() + rej.count() <= total

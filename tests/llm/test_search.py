"""Ranked search against plain Python over all documents, on texts made up for the tests."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm import search as S

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(_TERM, text or "")]


def _expected(docs, items, count):
    terms = {i: Counter(_terms(text)) for i, text in docs}
    documents = sum(bool(t) for t in terms.values())
    total = sum(t.total() for t in terms.values())
    df = Counter(term for t in terms.values() for term in t)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for item, text in items:
        scores = []
        for i, held in terms.items():
            m = 100 - 25 + (25 * held.total() * documents) // total
            score = sum(weight[t] * ((10**9 * held[t]) // (1000 * held[t] + 12 * m)) for t in _terms(text) if held[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(60_000)]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(1500)]
    made += ["Été-été É 漢字 a_b A", None, "", "?!", "w1 " * 5000, "x" * 100_000] + made[:40] * 3
    docs = list(enumerate(made))
    rng.shuffle(docs)
    return docs


def test_best_documents_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, term int, shard string").repartition(3)
    rng = random.Random(10)
    written = [text for _, text in texts if text]
    items = [(k, " ".join(rng.choice(written).split()[:30])) for k in range(70)]
    items += [(100, "ÉTÉ a, a; W1"), (101, "unknown"), (102, None), (103, "w1 w2 w1")]
    queries = spark.createDataFrame(items + items[:3], "item_id long, text string")
    index = S.build_index(docs, shard_bytes=20_000)
    assert index.lists.select("shard").distinct().count() > 5
    got = sorted(tuple(r) for r in S.search(index, queries).collect())
    assert got == _expected(texts, items, 20)


def test_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [tuple(r)[:3] for r in S.search(S.build_index(docs), queries).collect()] == [(1, 1, 1)]
    assert S.search(S.build_index(docs), queries.limit(0)).count() == 0
    assert S.search(S.build_index(docs.limit(0)), queries).count() == 0


def _made_shard(terms, documents):
    rng = np.random.default_rng(11)
    words = rng.integers(0, 2**64, 100_000, dtype=np.uint64)
    lengths = np.full(documents, terms // documents)
    ids = pa.array(rng.permutation(documents))
    return words[rng.zipf(1.3, lengths.sum()) % len(words)], lengths, ids, documents, terms


def test_lists_do_not_depend_on_how_many_terms_are_sorted_at_once(monkeypatch):
    def lists():
        *parts, ids = S._shard(*_made_shard(50_000, 500))
        rows = [row for part in parts for row in zip(*(part[name].to_pylist() for name in part))]
        return len(parts), sorted(rows), ids["ids"].to_pylist()

    parts, *whole = lists()
    monkeypatch.setattr(S, "TERMS_AT_ONCE", 3_000)
    more_parts, *ranges = lists()
    assert parts == 1 and more_parts > 10
    assert ranges == whole


def test_a_shard_is_indexed_in_little_memory():
    made = _made_shard(5_000_000, 5_000)
    tracemalloc.start()
    try:
        for _ in S._shard(*made):
            pass
        assert tracemalloc.get_traced_memory()[1] < 3 * made[0].nbytes
    finally:
        tracemalloc.stop()


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 10**6, 2**28, 2**31 - 1])
    data, at = S._packed(values)
    assert S._unpacked(data).tolist() == values.tolist() and at[-1] == len(data)

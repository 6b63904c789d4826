"""Mixing, packing, vectors and URL rules, on small rows made up for the tests."""

import math
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm.mixing import balance, cycling_weights, mix_sources
from streamtally.llm.near_vectors import near_vectors
from streamtally.llm.packing import hilbert_key, pack_documents
from streamtally.llm.url_rules import Rule, judge_urls


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 400))), f"s{i % 4}" if i % 9 else None) for i in range(800)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, cycling_weights(docs))
    got = mixed.groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(got) == 5
    assert all(abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 3 for r in got)
    words = sum(len(text.split()) for _, text, _ in rows)
    assert abs(sum(r.target for r in got) - words) < 1
    assert mix_sources(docs.limit(0), cycling_weights(docs.limit(0))).count() == 0


def test_balance_equals_a_plain_solver(spark):
    rng = np.random.default_rng(4)
    sizes = {name: [int(x) for x in rng.lognormal(4, 1.5, 200)] for name in "abcdef"}
    sizes["f"] = [1, 50_000, 70]
    shares = dict(zip("abcdef", [0.02, 0.6, 1.0, 1.7, 3.0, 2.9]))

    def given(name, tilt):
        return sum(n * min(3.0, (1 + n) ** tilt) for n in sizes[name])

    rows = spark.createDataFrame([(name, n) for name in sizes for n in sizes[name]], "source string, size long")
    targets = spark.createDataFrame([(name, sum(sizes[name]), sum(sizes[name]) * shares[name]) for name in sizes], "source string, source_size long, target double")
    for row in balance(rows, targets).collect():
        low, high = -60.0, math.log(3) / math.log(2) + 1e-9
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if given(row.source, middle) < row.target else (low, middle)
        assert abs(given(row.source, row.tilt) - row.target) <= 1e-6 * row.target
        assert row.source == "e" or abs(row.tilt - high) < 1e-5


def test_mix_tilts_long_documents(spark):
    rows = [(i, "w " * (10 if i % 2 else 1000), "small" if i % 4 < 2 else "large") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("small", 1), ("large", 3)], "source string, weight int")
    mixed = mix_sources(docs, weights)
    rates = {(r.source, r.size): r.rate for r in mixed.groupBy("source", "size").agg(F.avg("copies").alias("rate")).collect()}
    for source, share in ("small", 0.5), ("large", 1.5):
        tilt = math.log(rates[source, 1000]) / math.log(1001)
        assert abs(rates[source, 1000] - share) < 0.01
        assert abs(rates[source, 10] - 11**tilt) < 0.05
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, weights).collect())


def test_hilbert_neighbours_differ_by_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(hilbert_key(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_packed_pieces_make_up_the_documents(spark):
    texts = [None, "", "Hello  world's\n\n été 12,5 <|endoftext|> 漢字🙂", "long text " * 3000, "twice", "twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, length=256).collect()
    real = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    real.encode_special_tokens = True
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.length, bytes(r.tokens)) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == real.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 256
    assert pack_documents(docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 24))
    made = np.concatenate([base, base[:20] + 0.15 * rng.standard_normal((20, 24)), base[:5], 3 * base[5:8]])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(made.tolist() + odd)], "vec_id long, embedding array<double>")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in near_vectors(vectors).collect()}
    assert [got[i].n_links for i in range(len(made))] == (near.sum(1) - 1).tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(made), len(made) + len(odd)))
    assert near_vectors(vectors.limit(0)).count() == 0


def test_longest_url_rule_decides(spark):
    rules = [Rule("com/", False), Rule("shop.com/en/", True), Rule("www.shop.com/en/", False), Rule("a*z.org/", True)]
    cases = {
        "http://X.com/a": ("com/", "allow"),
        "http://m.shop.com/en/1?q": ("shop.com/en/", "block"),
        "http://www.shop.com/en/": ("www.shop.com/en/", "allow"),
        "http://myshop.com/en/": ("com/", "allow"),
        "http://abz.org/": ("a*z.org/", "block"),
        "http://a.net/z.org/": (None, "allow"),
        "http://shop.com": (None, "allow"),
        "no url": (None, "allow"),
        "http://big-casino.net/" + "x" * 5000: (None, "block"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(url, "x") for url in cases], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == cases
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_general_url_rules_spare_harmless_hosts(spark):
    harmless = ["heads-up.org", "downloads-mirror.org", "alphabets.org", "adult-education.org", "spills.org", "example.org/casino/free-bets.html"]
    spam = ["big-casino.net", "www.casinos.example.com/a", "free-bets.example.com/", "cheap.pills.example.com?q", "m.ads-track.example.com/x", "SPAM-farm.example.com"]
    pages = spark.createDataFrame([(f"https://{host}",) for host in harmless + spam], "url string")
    got = {r.url[8:]: r.verdict for r in judge_urls(pages, []).collect()}
    assert got == dict.fromkeys(harmless, "allow") | dict.fromkeys(spam, "block")

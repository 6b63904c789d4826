import pytest
from pyspark.sql import functions as F

from streamtally.functions.text import space_tokens, strip_cr
from streamtally.operators.words import tokenize, word_count

# Lines made up for the test.
CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("a b\r", ["a", "b"]),
    ("a\rb", ["a\rb"]),
    ("x\u00a0y z", ["x\u00a0y", "z"]),
    ("한국어 😀 ", ["한국어", "😀"]),
]


@pytest.mark.parametrize("line,tokens", CASES)
def test_space_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "value string")
    got = df.select(space_tokens(strip_cr(F.col("value"))).alias("t")).first()["t"]
    assert got == tokens


def test_tokenize_positions_rebuild_line(spark):
    lines = [("f", 0, " a  b "), ("f", 1, ""), ("f", 2, "  "), ("g", 0, "x y\r")]
    df = spark.createDataFrame(lines, "file string, line_no long, value string")
    rows = tokenize(df).collect()
    rebuilt = {}
    for r in sorted(rows, key=lambda r: (r.file, r.line_no, r.pos)):
        rebuilt.setdefault((r.file, r.line_no), []).append(r.word)
    assert " ".join(rebuilt[("f", 0)]) == " a  b"
    assert rebuilt[("f", 1)] == [""]
    assert ("f", 2) not in rebuilt
    assert rebuilt[("g", 0)] == ["x", "y"]


def test_word_count_sums_to_tokens(spark):
    df = spark.createDataFrame([("f", 0, "a b a"), ("f", 1, "a  ")], "file string, line_no long, value string")
    toks = tokenize(df)
    counts = {r.word: r["count"] for r in word_count(toks).collect()}
    assert counts == {"a": 3, "b": 1}
    assert sum(counts.values()) == toks.count()

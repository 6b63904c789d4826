"""Quality rules against a plain-Python count, on texts made up for the tests."""

import re
from collections import Counter

from pyspark.sql import functions as F

from streamtally.llm.quality import judge_quality, learn_ratios


def _counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    met = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if met[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    texts = [
        None, "", " \n\t", "a", "a b", "a b c a b c", "a b c d a b c", "a A a A a A", "x\nx\n x\nx \n\n\nx", "é🙂 |#<> 漢字\xa0漢字 z",
        "one two three\none two three\r\none two three\n", "tail\n", "tail", "w " * 70_000, "a b c " * 30 + "\n" + "x y z " * 2,
        " ".join(f"w{i % 977}" for i in range(60_000)),
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a b", "x", 1)], "doc_id long, text string, id string, n_words int")
    rows = judge_quality(docs, learn_ratios(docs, docs.limit(0))).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert len(rows) == len(texts) + 1
    assert {i: got[i] for i in range(len(texts))} == {i: _counted(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)  # nothing is trusted, so no text is unlike it
    assert judge_quality(docs.limit(0), learn_ratios(docs.limit(0), docs.limit(0))).count() == 0


def test_held_out_documents_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    judged = judge_quality(docs, learn_ratios(docs, labels.where(~held_out & (F.col("quality") == 1))))
    found = judged.join(labels.where(held_out), "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    shares = {r.quality: r.kept for r in found.collect()}
    assert shares[1] > 0.995 and shares[0] < 0.2

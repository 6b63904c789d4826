"""Word tokens, word counts and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import space_tokens, strip_cr
from streamtally.operators.ranking import top_overall


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """One row per space token: the ``keep`` columns, ``pos`` (from 0) and ``word``.
    A line of only spaces gives no row; an empty line gives one empty word."""
    cols = [c for c in keep if c in lines.columns]
    return lines.select(
        *cols, F.posexplode(space_tokens(strip_cr(F.col("value")))).alias("pos", "word")
    )


def word_count(tokens: DataFrame) -> DataFrame:
    """``word, count`` over all tokens. Map-side partial counts bound what a very common
    word sends through the shuffle to one row per task."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """``rank, word, count`` of the ``n`` most frequent words (ties by word)."""
    return top_overall(counts, "word", n).select(F.col("rank").cast("int"), "word", "count")

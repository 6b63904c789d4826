"""Word-count jobs over the ``text_lines`` table (file, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.running import running_count
from streamtally.operators.sketches import approx_distinct, frequent_items
from streamtally.operators.words import tokenize, top_words as rank_words, word_count as count_words
from streamtally.sources.tables import distinct_lines, read_table, table_path
from streamtally.workspace import shuffle_partitions


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the distinct lines: ``file, line_no, pos, word``."""
    lines = distinct_lines(read_table(spark, table_path(folder, "text_lines")).select("file", "line_no", "value"))
    return tokenize(lines)


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every space token of every line with its position."""
    return tokens(spark, folder).select("file", "line_no", F.col("pos").cast("int"), "word")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word."""
    return count_words(tokens(spark, folder))


def top_words(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words."""
    return rank_words(word_count(spark, folder), n)


def running_word_count(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Per token, the running total of its word in reading order (file, line_no, pos)."""
    parts = partitions or shuffle_partitions(spark)
    order = [F.col("file").asc(), F.col("line_no").asc(), F.col("pos").asc()]
    return running_count(tokens(spark, folder), "word", order, parts).select(
        "file", "line_no", F.col("pos").cast("int"), "word", "count"
    )


def top_words_approx(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Frequent words with bounded-memory approximate counts (see ``frequent_items``)."""
    return frequent_items(tokens(spark, folder), "word", support).select("word", "estimate")


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (HLL sketch, about 0.4 % standard error)."""
    lines = read_table(spark, table_path(folder, "text_lines")).select("file", "line_no", "value")
    return approx_distinct(tokenize(lines), "word")  # repeated lines bring no new words

"""Text at the end of jobs: exports and labelled results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.render import url_view_count_line


def export_text(lines: DataFrame, path: str) -> None:
    """UTF-8 text files, one ``value`` per line, in the new folder ``path`` (an existing
    folder is an error, never overwritten)."""
    lines.select("value").write.mode("errorifexists").option("lineSep", "\n").text(path)


def url_view_lines(counts: DataFrame) -> DataFrame:
    """URL window counts as ``UrlViewCount{url='..', count=.., windowStart=.., windowEnd=..}``."""
    return counts.select(
        url_view_count_line(F.col("url"), F.col("count"), F.col("window_start"), F.col("window_end")).alias("value")
    )


def labelled(df: DataFrame, label: str, column: str = "value") -> DataFrame:
    """``column`` prefixed with ``label``: the printed form of a labelled result stream."""
    return df.withColumn(column, F.concat(F.lit(label), F.col(column)))

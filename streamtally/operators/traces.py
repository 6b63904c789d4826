"""Stack traces put back together from the lines of application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"
FRAME_START = "\tat "
LINES_AT_ONCE = 100_000


def stack_traces(lines: DataFrame, lines_at_once: int = LINES_AT_ONCE) -> DataFrame:
    """``file, time, error`` for every stack trace in ``lines`` (``file, line_no, value``).

    A line with a time opens an entry, to which the lines up to the next such line belong. An
    entry with a stack frame is a trace; its error is the first line after the opening one that
    is not blank. Repeated copies of a line change nothing, so they need not be removed first.

    Files are read in sections of ``lines_at_once`` lines, so a file of any length is spread over
    tasks; only what lies on the border of two sections is then matched up per file."""
    rows = lines.withColumn("time", F.regexp_extract("value", TIME_PATTERN, 0)).select(
        "file", "line_no", "time",
        F.when(F.col("time") == "", F.regexp_replace("value", r"\r\z", "")).alias("text"),
        F.floor(F.col("line_no") / lines_at_once).alias("section"),
    )
    section = Window.partitionBy("file", "section")
    opening = F.when(F.col("time") != "", F.col("line_no"))
    entries = (
        rows.withColumn("entry", F.last(opening, ignorenulls=True).over(section.orderBy("line_no")))
        .groupBy("file", "section", "entry")
        .agg(
            F.max("time").alias("time"),
            F.coalesce(F.max(F.col("text").startswith(FRAME_START)), F.lit(False)).alias("trace"),
            F.min(F.when(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.struct("line_no", "text"))).alias("first"),
        )
        # Null for a section's last entry and for the lines before its first one.
        .withColumn("inside", F.when(F.col("entry") != F.max("entry").over(section), F.col("section")))
        .where(F.col("trace") | F.col("inside").isNull())
    )
    in_order = Window.partitionBy("file", "inside").orderBy("section", F.col("entry").asc_nulls_first())
    return (
        entries.withColumn("entry", F.last("entry", ignorenulls=True).over(in_order))
        .where(F.col("entry").isNotNull())
        .groupBy("file", "entry")
        .agg(F.max("time").alias("time"), F.max("trace").alias("trace"), F.min("first").alias("first"))
        .where("trace")
        .select("file", "time", F.col("first.text").alias("error"))
    )

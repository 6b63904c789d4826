"""Readers for the raw tables the jobs start from.

The tables are Parquet. Batch readers return plain DataFrames, so column pruning and
filter pushdown reach the scan. Stream readers watch the folder that holds a table and
pick its files by name, so a table directory of many part files or a single file both work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.windows import event_time


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path`` (a Parquet file or a folder of them) as a file stream; files that
    land later arrive in later micro-batches. Without ``schema`` the schema is taken from
    the table as it is now."""
    batch = spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # A single-file table: watch its folder for files of that name.
        return reader.option("pathGlobFilter", name).parquet(path.rstrip("/").rsplit("/", 1)[0])
    return reader.parquet(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line position. Shippers re-send lines, and a repeated (file, line_no)
    always carries the same text, so removing whole-row copies is enough; grouping on all
    columns keeps this a hash aggregate with map-side de-duplication."""
    return lines.select("file", "line_no", "value").distinct()


def clicks(click_log: DataFrame) -> DataFrame:
    """Clicks that name a page, with ``ts`` (timestamp) beside the epoch-ms ``time``.
    Every received row counts, identical rows included."""
    return click_log.where(F.col("url").isNotNull()).withColumn("ts", event_time("time"))

"""Plain text files read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (recursively) as ``file, value`` rows, one per line.

    Lines break on ``\\n`` only: a lone ``\\r`` stays inside its line and a ``\\r`` before
    the ``\\n`` stays at the end of the value, for the tokenizer to strip."""
    return (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
        .text(folder)
        .select(F.col("_metadata.file_path").alias("file"), "value")
    )


def stream_text_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files as they land in ``folder``; each file is read once, across restarts."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_path").alias("file"), "value")

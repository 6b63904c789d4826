"""Tables that jobs write run by run, or streams micro-batch by micro-batch.

Every attempt to write a batch has a folder of its own, ``<root>/batch_id=<id>/attempt=<time>``,
written by Spark's Parquet writer, which marks it with ``_SUCCESS`` once it is complete. Readers take
the newest complete attempt of each batch, so a replayed batch replaces what its first attempt
wrote, a failed one changes nothing, and nothing is ever deleted.

Totals live in Spark's streaming state. A table holds them either whole, in its newest batch
(complete mode), or as the rows that each batch changed, of which the newest per key count (update
mode).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

BATCH_COL = "batch_id"


def parquet_append(path: str) -> Callable[[DataStreamWriter], DataStreamWriter]:
    """Writer configuration for an append-mode Parquet sink at ``path``; Spark's file sink records
    which files belong to which micro-batch."""
    return lambda w: w.format("parquet").option("path", path).outputMode("append")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """One attempt to write the rows of batch ``batch_id`` of the table at ``root``."""
    df.write.partitionBy(*(partition_by or [])).parquet(f"{root}/{BATCH_COL}={batch_id}/attempt={time.time_ns()}")


def write_run(df: DataFrame, root: str) -> None:
    """``df`` as the newest batch of the table at ``root``: for readers of ``read_newest`` it replaces earlier runs."""
    write_batch(df, root, time.time_ns())


def complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each batch's newest complete attempt, by batch id."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{BATCH_COL}=*/attempt=*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    attempts = [mark.getPath().getParent() for mark in marks]
    number = lambda path: int(path.getName().partition("=")[2])
    return {number(path.getParent()): path.toString() for path in sorted(attempts, key=number)}


def _read(spark: SparkSession, root: str, folders: list[str], schema: T.StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*folders).select(*full.names)


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the table at ``root`` with their ``batch_id`` (empty when nothing was written)."""
    return _read(spark, root, list(complete_batches(spark, root).values()), schema)


def read_newest(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The rows of the newest batch of the table at ``root`` (empty when nothing was written)."""
    batches = complete_batches(spark, root)
    return _read(spark, root, [batches[max(batches)]] if batches else [], schema).drop(BATCH_COL)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For each key the row of its newest batch."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_changed(spark: SparkSession, root: str, schema: T.StructType | str, keys: list[str]) -> DataFrame:
    """The current rows of a table written by ``changed_rows``."""
    changes = read_batches(spark, root, schema)
    return latest_per_key(changes, keys).select(*[c for c in changes.columns if c != BATCH_COL])


def changed_rows(root: str) -> Callable[[DataStreamWriter], DataStreamWriter]:
    """Writer configuration that keeps the rows each micro-batch changed (update mode)."""
    return lambda w: w.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, root, batch_id))


def complete_rows(root: str) -> Callable[[DataStreamWriter], DataStreamWriter]:
    """Writer configuration that writes the whole result with every micro-batch (complete mode)."""
    return lambda w: w.outputMode("complete").foreachBatch(lambda df, batch_id: write_batch(df, root, batch_id))

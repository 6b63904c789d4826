"""Where jobs keep checkpoints, sinks and intermediate tables.

On a cluster every executor must see the same folder, so jobs use the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
folder on the machine itself."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work folder for one run of job ``name``
    (not created yet: Spark's writers create what they write)."""
    return f"{shared_dir(spark)}/streamtally/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Every later use sees the very same rows and reads only the columns it needs, a lost executor
    costs a read and not a recomputation, and Spark knows the table's size: it broadcasts a small
    one and can split a hot key of a large one in joins."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, the size users tune to their data."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if value and value.isdigit() else spark.sparkContext.defaultParallelism

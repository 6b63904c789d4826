"""Starting streaming queries and running them until the available input is consumed."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtally.workspace import new_work_dir


@dataclass(frozen=True)
class JobPaths:
    """Folders of one streaming job: its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str = "sink") -> str:
        return f"{self.root}/{name}"

    def checkpoint_for(self, name: str) -> str:
        return f"{self.root}/checkpoint_{name}"


def job_paths(spark: SparkSession, name: str, root: str | None = None) -> JobPaths:
    """Paths under ``root``, or under a new folder in the session's shared work folder."""
    return JobPaths(root or new_work_dir(spark, name))


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start queries with ``n`` shuffle (and state-store) partitions.

    A stateful query fixes its partition count in its checkpoint when it first starts, and
    every partition keeps a state store, so small streams want few and large ones many.
    The session setting is restored once the query has started."""
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``; ``available_now`` processes what is there (in
    as many micro-batches as the source's rate limits ask for) and then stops."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_available(
    stream: DataFrame,
    configure: Callable[[DataStreamWriter], DataStreamWriter],
    checkpoint: str,
    partitions: int | None = None,
) -> None:
    """Build the writer of ``stream`` with ``configure`` and run it over the available input."""
    with state_partitions(stream.sparkSession, partitions):
        q = start(configure(stream.writeStream), checkpoint)
    run_to_end(q)

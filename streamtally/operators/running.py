"""Running counts per key in a global order, without one task holding a whole key.

``count`` of a row is the number of rows with the same key at or before it in the order.
A plain ``row_number`` window would send every row of a key to one task, which fails when
one key holds a large share of the data. Instead:

1. range-partition on ``(key, order...)``: Spark samples the data for balanced bounds,
   so a hot key is spread over several consecutive partitions;
2. number the rows of each key inside each partition (one vectorized pass per Arrow batch);
3. store the numbered rows, take the row count per (partition, key) and prefix-sum
   those counts over the partitions of each key; only the first key of a partition can continue an earlier partition, so the offset
   table has at most one row per partition and is safe to broadcast;
4. add the offset of the row's (partition, key).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.workspace import stored

_PID, _LOCAL, _OFF = "_pid", "_local", "_offset"


def _local_numbers(key: str):
    def number(batches):
        last, upto = None, 0
        for batch in batches:
            if not len(batch):
                continue
            keys = batch[key]
            first = np.ones(len(keys), bool)
            first[1:] = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
            starts, place = np.flatnonzero(first), np.arange(len(keys))
            local = place - starts[np.cumsum(first) - 1] + 1
            if keys[0] == last:
                local[: starts[1] if len(starts) > 1 else None] += upto
            last, upto = keys[-1], int(local[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(local)], [*batch.schema.names, _LOCAL])
    return number


def running_count(df: DataFrame, key: str, order: list[Column], partitions: int,
                  name: str = "count") -> DataFrame:
    """``df`` plus ``name``: the running number of rows of the same ``key`` in ``order``.

    ``key`` must be non-null. Rows equal in key and order take consecutive numbers in any
    order. ``partitions`` sets the number of range partitions (size it like any shuffle)."""
    sort_cols = [F.col(key).asc()] + order
    ranged = (
        df.repartitionByRange(partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, F.spark_partition_id())
    )
    numbered = ranged.mapInArrow(
        _local_numbers(key), T.StructType(ranged.schema.fields + [T.StructField(_LOCAL, T.LongType())])
    )
    # Both uses below must see the same partitioning: a second sampling of the input could
    # draw other range bounds, so the numbered rows are stored once.
    numbered = stored(numbered, "running_count")
    per_part = numbered.groupBy(_PID, key).agg(F.max(_LOCAL).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        per_part.withColumn(_OFF, F.sum("_n").over(earlier))
        .where(F.col(_OFF) > 0)
        .select(_PID, key, _OFF)
    )
    joined = numbered.join(F.broadcast(offsets), [_PID, key], "left")
    return joined.withColumn(name, F.col(_LOCAL) + F.coalesce(F.col(_OFF), F.lit(0))).drop(
        _PID, _LOCAL, _OFF
    )

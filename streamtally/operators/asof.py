"""As-of lookups: what was last known about a key at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(facts: DataFrame, lookups: DataFrame, slice_size: int) -> DataFrame:
    """``lookups`` (key, moment, id) with ``value``: that of the last of ``facts`` (key, at, place, value)
    of the same key with ``at <= moment``, or null. Times are whole numbers; ``place`` orders facts of
    the same time. With both times negated this finds the first fact from a moment on.

    Time is cut into slices of ``slice_size``. Within one, facts and lookups are put in order together; the last value of
    each slice is then carried on to later ones. A key with very many facts is thus spread over tasks,
    and what is ordered per key is one row per slice."""
    rows = facts.select("key", F.col("at").alias("moment"), "place", "value").unionByName(
        lookups.select("key", "moment", F.struct("id").alias("lookup")), allowMissingColumns=True
    ).withColumn("slice", F.floor(F.col("moment") / slice_size))
    # At equal times lookups come after facts.
    order = [F.col("moment"), F.col("lookup").isNotNull(), F.col("place")]
    sofar = Window.partitionBy("key", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("value", F.last("value", ignorenulls=True).over(sofar)).where("lookup is not null")
    ends = rows.groupBy("key", "slice").agg(F.max(F.when(F.col("value").isNotNull(), F.struct("moment", "place", "value"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "slice", F.last("end.value", ignorenulls=True).over(earlier).alias("carried"))
    return found.join(carried, ["key", "slice"]).select("key", "moment", "lookup.id", F.coalesce("value", "carried").alias("value"))

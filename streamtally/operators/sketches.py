"""Bounded-memory summaries: frequent items and distinct counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, item: str, support: float = 0.001) -> DataFrame:
    """Items whose share of rows may reach ``support``, with estimated counts.

    With T the number of rows and c an item's exact count: every item with c >= support*T is
    reported, none with c < support*T/2 is, and each estimate lies in [c, c + support*T/2]. The
    sketch overcounts by at most 3.5 T over its size, which is therefore at least 8/support;
    at most 2/support items can pass. Memory is bounded by that size in each task, and only the
    sketches are merged."""
    tracked = 2 ** math.ceil(math.log2(8 / support))
    sketch = F.expr(f"approx_top_k(`{item}`, {math.ceil(2 / support)}, {tracked})")
    found = df.agg(F.count(item).alias("_total"), sketch.alias("_top")).select("_total", F.explode("_top").alias("_x"))
    return found.select(F.col("_x.item").alias(item), F.col("_x.count").alias("estimate"), "_total").where(
        F.col("estimate") >= F.col("_total") * F.lit(support)
    ).drop("_total")


def approx_distinct(df: DataFrame, column: str, lg_k: int = 16) -> DataFrame:
    """One row, ``distinct_<column>s``: HLL sketch estimate of the distinct values.

    lg_k=16 gives about 0.4 % relative standard error (a 3 % bound is over seven standard
    errors). Each task builds one sketch and only the sketches are merged."""
    return df.agg(distinct_sketch_estimate(column, lg_k).alias(f"distinct_{column}s"))


def distinct_sketch_estimate(column: str, lg_k: int = 12) -> F.Column:
    """Aggregate expression: HLL sketch estimate of distinct ``column`` values in a group.

    Sketches start sparse, so small groups stay small; lg_k=12 gives about 1.6 % relative
    standard error on large groups. The sketch skips empty strings, so every value enters it behind
    a sign."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k)).cast("double")

"""Hourly summaries that any range of hours can be answered from, without the rows behind them.

A table holds one mergeable sketch per hour and run. New hours, and late rows of old ones, are added
as further rows; nothing stored before is read or changed for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARIES = T.StructType([T.StructField("hour_end", T.LongType()), T.StructField("sketch", T.BinaryType())])
HOUR_MS = 3_600_000
DISTINCT_LG_K = 14  # standard error 0.8 %
QUANTILE_K = 4000  # rank error about 0.1 %


def _hour_end(time: str) -> Column:
    return F.col(time) - F.pmod(time, F.lit(HOUR_MS)) + HOUR_MS


def distinct_per_hour(rows: DataFrame, column: str, time: str = "time") -> DataFrame:
    """``hour_end, sketch`` of the distinct values of ``column`` (text, not null) in each hour of ``time`` (epoch ms)."""
    value = F.concat(F.lit("="), column)  # the sketch skips empty strings
    return rows.groupBy(_hour_end(time).alias("hour_end")).agg(F.hll_sketch_agg(value, DISTINCT_LG_K).alias("sketch"))


def quantiles_per_hour(rows: DataFrame, column: str, time: str = "time") -> DataFrame:
    """``hour_end, sketch`` of the distribution of ``column`` (whole numbers) in each hour of ``time`` (epoch ms)."""
    return rows.groupBy(_hour_end(time).alias("hour_end")).agg(F.kll_sketch_agg_bigint(column, QUANTILE_K).alias("sketch"))


def rolling(summaries: DataFrame, hours: int, merged: Column) -> DataFrame:
    """``hour_end, sketch`` over the ``hours`` up to each hour that has a summary.

    ``merged`` is the aggregate that unites sketches. Each sketch is handed to the ranges that hold
    it and united within its task first, so what is shuffled grows with the hours alone.
    """
    ends = F.explode(F.sequence("hour_end", F.col("hour_end") + (hours - 1) * HOUR_MS, F.lit(HOUR_MS)))
    present = summaries.select("hour_end").distinct()
    wide = summaries.select(ends.alias("hour_end"), "sketch").join(present, "hour_end", "left_semi")
    return wide.groupBy("hour_end").agg(merged.alias("sketch"))


def distinct_over(summaries: DataFrame, hours: int, name: str) -> DataFrame:
    """``hour_end`` and the estimated distinct values over the ``hours`` before it, as column ``name``."""
    united = rolling(summaries, hours, F.hll_union_agg("sketch"))
    return united.select("hour_end", F.hll_sketch_estimate("sketch").cast("double").alias(name))


def quantiles_over(summaries: DataFrame, hours: int, levels: dict[str, float]) -> DataFrame:
    """``hour_end``, the exact number of values over the ``hours`` before it as ``n``, and estimated ``levels``."""
    united = rolling(summaries, hours, F.kll_merge_agg_bigint("sketch"))
    quantile = lambda level: F.kll_sketch_get_quantile_bigint("sketch", F.lit(level)).cast("double")
    return united.select("hour_end", F.kll_sketch_get_n_bigint("sketch").alias("n"), *[quantile(level).alias(name) for name, level in levels.items()])

"""Event-time window counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.windows import bounds_ms, time_window


def windowed_count(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    size: str = "10 seconds",
    slide: str | None = "5 seconds",
    extra: list[Column] | None = None,
) -> DataFrame:
    """Rows per key and event-time window, with the window bounds in epoch ms.

    Each row lands in every window ``[s, s+size)`` with ``s`` a multiple of ``slide`` and
    ``s <= ts < s+size``. The count is a partial-then-final hash aggregate, so a hot key is
    combined map-side before the shuffle. On a watermarked stream the same plan becomes a
    stateful aggregation that emits each window when the watermark closes it.
    """
    aggs = [F.count(F.lit(1)).alias("count")] + (extra or [])
    counted = df.groupBy(time_window(ts, size, slide).alias("window"), *keys).agg(*aggs)
    measures = [c for c in counted.columns if c not in keys and c != "window"]
    return counted.select(*keys, *measures, *bounds_ms("window"))

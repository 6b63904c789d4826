"""Event-time window helpers.

Windows are Spark's ``window`` over a ``timestamp`` column: half-open ``[start, end)``,
aligned to the epoch, empty windows give no row. Results carry the bounds as epoch
milliseconds, the form the downstream reports and tables use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(epoch_ms: Column | str) -> Column:
    """``timestamp`` (UTC instant) from epoch milliseconds."""
    c = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.timestamp_millis(c)


def time_window(ts: Column | str, size: str, slide: str | None = None) -> Column:
    """Sliding (or, without ``slide``, tumbling) window struct for each row."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, size, slide) if slide else F.window(c, size)


def bounds_ms(window_col: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` in epoch ms from a window struct column."""
    return [
        F.unix_millis(F.col(f"{window_col}.start")).alias("window_start"),
        F.unix_millis(F.col(f"{window_col}.end")).alias("window_end"),
    ]

"""Joining with intermediate tables of multi-step operators, and sampling by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sent_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few narrow columns, marked for broadcasting if it has at most `rows` rows.

    Joining documents with it then moves no text; beyond that size both sides are shuffled.
    """
    return F.broadcast(table) if table.count() <= rows else table


def in_sample(column: str, share: Column) -> Column:
    """Whether a row is among the `share` (0 to 1) of rows chosen by a hash of `column`.

    The hash is compared over its whole range, so that even a share of one in billions chooses rows.
    """
    return F.xxhash64(column) / F.lit(2.0**64) + 0.5 < share

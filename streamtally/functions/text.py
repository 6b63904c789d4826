"""Line clean-up and space tokenizing.

A line is split the way Java's ``String.split(" ")`` splits it: every single U+0020 space
separates, empty tokens made by leading or repeated spaces are kept, trailing empty tokens
are dropped. So an empty line gives one empty token and a line of only spaces gives none.
Tabs, no-break spaces and punctuation stay inside tokens; case and Unicode are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(value: Column | str) -> Column:
    """Remove one trailing carriage return (files written with CR LF line ends)."""
    return F.regexp_replace(_col(value), r"\r\z", "")


def space_tokens(value: Column | str) -> Column:
    """``array<string>`` of the space-separated tokens of a line (see the module docstring)."""
    v = _col(value)
    trimmed = F.rtrim(v)  # Spark's rtrim removes U+0020 only
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

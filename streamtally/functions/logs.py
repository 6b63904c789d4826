"""Request-line grammar of the application logs and the two ways to read its time.

A request line holds, anywhere in it and in this order: a ``yyyy-MM-dd HH:mm:ss.SSS`` time,
a ``[thread]`` section, one space and ``INFO``, then white space, the lower-case method
``get`` or ``post``, white space, a path without white space, white space and ``->``.
The pattern runs through Spark's Java regex engine with ``find`` semantics, so the leftmost
match wins and the lazy parts stay as short as possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The request-line pattern: group 1 time text, group 2 method, group 3 path.
REQUEST_PATTERN = (
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}).*?\[.*?\] INFO.*?\s+(get|post)\s+(\S+)\s+->"
)

# The response-line pattern: a time, then status and duration.
RESPONSE_MARK = "resp <- "
RESPONSE_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}.*?resp <- \d{3} in \d{1,9} ms"

# Literal texts that any request line must contain: cheap substring tests run before the
# regex so that most non-request lines never reach the regex engine.
_REQUIRED_TEXTS = ("] INFO", "->")
_METHOD_TEXTS = ("get", "post")

# Marker texts of the request-logging filter.
MARKER_TEXTS = ("get url ->", "post url ->")

_MS_PER_DAY = 86_400_000


def may_be_request(value: Column) -> Column:
    """Necessary (not sufficient) condition for a request line; pure substring tests."""
    cond = None
    for t in _REQUIRED_TEXTS:
        c = value.contains(t)
        cond = c if cond is None else cond & c
    return cond & (value.contains(_METHOD_TEXTS[0]) | value.contains(_METHOD_TEXTS[1]))


# One regex pass yields all three groups: the line, behind a NUL, is rewritten to
# "time NUL method NUL path" when it holds a request. The lazy prefix makes the match start
# at the leftmost position, exactly as find() does, and the trailing part always matches,
# so the groups are those of find(). A line that holds no request comes back unchanged,
# still starting with the NUL, which a rewritten line never does (it starts with a digit).
_SEP = "\u0000"
_PACK_PATTERN = "^(?s:.*?)" + REQUEST_PATTERN + "(?s:.*)$"


def packed_request(value: Column) -> Column:
    """``time NUL method NUL path`` for a request line; the line behind a NUL otherwise."""
    return F.regexp_replace(F.concat(F.lit(_SEP), value), _PACK_PATTERN, "$1" + _SEP + "$2" + _SEP + "$3")


def is_packed_request(packed: Column) -> Column:
    return ~packed.startswith(_SEP)


def unpack_request(packed: Column) -> Column:
    """``array(time text, method, path)`` of a packed request (the path may hold a NUL)."""
    return F.split(packed, _SEP, 3)


def has_marker(value: Column) -> Column:
    """The line carries ``get url ->`` or ``post url ->`` (case-sensitive, anywhere)."""
    return value.contains(MARKER_TEXTS[0]) | value.contains(MARKER_TEXTS[1])


def _parts(text: Column) -> dict[str, Column]:
    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    return {
        "year": num(1, 4), "month": num(6, 2), "day": num(9, 2),
        "hour": num(12, 2), "minute": num(15, 2), "second": num(18, 2), "milli": num(21, 3),
    }


def lenient_epoch_ms(text: Column, tz: str = "UTC") -> Column:
    """Epoch ms of a ``yyyy-MM-dd HH:mm:ss.SSS`` text, rolling over out-of-range fields:
    year-01-01 plus (month-1) months, (day-1) days, then the clock fields. Month 13 is next
    January, 02-30 is 03-01 or 03-02, hour 25 is the next day's 01. The wall-clock time is
    read in zone ``tz`` (UTC by default). Integer arithmetic, so nothing throws under ANSI
    mode."""
    p = _parts(text)
    m0 = p["month"] - 1
    first_of_month = F.make_date(
        p["year"] + F.floor(m0 / 12).cast("int"), F.pmod(m0, F.lit(12)) + 1, F.lit(1)
    )
    days = F.unix_date(first_of_month) + p["day"] - 1
    wall_ms = (
        days.cast("long") * _MS_PER_DAY
        + p["hour"].cast("long") * 3_600_000
        + p["minute"].cast("long") * 60_000
        + p["second"].cast("long") * 1_000
        + p["milli"].cast("long")
    )
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return wall_ms
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall_ms), tz))


def valid_time_text(text: Column) -> Column:
    """True when the time text names a real calendar date and clock time."""
    p = _parts(text)
    safe_month = F.least(F.greatest(p["month"], F.lit(1)), F.lit(12))
    month_len = F.dayofmonth(F.last_day(F.make_date(p["year"], safe_month, F.lit(1))))
    return (
        p["month"].between(1, 12)
        & (p["day"] >= 1)
        & (p["day"] <= month_len)
        & (p["hour"] <= 23)
        & (p["minute"] <= 59)
        & (p["second"] <= 59)
    )

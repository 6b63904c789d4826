"""Access-log jobs: request extraction, quarantine of other lines, marker lines, totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.logs import (
    RESPONSE_MARK, RESPONSE_PATTERN, has_marker, is_packed_request, lenient_epoch_ms, may_be_request, packed_request,
    unpack_request, valid_time_text,
)


def _packed(lines: DataFrame) -> Column:
    v = F.col("value")
    return F.when(may_be_request(v), packed_request(v)).otherwise(F.concat(F.lit("\u0000"), v))


def parse_requests(lines: DataFrame, strict: bool = False, tz: str = "UTC") -> DataFrame:
    """``file, line_no, ts_ms, method, path`` for every request line of ``lines``.

    Lenient by default: an impossible time rolls over (month 13 is next January).
    ``strict=True`` drops lines whose time names no real date or clock time instead.
    Times are wall-clock times in zone ``tz``.
    Each line goes through the regex once: the request, if any, is generated as a
    one-element array, so no filter re-evaluates the pattern. The text is projected away
    before any shuffle, so long lines never travel."""
    keys = [c for c in ("file", "line_no") if c in lines.columns]
    packed = lines.select(*keys, _packed(lines).alias("_p"))
    req = F.when(is_packed_request(F.col("_p")), F.array(unpack_request(F.col("_p"))))
    parts = packed.select(*keys, F.explode(req).alias("_g"))
    if strict:
        parts = parts.where(valid_time_text(F.col("_g")[0]))
    return parts.select(
        *keys,
        lenient_epoch_ms(F.col("_g")[0], tz).alias("ts_ms"),
        F.col("_g")[1].alias("method"),
        F.col("_g")[2].alias("path"),
    )


def parse_responses(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """``file, line_no, ts_ms, status, duration_ms`` for every response line of ``lines``."""
    found = lines.where(F.col("value").contains(RESPONSE_MARK)).select(
        "file", "line_no", F.regexp_extract("value", RESPONSE_PATTERN, 0).alias("_r")
    )
    numbers = F.split(F.substring_index("_r", RESPONSE_MARK, -1), " ")  # status, "in", duration, "ms"
    return found.where("_r <> ''").select(
        "file",
        "line_no",
        lenient_epoch_ms(F.col("_r"), tz).alias("ts_ms"),
        numbers[0].cast("int").alias("status"),
        numbers[2].cast("long").alias("duration_ms"),
    )


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not requests, unchanged (``file, line_no, value``)."""
    return lines.where(~is_packed_request(_packed(lines))).select("file", "line_no", "value")


def marker_lines(lines: DataFrame) -> DataFrame:
    """Lines carrying ``get url ->`` or ``post url ->`` at any level."""
    return lines.where(has_marker(F.col("value"))).select("file", "line_no", "value")


def total_requests(marker: DataFrame, label: str = "TotalRequests") -> DataFrame:
    """One row: ``label`` and the number of marker lines (0 when there are none)."""
    return marker.agg(F.count(F.lit(1)).alias("count")).select(F.lit(label).alias("label"), "count")

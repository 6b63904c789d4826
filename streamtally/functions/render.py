"""Text renderings of results: record lines and the per-window leaderboard block."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default labels of the leaderboard block: "window end time:" and "views:".
WINDOW_END_LABEL = "窗口结束时间:"
VIEWS_LABEL = "浏览量:"
RULE = "=" * 49


def url_view_count_line(url: Column, count: Column, start: Column, end: Column) -> Column:
    """``UrlViewCount{url='...', count=N, windowStart=N, windowEnd=N}``; url inserted as is."""
    return F.concat(
        F.lit("UrlViewCount{url='"), url,
        F.lit("', count="), count.cast("string"),
        F.lit(", windowStart="), start.cast("string"),
        F.lit(", windowEnd="), end.cast("string"),
        F.lit("}"),
    )


def millis_text(epoch_ms: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss.f``: milliseconds without trailing zeros, at least one digit
    (whole seconds end in ``.0``), the way ``java.sql.Timestamp`` prints. Built from epoch
    arithmetic, so the session time zone plays no part."""
    day = F.floor(epoch_ms / F.lit(86_400_000)).cast("int")
    in_day = F.pmod(epoch_ms, F.lit(86_400_000))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    frac = F.regexp_replace(F.lpad(F.pmod(in_day, F.lit(1000)).cast("string"), 3, "0"), "0+$", "")
    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(in_day / 3_600_000)), F.lit(":"),
        two(F.pmod(F.floor(in_day / 60_000), F.lit(60))), F.lit(":"),
        two(F.pmod(F.floor(in_day / 1_000), F.lit(60))), F.lit("."),
        F.when(frac == "", F.lit("0")).otherwise(frac),
    )


def leaderboard(
    window_end: Column,
    ranked: Column,
    end_label: str = WINDOW_END_LABEL,
    views_label: str = VIEWS_LABEL,
) -> Column:
    """Report block for one window. ``ranked`` is an array of ``struct(rank, url, count)``
    already in rank order. Every line, the rules included, ends in a newline."""
    lines = F.transform(
        ranked,
        lambda r: F.concat(
            F.lit("No."), r["rank"].cast("string"), F.lit(" url:"), r["url"],
            F.lit(" " + views_label), r["count"].cast("string"), F.lit("\n"),
        ),
    )
    return F.concat(
        F.lit(RULE + "\n" + end_label), millis_text(window_end), F.lit("\n"),
        F.array_join(lines, ""),
        F.lit(RULE + "\n"),
    )

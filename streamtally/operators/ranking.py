"""Top-N per group and the leaderboard text built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.render import VIEWS_LABEL, WINDOW_END_LABEL, leaderboard


def top_n(df: DataFrame, group: list[str], item: str, n: int = 2, measure: str = "count") -> DataFrame:
    """The first ``n`` items of each group by ``measure`` descending, ties broken by ``item``
    ascending (binary string order), numbered from 1 in ``rank``; a group with fewer items
    keeps them all.

    ``row_number() <= n`` is planned as a partial window-group limit before the shuffle and
    a final one after it, so a group with very many items never travels whole."""
    if df.isStreaming:
        raise ValueError(
            "top_n needs a batch DataFrame; on a stream rank each micro-batch's closed windows "
            "(streamtally.streaming.jobs.rank_writer)"
        )
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(item).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_overall(df: DataFrame, item: str, n: int = 10, measure: str = "count") -> DataFrame:
    """Global top ``n`` by ``measure`` descending, ties by ``item``; ``rank`` from 1.

    The limit is a per-partition take-ordered followed by a merge of ``n`` rows per
    partition, so only ``n`` rows reach the final ranking."""
    order = [F.col(measure).desc(), F.col(item).asc()]
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def leaderboard_reports(
    ranked: DataFrame,
    end_label: str = WINDOW_END_LABEL,
    views_label: str = VIEWS_LABEL,
) -> DataFrame:
    """One text block per window from top-N rows (``window_end, rank, url, count``).

    Each window holds at most ``n`` rows here, so gathering them per window is bounded."""
    grouped = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", "url", "count"))).alias("ranked")
    )
    return grouped.select(
        "window_end", leaderboard(F.col("window_end"), F.col("ranked"), end_label, views_label).alias("report")
    )

"""Frequent paths: the sequences of pages that many visits follow, with other clicks allowed between them.

Spark's PrefixSpan grows each path page by page and looks only at what follows it in the visits that
hold it, so the work is dealt by path and no path has a longest length. Clicks on pages that too few
visits hold cannot be on a frequent path; they go before a visit's clicks are put together, which
leaves little of a crawler's long visit through rare pages.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.sessions import CLICK_ORDER, GAP_MS, SLICE, visit_starts
from streamtally.workspace import stored

_VISIT = ["user", "session_start"]
_NO_LONGEST = 2**31 - 1


def frequent_paths(sliced: DataFrame, one_in: int = 1000, gap_ms: int = GAP_MS) -> DataFrame:
    """``path, visits, share`` for every path of two or more pages that at least two visits of
    ``sliced_clicks`` and one in ``one_in`` of them follow. A page may recur in a path; a visit counts
    once per path. What is left of one visit has to fit in a row."""
    clicks = stored(sliced.join(visit_starts(sliced, gap_ms), SLICE).select(*_VISIT, *CLICK_ORDER), "paths")
    total = clicks.select(*_VISIT).distinct().count()
    least = max(2, -(-total // one_in))
    pages = clicks.select(*_VISIT, "url").distinct().groupBy("url").count().where(F.col("count") >= least)
    visits = (
        clicks.join(stored(pages.select("url"), "paths"), "url")
        .groupBy(*_VISIT)
        .agg(F.sort_array(F.collect_list(F.struct(*CLICK_ORDER))).alias("clicks"))
        .where(F.size("clicks") > 1)
        .select(F.transform("clicks", lambda click: F.array(click["url"])).alias("sequence"))
    )
    visits = stored(visits, "paths")
    # Half a visit less, so that rounding cannot raise the least number of visits.
    support = min(1.0, (least - 0.5) / max(1, visits.count()))
    found = PrefixSpan(minSupport=support, maxPatternLength=_NO_LONGEST).findFrequentSequentialPatterns(visits)
    return found.where((F.size("sequence") > 1) & (F.col("freq") >= least)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("visits"), (F.col("freq") / F.lit(max(1, total))).alias("share")
    )

"""Funnels: how far visits follow a list of steps, in order, with other clicks allowed between them.

Each slice of a visit is summed up by where it leads: from every number of steps reached before it to
the number reached after it. These summaries chain, so a visit of any length is spread over tasks and
only one short array per slice is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.sessions import CLICK_ORDER, GAP_MS, SLICE, visit_starts


def steps_reached(sliced: DataFrame, funnel: list[Column], gap_ms: int = GAP_MS) -> DataFrame:
    """``user, session_start, reached`` per visit of ``sliced_clicks``: the most leading steps of
    ``funnel`` (conditions on a click) that different clicks of the visit match in this order."""
    before = Window.partitionBy(*SLICE).orderBy(*CLICK_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    clicks, leads = sliced, []
    for start in range(len(funnel)):
        matched = []
        for step in range(start, len(funnel)):
            name = f"_{start}_{step}"
            earlier = F.coalesce(F.max(matched[-1]).over(before), F.lit(False)) if matched else F.lit(True)
            clicks = clicks.withColumn(name, F.coalesce(funnel[step], F.lit(False)) & earlier)
            matched.append(name)
        leads.append(sum((F.max(F.col(name).cast("int")) for name in matched), F.lit(start)))
    slices = clicks.groupBy(*SLICE).agg(F.array(*leads).alias("leads"))
    chain = lambda reached, part: F.coalesce(F.get(part["leads"], reached), reached)
    return (
        slices.join(visit_starts(sliced, gap_ms), SLICE)
        .groupBy("user", "session_start")
        .agg(F.sort_array(F.collect_list(F.struct("slice", "leads"))).alias("parts"))
        .select("user", "session_start", F.aggregate("parts", F.lit(0), chain).alias("reached"))
    )

"""Physical-plan checks: JVM-only expressions, pruned scans, map-side combining."""

import pytest

from streamtally.plans import clicks, logs, tokens, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    logs.log_requests, logs.log_requests_strict, logs.log_unparsed_lines, logs.log_marker_lines,
    logs.total_requests, logs.page_views_sliding, logs.page_views_daily, logs.total_page_views_sliding,
    clicks.url_views, clicks.url_views_daily, clicks.top_urls, clicks.top_urls_daily, clicks.top_urls_report,
    clicks.unique_visitors_daily, clicks.unique_visitors_daily_approx,
    tokens.token_metrics, tokens.hot_tokens, tokens.token_rejects, tokens.hot_token_counts_sliding,
    tokens.top_hot_tokens, words.word_tokens, words.word_count, words.top_words, words.distinct_words_approx,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scans_read_only_needed_columns(spark, sf001):
    assert "struct<url:string,time:bigint>" in _plan(clicks.url_views(spark, sf001))
    marker = _plan(logs.total_requests(spark, sf001))
    assert "struct<file:string,line_no:bigint,value:string>" in marker


def test_window_counts_combine_before_the_shuffle(spark, sf001):
    plan = _plan(clicks.url_views(spark, sf001))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")  # the partial aggregate sits below it


def test_top_n_limits_before_the_shuffle(spark, sf001):
    plan = _plan(clicks.top_urls(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_running_count_broadcasts_only_the_offsets(spark, sf001):
    plan = _plan(clicks.running_url_count(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_screen_reads_each_number_once(spark, sf001):
    plan = tokens.hot_tokens(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert plan.count("RLIKE") <= 2 and plan.count("replace(") <= 4

"""Every job over empty tables: no failure, and no rows except the one-row totals."""

import os

import pytest

from streamtally.plans import clicks, logs, streams, tokens, visits, words

BATCH = [
    logs.log_requests, logs.log_requests_strict, logs.log_unparsed_lines, logs.log_marker_lines,
    logs.page_views_sliding, logs.page_views_daily, logs.total_page_views_sliding,
    clicks.url_views, clicks.url_views_daily, clicks.url_views_export, clicks.top_urls, clicks.top_urls_daily,
    clicks.top_urls_report, clicks.unique_visitors_daily, clicks.unique_visitors_daily_approx,
    logs.service_health_hourly, visits.click_sessions, visits.page_transitions, visits.visitor_retention,
    clicks.running_url_count, tokens.token_metrics, tokens.hot_tokens, tokens.token_rejects,
    tokens.hot_token_counts_sliding, tokens.top_hot_tokens, words.word_tokens, words.word_count,
    words.top_words, words.running_word_count, words.top_words_approx,
    streams.log_requests_stream, streams.page_views_stream, streams.url_views_stream, streams.top_urls_stream,
    streams.running_url_count_stream, streams.url_view_counts_merge, streams.running_word_count_per_record_stream,
    streams.hot_token_screen_stream, streams.token_metrics_stream,
    visits.purchase_funnel, visits.page_importance, visits.active_visitors, visits.frequent_paths, visits.also_viewed, clicks.page_traffic_breaks,
    logs.response_times_rolling, tokens.hot_token_backtest, streams.live_token_alerts, streams.token_board,
    streams.visits_under_way, streams.abandoned_carts,
]


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for t in ("access_log", "click_log", "token_feed", "text_lines"):
        spark.read.parquet(f"{sf001}/{t}.parquet").limit(0).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    return root


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_empty_totals(spark, empty_dir):
    assert logs.total_requests(spark, empty_dir).first()["count"] == 0
    assert words.distinct_words_approx(spark, empty_dir).first()["distinct_words"] == 0

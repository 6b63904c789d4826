"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from streamtally.plans import clicks, clicks_sql, logs, logs_sql, streams, tokens_sql, visits, visits_sql, words, words_sql
from tests.oracle import diff, duck

CASES = [
    ("log_requests", logs.log_requests, logs_sql.REQUESTS_SQL),
    ("log_requests_strict", logs.log_requests_strict, logs_sql.STRICT_REQUESTS_SQL),
    ("log_unparsed_lines", logs.log_unparsed_lines, logs_sql.UNPARSED_LINES_SQL),
    ("log_marker_lines", logs.log_marker_lines, logs_sql.MARKER_LINES_SQL),
    ("total_requests", logs.total_requests, logs_sql.TOTAL_REQUESTS_SQL),
    ("page_views_sliding", logs.page_views_sliding, logs_sql.PAGE_VIEWS_SLIDING_SQL),
    ("page_views_daily", logs.page_views_daily, logs_sql.PAGE_VIEWS_DAILY_SQL),
    ("total_page_views_sliding", logs.total_page_views_sliding, logs_sql.TOTAL_PAGE_VIEWS_SLIDING_SQL),
    ("url_views", clicks.url_views, clicks_sql.URL_VIEWS_SQL),
    ("url_views_daily", clicks.url_views_daily, clicks_sql.URL_VIEWS_DAILY_SQL),
    ("url_views_export", clicks.url_views_export, clicks_sql.URL_VIEWS_EXPORT_SQL),
    ("top_urls", clicks.top_urls, clicks_sql.TOP_URLS_SQL),
    ("top_urls_daily", clicks.top_urls_daily, clicks_sql.TOP_URLS_DAILY_SQL),
    ("top_urls_report", clicks.top_urls_report, clicks_sql.TOP_URLS_REPORT_SQL),
    ("unique_visitors_daily", clicks.unique_visitors_daily, clicks_sql.UNIQUE_VISITORS_DAILY_SQL),
    ("page_traffic_breaks", clicks.page_traffic_breaks, clicks_sql.PAGE_TRAFFIC_BREAKS_SQL),
    ("running_url_count", clicks.running_url_count, clicks_sql.RUNNING_URL_COUNT_SQL),
    ("service_health_hourly", logs.service_health_hourly, logs_sql.SERVICE_HEALTH_HOURLY_SQL),
    ("exception_digest", logs.exception_digest, logs_sql.EXCEPTION_DIGEST_SQL),
    ("click_sessions", visits.click_sessions, visits_sql.CLICK_SESSIONS_SQL),
    ("page_transitions", visits.page_transitions, visits_sql.PAGE_TRANSITIONS_SQL),
    ("visitor_retention", visits.visitor_retention, visits_sql.VISITOR_RETENTION_SQL),
    ("purchase_funnel", visits.purchase_funnel, visits_sql.PURCHASE_FUNNEL_SQL),
    ("also_viewed", visits.also_viewed, visits_sql.ALSO_VIEWED_SQL),
    ("visits_under_way", streams.visits_under_way, visits_sql.VISITS_UNDER_WAY_SQL),
    ("abandoned_carts", streams.abandoned_carts, visits_sql.ABANDONED_CARTS_SQL),
    ("word_tokens", words.word_tokens, words_sql.TOKENS_SQL),
    ("word_count", words.word_count, words_sql.WORD_COUNT_SQL),
    ("top_words", words.top_words, words_sql.TOP_WORDS_SQL),
    ("running_word_count", words.running_word_count, words_sql.RUNNING_WORD_COUNT_SQL),
    ("log_requests_stream", streams.log_requests_stream, logs_sql.REQUESTS_SQL),
    ("page_views_stream", streams.page_views_stream, logs_sql.PAGE_VIEWS_CLOSED_SQL),
    ("url_views_stream", streams.url_views_stream, clicks_sql.URL_VIEWS_CLOSED_SQL),
    ("top_urls_stream", streams.top_urls_stream, clicks_sql.TOP_URLS_CLOSED_SQL),
    ("top_urls_report_stream", streams.top_urls_report_stream, clicks_sql.TOP_URLS_REPORT_CLOSED_SQL),
    ("running_url_count_stream", streams.running_url_count_stream, clicks_sql.URL_TOTALS_SQL),
    ("url_view_counts_merge", streams.url_view_counts_merge, clicks_sql.URL_VIEWS_SQL),
    ("running_word_count_stream", streams.running_word_count_stream, words_sql.WORD_COUNT_SQL),
    ("running_word_count_per_record_stream", streams.running_word_count_per_record_stream,
     words_sql.PER_TOKEN_TOTALS_SQL),
    ("message_tap_stream", streams.message_tap_stream, tokens_sql.MESSAGE_TAP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf001, name, query, sql):
    n_spark, n_sql, only_spark, only_sql = diff(query(spark, sf001), duck(sf001), sql)
    assert (only_spark, only_sql) == ([], [])
    assert n_spark == n_sql

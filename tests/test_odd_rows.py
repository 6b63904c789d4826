"""The exact queries on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from streamtally.plans import clicks, clicks_sql, logs, logs_sql, streams, visits, visits_sql, words, words_sql
from tests.oracle import diff, duck

CASES = [
    (logs.log_requests, logs_sql.REQUESTS_SQL),
    (logs.log_unparsed_lines, logs_sql.UNPARSED_LINES_SQL),
    (logs.total_requests, logs_sql.TOTAL_REQUESTS_SQL),
    (clicks.url_views, clicks_sql.URL_VIEWS_SQL),
    (clicks.top_urls, clicks_sql.TOP_URLS_SQL),
    (clicks.unique_visitors_daily, clicks_sql.UNIQUE_VISITORS_DAILY_SQL),
    (clicks.running_url_count, clicks_sql.RUNNING_URL_COUNT_SQL),
    (logs.service_health_hourly, logs_sql.SERVICE_HEALTH_HOURLY_SQL),
    (visits.click_sessions, visits_sql.CLICK_SESSIONS_SQL),
    (visits.page_transitions, visits_sql.PAGE_TRANSITIONS_SQL),
    (visits.visitor_retention, visits_sql.VISITOR_RETENTION_SQL),
    (visits.purchase_funnel, visits_sql.PURCHASE_FUNNEL_SQL),
    (visits.also_viewed, visits_sql.ALSO_VIEWED_SQL),
    (clicks.page_traffic_breaks, clicks_sql.PAGE_TRAFFIC_BREAKS_SQL),
    (streams.visits_under_way, visits_sql.VISITS_UNDER_WAY_SQL),
    (streams.abandoned_carts, visits_sql.ABANDONED_CARTS_SQL),
    (words.word_count, words_sql.WORD_COUNT_SQL),
    (words.running_word_count, words_sql.RUNNING_WORD_COUNT_SQL),
]


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, query, sql):
    _, _, only_spark, only_sql = diff(query(spark, odd_dir), duck(odd_dir), sql)
    assert (only_spark, only_sql) == ([], [])

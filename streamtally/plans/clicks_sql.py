"""Reference SQL (DuckDB dialect) for the clickstream jobs, over the raw ``click_log`` table."""

URL_VIEWS_SQL = """
WITH w AS (SELECT url, (floor(time / 5000.0)::BIGINT - i) * 5000 AS window_start
           FROM click_log, range(2) AS k(i) WHERE url IS NOT NULL)
SELECT url, count(*) AS count, window_start, window_start + 10000 AS window_end
FROM w GROUP BY url, window_start
"""

URL_VIEWS_DAILY_SQL = """
WITH w AS (SELECT url, floor(time / 86400000.0)::BIGINT * 86400000 AS window_start
           FROM click_log WHERE url IS NOT NULL)
SELECT url, count(*) AS count, window_start, window_start + 86400000 AS window_end
FROM w GROUP BY url, window_start
"""


def ranked_urls_sql(counts_sql: str, n: int = 2) -> str:
    return f"""
SELECT window_start, window_end, rank::INT AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, url ASC) AS rank
  FROM ({counts_sql})) WHERE rank <= {n}
"""


TOP_URLS_SQL = ranked_urls_sql(URL_VIEWS_SQL)
TOP_URLS_DAILY_SQL = ranked_urls_sql(URL_VIEWS_DAILY_SQL)

_END_TEXT = """strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
  coalesce(nullif(rtrim(lpad((window_end % 1000)::VARCHAR, 3, '0'), '0'), ''), '0')"""

TOP_URLS_REPORT_SQL = f"""
SELECT window_end,
  repeat('=', 49) || chr(10) || '窗口结束时间:' || {_END_TEXT} || chr(10) ||
  string_agg('No.' || rank || ' url:' || url || ' 浏览量:' || count || chr(10), '' ORDER BY rank) ||
  repeat('=', 49) || chr(10) AS report
FROM ({TOP_URLS_SQL}) GROUP BY window_end
"""

MAX_CLICK_TIME_SQL = "SELECT max(time) FROM click_log WHERE url IS NOT NULL"

URL_VIEWS_CLOSED_SQL = f"SELECT * FROM ({URL_VIEWS_SQL}) WHERE window_end <= ({MAX_CLICK_TIME_SQL})"
TOP_URLS_CLOSED_SQL = f"SELECT * FROM ({TOP_URLS_SQL}) WHERE window_end <= ({MAX_CLICK_TIME_SQL})"
TOP_URLS_REPORT_CLOSED_SQL = f"SELECT * FROM ({TOP_URLS_REPORT_SQL}) WHERE window_end <= ({MAX_CLICK_TIME_SQL})"

UNIQUE_VISITORS_DAILY_SQL = """
SELECT url, floor(time / 86400000.0)::BIGINT * 86400000 AS window_start,
       floor(time / 86400000.0)::BIGINT * 86400000 + 86400000 AS window_end,
       count(DISTINCT "user") AS visitors, count(*) AS clicks
FROM click_log WHERE url IS NOT NULL AND "user" IS NOT NULL
GROUP BY url, window_start
"""

RUNNING_URL_COUNT_SQL = """
SELECT "user", url, time, received_at,
       row_number() OVER (PARTITION BY url ORDER BY time, received_at, "user" NULLS FIRST) AS count
FROM click_log WHERE url IS NOT NULL
"""

URL_TOTALS_SQL = "SELECT url, count(*) AS count FROM click_log WHERE url IS NOT NULL GROUP BY url"

URL_VIEWS_EXPORT_SQL = f"""
SELECT 'UrlViewCount{{url=''' || url || ''', count=' || count || ', windowStart=' || window_start
       || ', windowEnd=' || window_end || '}}' AS value
FROM ({URL_VIEWS_SQL})
"""

PAGE_TRAFFIC_BREAKS_SQL = """
WITH hourly AS (SELECT url, floor(time / 3600000.0)::BIGINT * 3600000 AS hour, count(*) AS n FROM click_log WHERE url IS NOT NULL GROUP BY ALL),
hours AS (SELECT hour, sum(sum(n)) OVER (ORDER BY hour) - sum(n) AS before, sum(sum(n)) OVER () AS total FROM hourly GROUP BY hour),
urls AS (SELECT url, sum(n) AS n FROM hourly GROUP BY url HAVING sum(n) >= 10),
counts AS (SELECT u.url, u.n, h.hour, h.before, h.total, coalesce(sum(c.n) OVER (PARTITION BY u.url ORDER BY h.hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS a
           FROM urls u CROSS JOIN hours h LEFT JOIN hourly c ON c.url = u.url AND c.hour = h.hour),
scored AS (SELECT *, CASE WHEN a > 0 THEN a * ln(a / before) ELSE 0 END + CASE WHEN n > a THEN (n - a) * ln((n - a) / (total - before)) ELSE 0 END
                     - n * ln(n / total) AS score FROM counts WHERE before > 0),
best AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY score DESC, hour) AS place FROM scored)
SELECT url, hour AS break_at, a::BIGINT AS clicks_before, (n - a)::BIGINT AS clicks_after, a / before AS share_before, (n - a) / (total - before) AS share_after, score
FROM best WHERE place = 1 AND score >= 6
"""

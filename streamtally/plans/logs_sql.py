"""Reference SQL (DuckDB dialect) for the access-log jobs, over the raw ``access_log`` table.

DuckDB's RE2 engine treats ``.`` and ``\\s`` a little differently from Java, so the request
pattern is spelled with explicit classes that mean what Java's ``.``, ``\\s`` and ``\\S`` mean.
"""

_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
REQUEST_PATTERN_RE2 = (
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})" + _DOT + r"*?\[" + _DOT + r"*?\] INFO"
    + _DOT + "*?" + _WS + "+(get|post)" + _WS + "+(" + _NWS + "+)" + _WS + "+->"
)

DISTINCT_LINES_SQL = "SELECT DISTINCT ON (file, line_no) file, line_no, value FROM access_log"

MATCHED_LINES_SQL = f"""
SELECT file, line_no, value,
       regexp_extract(value, '{REQUEST_PATTERN_RE2}', 1) AS t,
       regexp_extract(value, '{REQUEST_PATTERN_RE2}', 2) AS method,
       regexp_extract(value, '{REQUEST_PATTERN_RE2}', 3) AS path
FROM ({DISTINCT_LINES_SQL})
"""

_PARTS = """
SELECT *, substr(t,1,4)::INT AS y, substr(t,6,2)::INT AS mo, substr(t,9,2)::INT AS d,
       substr(t,12,2)::INT AS h, substr(t,15,2)::INT AS mi, substr(t,18,2)::INT AS s,
       substr(t,21,3)::INT AS ms
FROM matched WHERE t <> ''
"""

REQUESTS_SQL = f"""
WITH matched AS ({MATCHED_LINES_SQL}), parts AS ({_PARTS})
SELECT file, line_no,
       ((make_date(y + floor((mo - 1) / 12.0)::INT, ((mo - 1) % 12 + 12) % 12 + 1, 1) - DATE '1970-01-01')
         + d - 1)::BIGINT * 86400000 + h * 3600000 + mi * 60000 + s * 1000 + ms AS ts_ms,
       method, path
FROM parts
"""

STRICT_REQUESTS_SQL = f"""
WITH matched AS ({MATCHED_LINES_SQL}), parts AS ({_PARTS})
SELECT file, line_no,
       ((make_date(y, mo, 1) - DATE '1970-01-01') + d - 1)::BIGINT * 86400000
         + h * 3600000 + mi * 60000 + s * 1000 + ms AS ts_ms,
       method, path
FROM parts
WHERE mo BETWEEN 1 AND 12 AND d >= 1
  AND d <= day(last_day(make_date(y, least(greatest(mo, 1), 12), 1)))
  AND h <= 23 AND mi <= 59 AND s <= 59
"""

UNPARSED_LINES_SQL = f"""
WITH matched AS ({MATCHED_LINES_SQL})
SELECT file, line_no, value FROM matched WHERE t = ''
"""

MARKER_LINES_SQL = f"""
SELECT file, line_no, value FROM ({DISTINCT_LINES_SQL})
WHERE contains(value, 'get url ->') OR contains(value, 'post url ->')
"""

TOTAL_REQUESTS_SQL = f"SELECT 'TotalRequests' AS label, count(*) AS count FROM ({MARKER_LINES_SQL})"

PAGE_VIEWS_SLIDING_SQL = f"""
WITH r AS ({REQUESTS_SQL}),
w AS (SELECT method, ts_ms, (floor(ts_ms / 5000.0)::BIGINT - i) * 5000 AS window_start
      FROM r, range(2) AS k(i))
SELECT method, count(*) AS count, min(ts_ms) AS first_ts_ms, window_start, window_start + 10000 AS window_end
FROM w GROUP BY method, window_start
"""

PAGE_VIEWS_DAILY_SQL = f"""
WITH r AS ({REQUESTS_SQL}),
w AS (SELECT method, ts_ms, floor(ts_ms / 86400000.0)::BIGINT * 86400000 AS window_start FROM r)
SELECT method, count(*) AS count, min(ts_ms) AS first_ts_ms, window_start, window_start + 86400000 AS window_end
FROM w GROUP BY method, window_start
"""

TOTAL_PAGE_VIEWS_SLIDING_SQL = f"""
SELECT window_start, window_end, sum(count)::BIGINT AS count
FROM ({PAGE_VIEWS_SLIDING_SQL}) GROUP BY window_start, window_end
"""

PAGE_VIEWS_CLOSED_SQL = f"""
SELECT * FROM ({PAGE_VIEWS_SLIDING_SQL})
WHERE window_end <= (SELECT max(ts_ms) FROM ({REQUESTS_SQL}))
"""

_RESPONSE_RE2 = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})" + _DOT + r"*?resp <- (\d{3}) in (\d{1,9}) ms"

SERVICE_HEALTH_HOURLY_SQL = f"""
WITH requests AS ({REQUESTS_SQL}),
matched AS (SELECT regexp_extract(value, '{_RESPONSE_RE2}', 1) AS t, regexp_extract(value, '{_RESPONSE_RE2}', 2) AS status,
                   regexp_extract(value, '{_RESPONSE_RE2}', 3) AS duration FROM ({DISTINCT_LINES_SQL})),
parts AS ({_PARTS}),
seen AS (
  SELECT ts_ms, NULL::INT AS status, NULL::BIGINT AS duration FROM requests
  UNION ALL
  SELECT ((make_date(y + floor((mo - 1) / 12.0)::INT, ((mo - 1) % 12 + 12) % 12 + 1, 1) - DATE '1970-01-01')
           + d - 1)::BIGINT * 86400000 + h * 3600000 + mi * 60000 + s * 1000 + ms, status::INT, duration::BIGINT FROM parts),
hours AS (SELECT floor(ts_ms / 3600000.0)::BIGINT * 3600000 AS window_start, count(*) FILTER (status IS NULL) AS requests,
                 count(status) AS responses, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
                 list_sort(list(duration) FILTER (duration IS NOT NULL)) AS sorted
          FROM seen GROUP BY 1)
SELECT window_start, window_start + 3600000 AS window_end, requests, responses, server_errors,
       sorted[(responses + 1) // 2] AS median_ms, sorted[(95 * responses + 99) // 100] AS p95_ms FROM hours
"""

EXCEPTION_DIGEST_SQL = rf"""
WITH lines AS (SELECT file, line_no, regexp_extract(value, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}') AS t,
                      regexp_replace(value, '\r\z', '') AS text FROM ({DISTINCT_LINES_SQL})),
entries AS (SELECT *, max(CASE WHEN t <> '' THEN line_no END) OVER (PARTITION BY file ORDER BY line_no) AS entry FROM lines),
traces AS (SELECT file, max(t) AS t, arg_min(text, line_no) FILTER (t = '' AND regexp_matches(text, '{_NWS}')) AS error
           FROM entries WHERE entry IS NOT NULL GROUP BY file, entry HAVING bool_or(t = '' AND starts_with(text, chr(9) || 'at ')))
SELECT substr(t, 1, 10) AS day, error, count(*) AS traces, count(DISTINCT file) AS files, min(t) AS first_time, max(t) AS last_time
FROM traces GROUP BY ALL
"""

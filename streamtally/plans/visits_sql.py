"""Reference SQL (DuckDB dialect) for the visitor jobs, over the raw ``click_log`` table."""

_VISITS = """
WITH clicks AS (SELECT DISTINCT "user", url, time, received_at FROM click_log WHERE "user" IS NOT NULL AND url IS NOT NULL),
marked AS (SELECT *, coalesce(time - lag(time) OVER w > 1800000, true) AS begins FROM clicks
           WINDOW w AS (PARTITION BY "user" ORDER BY time, received_at, url)),
visits AS (SELECT *, count(*) FILTER (begins) OVER w AS visit FROM marked
           WINDOW w AS (PARTITION BY "user" ORDER BY time, received_at, url ROWS UNBOUNDED PRECEDING))
"""

CLICK_SESSIONS_SQL = f"""{_VISITS}
SELECT "user", min(time) AS session_start, max(time) AS session_end, count(*) AS clicks, count(DISTINCT url) AS pages,
       first(url ORDER BY time, received_at, url) AS entry_url, last(url ORDER BY time, received_at, url) AS exit_url
FROM visits GROUP BY "user", visit
"""

PAGE_TRANSITIONS_SQL = f"""{_VISITS},
steps AS (SELECT "user", url AS from_url, lead(url) OVER (PARTITION BY "user", visit ORDER BY time, received_at, url) AS to_url FROM visits)
SELECT from_url, to_url, count(*) AS steps, count(DISTINCT "user") AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM steps WHERE to_url IS NOT NULL GROUP BY from_url, to_url
"""

VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT "user", floor(time / 86400000.0)::BIGINT * 86400000 AS day_start
              FROM click_log WHERE "user" IS NOT NULL AND url IS NOT NULL),
firsts AS (SELECT "user", min(day_start) AS cohort_start FROM days GROUP BY "user"),
sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM firsts GROUP BY cohort_start)
SELECT cohort_start, day_start, count(*) AS visitors, cohort_size, count(*) / cohort_size AS retention
FROM days JOIN firsts USING ("user") JOIN sizes USING (cohort_start) GROUP BY cohort_start, day_start, cohort_size
"""

PURCHASE_FUNNEL_SQL = f"""{_VISITS},
carts AS (SELECT *, min(CASE WHEN url LIKE './prod?id=%' THEN n END) OVER w AS looked FROM
          (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY time, received_at, url) AS n FROM visits)
          WINDOW w AS (PARTITION BY "user", visit)),
paid AS (SELECT *, min(CASE WHEN url = './cart' AND n > looked THEN n END) OVER (PARTITION BY "user", visit) AS put FROM carts),
done AS (SELECT floor(min(time) / 86400000.0)::BIGINT * 86400000 AS day_start,
                CASE WHEN bool_or(url = './checkout' AND n > put) THEN 3 WHEN max(put) IS NOT NULL THEN 2
                     WHEN max(looked) IS NOT NULL THEN 1 ELSE 0 END AS reached
         FROM paid GROUP BY "user", visit)
SELECT day_start, step::INT AS step, count(*) FILTER (reached >= step) AS visits, count(*) FILTER (reached >= step) / count(*) AS share
FROM done, range(1, 4) AS steps(step) GROUP BY day_start, step
"""

VISITS_UNDER_WAY_SQL = f"""{_VISITS},
spans AS (SELECT floor(min(time) / 60000.0)::BIGINT AS first, floor(max(time) / 60000.0)::BIGINT AS last FROM visits GROUP BY "user", visit),
minutes AS (SELECT first, unnest(range(first, last + 1)) AS m FROM spans)
SELECT m * 60000 AS window_start, m * 60000 + 60000 AS window_end, count(*) AS visits, count(*) FILTER (m = first) AS started FROM minutes GROUP BY m
"""

ABANDONED_CARTS_SQL = """
WITH clicks AS (SELECT DISTINCT "user", url, time FROM click_log WHERE "user" IS NOT NULL AND url IS NOT NULL),
carts AS (SELECT c."user", c.time AS cart_at, min(p.time) AS checkout_at
          FROM clicks c LEFT JOIN clicks p ON p."user" = c."user" AND p.url = './checkout' AND p.time BETWEEN c.time AND c.time + 86400000
          WHERE c.url = './cart' GROUP BY ALL)
SELECT * FROM carts WHERE checkout_at IS NOT NULL OR cart_at + 86400000 < (SELECT max(time) FROM click_log WHERE "user" IS NOT NULL AND url IS NOT NULL)
"""

ALSO_VIEWED_SQL = r"""
WITH views AS (SELECT DISTINCT "user", regexp_extract(url, '^\./prod\?id=([0-9]+)', 1) AS product FROM click_log
               WHERE "user" IS NOT NULL AND regexp_matches(url, '^\./prod\?id=[0-9]')),
visitors AS (SELECT product AS also_viewed, count(*) AS visitors FROM views GROUP BY product),
pairs AS (SELECT a.product, b.product AS also_viewed, count(*) AS common FROM views a JOIN views b USING ("user")
          WHERE a.product <> b.product GROUP BY ALL HAVING count(*) > 1)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY common DESC, visitors, also_viewed)::INT AS rank, also_viewed, common
FROM pairs JOIN visitors USING (also_viewed) QUALIFY rank <= 5
"""

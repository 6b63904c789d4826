"""Reference SQL (DuckDB dialect) for the word jobs, over the raw ``text_lines`` table."""

TOKENS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file, line_no) file, line_no, regexp_replace(value, '\r$', '') AS v
           FROM text_lines),
a AS (SELECT file, line_no,
             CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(v, ' '), ' ') END AS arr FROM l)
SELECT file, line_no, unnest(range(len(arr)))::INT AS pos, unnest(arr) AS word FROM a
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"

TOP_WORDS_SQL = f"""
SELECT rank::INT AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank FROM ({WORD_COUNT_SQL}))
WHERE rank <= 10
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT file, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY file, line_no, pos) AS count
FROM ({TOKENS_SQL})
"""

PER_TOKEN_TOTALS_SQL = f"SELECT word, unnest(range(1, count + 1)) AS count FROM ({WORD_COUNT_SQL})"

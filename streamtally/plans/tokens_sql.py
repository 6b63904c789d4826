"""Reference SQL (DuckDB dialect) for the token-topic jobs, over the raw ``token_feed`` table."""

MESSAGE_TAP_SQL = """
SELECT topic, "partition", "offset", '接受到数据：' || decode(value) AS value
FROM token_feed WHERE value IS NOT NULL
"""

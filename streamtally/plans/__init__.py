"""Ready-made jobs over a folder that holds the raw tables (``access_log``, ``click_log``,
``token_feed``, ``text_lines``, each ``<name>.parquet``). Each takes ``(spark, folder)`` and
returns its result as a DataFrame; streaming jobs run to completion first and return what
their sink holds."""

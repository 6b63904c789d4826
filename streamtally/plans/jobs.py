"""Folder-in, table-out jobs: what a scheduler runs against landed log and text files.

* ``page_views_job``: log files to per-method window counts.
* ``word_count_job``: text files to word totals, replacing an earlier run.
* ``word_count_merge``: incremental word totals; each run counts only files it has not seen.
* ``start_word_count_stream``: word totals kept current while files land.
* ``start_page_views_stream``: per-method window counts kept current while log files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators.logs import parse_requests
from streamtally.operators.words import tokenize, word_count
from streamtally.plans.logs import page_views
from streamtally.sources.files import read_text_folder, stream_text_folder
from streamtally.streaming import jobs as J
from streamtally.streaming.runner import run_to_end, start, state_partitions
from streamtally.streaming.tables import changed_rows, complete_rows, read_changed, read_newest, write_run

PAGE_VIEWS = T.StructType([
    T.StructField("method", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("first_ts_ms", T.LongType()), T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
])
WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def page_views_job(spark: SparkSession, log_dir: str, output_table: str,
                   size: str = "10 seconds", slide: str | None = "5 seconds",
                   strict: bool = False, tz: str = "UTC") -> None:
    """Reads every log file under ``log_dir`` as lines and writes requests per method and
    window to the table ``output_table``, where they replace an earlier run's
    (``read_page_views``). ``strict`` and ``tz`` as in ``parse_requests``."""
    requests = parse_requests(read_text_folder(spark, log_dir), strict, tz)
    write_run(page_views(requests, size, slide), output_table)


def word_count_job(spark: SparkSession, text_dir: str, output_table: str) -> None:
    """Reads every text file under ``text_dir`` and writes ``word, count`` to the table
    ``output_table``, where they replace an earlier run's (``read_word_counts``)."""
    write_run(word_count(tokenize(read_text_folder(spark, text_dir))), output_table)


def read_page_views(spark: SparkSession, table: str) -> DataFrame:
    """What the newest run of ``page_views_job`` wrote to ``table``."""
    return read_newest(spark, table, PAGE_VIEWS)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """What the newest run of ``word_count_job`` or batch of ``start_word_count_stream`` wrote to ``table``."""
    return read_newest(spark, table, WORD_TOTALS)


def word_count_merge(spark: SparkSession, text_dir: str, table_dir: str, partitions: int | None = None) -> None:
    """One incremental run: counts the files of ``text_dir`` not counted before and adds them to the
    totals at ``table_dir`` (``read_word_totals``), of which it writes only those that changed.

    The totals and the files counted so far are kept in the stream's checkpoint beside the table. A
    run without new files changes nothing; one that fails leaves the table as it was, and the next
    counts its files, once."""
    totals = J.word_totals(J.line_tokens(stream_text_folder(spark, text_dir), dedupe=False))
    with state_partitions(spark, partitions):
        query = start(changed_rows(table_dir)(totals.writeStream), f"{table_dir.rstrip('/')}/checkpoint")
    run_to_end(query)


def read_word_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The word totals of a table kept by ``word_count_merge``."""
    return read_changed(spark, table_dir, WORD_TOTALS, ["word"])


def start_word_count_stream(spark: SparkSession, text_dir: str, table: str, checkpoint: str,
                            available_now: bool = False, max_files_per_trigger: int | None = None,
                            partitions: int | None = None) -> StreamingQuery:
    """Starts the running word count over files landing in ``text_dir``; each micro-batch writes
    the complete totals to ``table`` (``read_word_counts``). Each file is read once across restarts
    (the file source logs it in the checkpoint)."""
    tokens = J.line_tokens(stream_text_folder(spark, text_dir, max_files_per_trigger), dedupe=False)
    with state_partitions(spark, partitions):
        return start(complete_rows(table)(J.word_totals(tokens).writeStream), checkpoint, available_now)


def start_page_views_stream(spark: SparkSession, log_dir: str, table_root: str, checkpoint: str,
                            size: str = "10 seconds", slide: str | None = "5 seconds",
                            strict: bool = False, tz: str = "UTC", available_now: bool = False,
                            max_files_per_trigger: int | None = None, partitions: int | None = None) -> StreamingQuery:
    """Starts counting requests per method and window over log files landing in ``log_dir``.
    No request is too late: each micro-batch writes the counts it changed to the table at
    ``table_root``. ``strict`` and ``tz`` as in ``parse_requests``, the rest as in
    ``start_word_count_stream``."""
    requests = parse_requests(stream_text_folder(spark, log_dir, max_files_per_trigger), strict, tz)
    with state_partitions(spark, partitions):
        return start(changed_rows(table_root)(page_views(requests, size, slide).writeStream), checkpoint, available_now)


def read_streamed_page_views(spark: SparkSession, table_root: str) -> DataFrame:
    """Latest count per method and window in the table of ``start_page_views_stream``."""
    return read_changed(spark, table_root, PAGE_VIEWS, ["method", "window_start"])

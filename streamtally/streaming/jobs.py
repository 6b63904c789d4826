"""Streaming versions of the jobs.

Each job is a transform of a streaming DataFrame plus the writer that fits its output:

* closed-window counts and parsed records go to append-mode Parquet sinks;
* per-window rankings run in ``foreachBatch`` over the windows a micro-batch closed, which
  are complete by construction (append mode emits each window once, when the watermark
  passes its end), so ranking there is exact and bounded by the closed windows;
* running totals run in update mode into tables of changed rows; per-token numbering keeps
  its per-word totals as one table per micro-batch.

Every writer is exactly-once across restarts from the same checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.windows import event_time
from streamtally.operators.feeds import HOT, REJECTED, screen, snapshot_metrics
from streamtally.operators.logs import parse_requests
from streamtally.operators.ranking import leaderboard_reports, top_n
from streamtally.operators.windows import windowed_count
from streamtally.operators.words import tokenize
from streamtally.sinks import labelled
from streamtally.sources.kafka import decode_messages, read_kafka
from streamtally.sources.tables import stream_table
from streamtally.streaming.runner import run_to_end, start, state_partitions
from streamtally.streaming.tables import latest_per_key, parquet_append, read_batches, write_batch
from streamtally.workspace import shuffle_partitions

LINE_KEY = ["file", "line_no"]
MESSAGE_ID = ["topic", "partition", "offset"]

# Labels of the two message outputs: "processing result:" and "received data:".
RESULT_LABEL = "处理结果:"
RECEIVED_LABEL = "接受到数据："


# ---------------------------------------------------------------- access logs

def request_stream(lines: DataFrame, strict: bool = False, tz: str = "UTC") -> DataFrame:
    """Parsed requests of a stream of log lines. Lines with ``file`` and ``line_no`` count once
    even when they are delivered again later (the key state lives in the checkpoint); lines of
    landed text files have neither, and each file is read once. ``strict`` and ``tz`` as in
    ``parse_requests``."""
    requests = parse_requests(lines, strict, tz)
    return requests.dropDuplicates(LINE_KEY) if set(LINE_KEY) <= set(requests.columns) else requests


def closed_page_views(lines: DataFrame, delay: str = "0 seconds", size: str = "10 seconds",
                      slide: str | None = "5 seconds", strict: bool = False, tz: str = "UTC") -> DataFrame:
    """Requests per method and event-time window, emitted once the watermark closes each
    window (append mode). Repeated lines are removed before the watermark applies: a request
    behind it still counts in every window that is open."""
    req = request_stream(lines, strict, tz).withColumn("ts", event_time("ts_ms")).withWatermark("ts", delay)
    return windowed_count(req, ["method"], "ts", size, slide, extra=[F.min("ts_ms").alias("first_ts_ms")]).select(
        "method", "count", "first_ts_ms", "window_start", "window_end"
    )


# ---------------------------------------------------------------- clicks

def watermarked_clicks(click_stream: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Clicks that name a page, with event time ``ts`` and a watermark ``delay`` behind it."""
    return (
        click_stream.where(F.col("url").isNotNull())
        .withColumn("ts", event_time("time"))
        .withWatermark("ts", delay)
    )


def closed_url_views(click_stream: DataFrame, delay: str = "0 seconds", size: str = "10 seconds",
                     slide: str | None = "5 seconds") -> DataFrame:
    """Clicks per URL and window, each window emitted once when the watermark closes it.
    A click whose window was already closed when it arrived is dropped from that window."""
    return windowed_count(watermarked_clicks(click_stream, delay), ["url"], "ts", size, slide).select(
        "url", "count", "window_start", "window_end"
    )


def ranked_closed_windows(n: int = 2):
    """``foreachBatch`` body: rank the URLs of the windows this micro-batch closed."""
    def rank(batch: DataFrame) -> DataFrame:
        return top_n(batch, ["window_end"], "url", n).select(
            "window_start", "window_end", F.col("rank").cast("int"), "url", "count"
        )
    return rank


def rank_writer(root: str, n: int = 2, report: bool = False):
    """``foreachBatch`` function writing the top ``n`` (or their report) of closed windows."""
    rank = ranked_closed_windows(n)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = rank(batch)
        if report:
            out = leaderboard_reports(out)
        write_batch(out, root, batch_id)

    return write


URL_WINDOW = ["url", "window_start", "window_end"]
_CLICKS_PER_TASK = 500_000


def url_window_upserts(root: str, schema: T.StructType, size: str = "10 seconds", slide: str | None = "5 seconds"):
    """``foreachBatch`` function that upserts clicks per URL and window into the table of changed rows at ``root``.

    No click is ever too late: the windows that a micro-batch touches are written anew, with the counts
    that earlier batches left. The table itself holds the totals, so no state has to fit in memory, and
    a batch is spread over as many tasks as its clicks need."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = batch.where(F.col("url").isNotNull()).withColumn("ts", event_time("time"))
        with state_partitions(spark, max(shuffle_partitions(spark), clicks.count() // _CLICKS_PER_TASK)):
            counts = windowed_count(clicks, ["url"], "ts", size, slide)
            if batch_id > 0:
                earlier = read_batches(spark, root, schema).where(F.col("batch_id") < batch_id)
                earlier = latest_per_key(earlier, URL_WINDOW).withColumnRenamed("count", "before")
                counts = counts.join(earlier, URL_WINDOW, "left").withColumn("count", F.col("count") + F.coalesce("before", F.lit(0)))
            write_batch(counts.select("url", "count", "window_start", "window_end"), root, batch_id)
    return write


def url_totals(click_stream: DataFrame) -> DataFrame:
    """Running clicks per URL (update mode emits the changed totals of each micro-batch)."""
    return click_stream.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- words

def line_tokens(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Tokens of a stream of lines; ``dedupe`` keeps each (file, line_no) once across the
    whole stream (needed when lines can be re-delivered)."""
    src = lines.dropDuplicates(LINE_KEY) if dedupe else lines
    return tokenize(src)


def word_totals(tokens: DataFrame) -> DataFrame:
    """Running count per word; update mode emits the words each micro-batch changed."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("total", T.LongType())])
_NUMBERS_PER_TASK_ROW = 1_000_000


def per_token_writer(out_root: str, totals_root: str, chunk: int = _NUMBERS_PER_TASK_ROW):
    """``foreachBatch`` function numbering every token of a micro-batch with its word's
    running total: a word with ``n`` tokens in the batch and ``t`` before it gets the
    numbers ``t+1 .. t+n``.

    The per-word totals are the query's state, kept as one snapshot per micro-batch under
    ``totals_root/versions/<batch id>``; batch k reads snapshot k-1, so a replayed batch
    numbers exactly as its first attempt did and replaces what that attempt wrote. A word's
    numbers are cut into ranges of at most ``chunk`` and the ranges are spread over tasks
    before they are expanded, so a word holding a large share of the tokens is numbered in
    parallel."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        prev_path = f"{totals_root}/versions/{batch_id - 1:012d}"
        # Every micro-batch writes its snapshot before the next one starts.
        prev = spark.read.schema(_TOTALS).parquet(prev_path) if batch_id > 0 else spark.createDataFrame([], _TOTALS)
        known = counts.join(prev, "word", "left").select(
            "word", "n", F.coalesce("total", F.lit(0)).alias("before")
        ).persist()
        try:
            ranges = known.select(
                "word", "n", "before",
                F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk).cast("long"))).alias("c"),
            ).repartition("word", "c")
            first = F.col("before") + F.col("c") * chunk + 1
            last = F.least(F.col("before") + (F.col("c") + 1) * chunk, F.col("before") + F.col("n"))
            numbers = ranges.select("word", F.explode(F.sequence(first, last)).alias("count"))
            write_batch(numbers, out_root, batch_id)
            totals = prev.join(known.select("word", "n"), "word", "full_outer").select(
                "word", (F.coalesce("total", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("total")
            )
            totals.write.mode("overwrite").parquet(f"{totals_root}/versions/{batch_id:012d}")
        finally:
            known.unpersist()

    return write


# ---------------------------------------------------------------- token topic

def tapped_messages(records: DataFrame, label: str = RECEIVED_LABEL) -> DataFrame:
    """Every message with a value, echoed with ``label`` in front of its text."""
    msgs = decode_messages(records).where(F.col("value").isNotNull())
    return labelled(msgs, label).select(*MESSAGE_ID, "value")


def screen_writer(result_root: str, quarantine_root: str, label: str = RESULT_LABEL):
    """``foreachBatch`` function: hot messages (labelled) to the result table, rejected
    messages unchanged to the quarantine table; dropped messages go nowhere."""
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = screen(decode_messages(batch)).persist()
        try:
            hot = labelled(judged.where(F.col("outcome") == HOT), label).select(*MESSAGE_ID, "value")
            write_batch(hot, result_root, batch_id)
            rejected = judged.where(F.col("outcome") == REJECTED).select(*MESSAGE_ID, "value")
            write_batch(rejected, quarantine_root, batch_id)
        finally:
            judged.unpersist()
    return write


def start_topic_tap(spark, bootstrap_servers: str, topic: str, sink: str, checkpoint: str,
                    label: str = RECEIVED_LABEL):
    """Starts the live echo of a Kafka topic into the Parquet table ``sink``: every message
    with a value, ``label`` in front of its text, each written once across restarts."""
    tapped = tapped_messages(read_kafka(spark, bootstrap_servers, topic), label)
    return start(parquet_append(sink)(tapped.writeStream), checkpoint, available_now=False)


def screen_topic_table_from_latest(spark, table: str, root: str, label: str = RESULT_LABEL) -> None:
    """The live screen over a topic kept as a Parquet table folder (one row per record, the
    Kafka columns): joins at the latest records when ``root`` holds no checkpoint yet, then
    screens every record that lands after them. Each call consumes what has landed and
    stops; hot messages go to ``root/result``, rejects to ``root/quarantine``."""
    positions = latest_positions(spark, spark.read.parquet(table), f"{root}/positions")
    writer = screen_writer(f"{root}/result", f"{root}/quarantine", label)
    records = after_positions(stream_table(spark, table), positions)
    run_to_end(start(records.writeStream.foreachBatch(writer), f"{root}/checkpoint"))


def start_topic_screen(spark, bootstrap_servers: str, topic: str, group_id: str, result_root: str,
                       quarantine_root: str, checkpoint: str, label: str = RESULT_LABEL):
    """Starts the live screen of a Kafka topic. Without a checkpoint it joins the topic at
    its latest offsets and follows new messages; with one it resumes where it stopped. Hot
    messages go, labelled, to ``result_root``, rejects to ``quarantine_root``."""
    records = read_kafka(spark, bootstrap_servers, topic, group_id, starting_offsets="latest")
    writer = screen_writer(result_root, quarantine_root, label)
    return start(records.writeStream.foreachBatch(writer), checkpoint, available_now=False)


_POSITIONS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("start_after", T.LongType()),
])


def latest_positions(spark, present: DataFrame, path: str) -> DataFrame:
    """Start positions of a topic-shaped table stream that joins at the latest records.

    On the first start the largest offset present per (topic, partition) is recorded at
    ``path``; every later start reuses the recorded positions, as a Kafka reader with
    ``startingOffsets=latest`` only looks at the topic when it has no checkpoint. The table
    has one row per topic partition, so it is broadcast."""
    try:
        return spark.read.schema(_POSITIONS).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    positions = present.groupBy("topic", "partition").agg(F.max("offset").alias("start_after"))
    positions.write.mode("errorifexists").parquet(path)
    return spark.read.schema(_POSITIONS).parquet(path)


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records after the start positions; partitions without one are read from the start."""
    joined = records.join(F.broadcast(positions), ["topic", "partition"], "left")
    return joined.where(F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))).drop(
        "start_after"
    )


def metrics_writer(table_root: str, quarantine_root: str):
    """``foreachBatch`` function: every message's volume and cap to the table, messages that
    are not one JSON object (or have no value) also to the quarantine table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = screen(decode_messages(batch)).persist()
        try:
            write_batch(parsed.select(*MESSAGE_ID, "value", "volume", "market_cap"), table_root, batch_id)
            write_batch(parsed.where(~F.col("_parsed")).select(*MESSAGE_ID, "value"), quarantine_root, batch_id)
        finally:
            parsed.unpersist()
    return write


_BOARD_FIELDS = ["price", "volume", "market_cap", "holders"]
BOARD = T.StructType([
    T.StructField("token", T.StringType()), T.StructField("at", T.StructType([
        T.StructField("timestamp", T.TimestampType()), *[T.StructField(n, t) for n, t in zip(MESSAGE_ID, (T.StringType(), T.IntegerType(), T.LongType()))],
    ])), T.StructField("alive", T.BooleanType()), *[T.StructField(name, T.DoubleType()) for name in _BOARD_FIELDS],
])


def board_writer(board_root: str, quarantine_root: str):
    """``foreachBatch`` function: the newest snapshot or tombstone of each token in the micro-batch to
    the board, messages with a value that does not parse to the quarantine table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = snapshot_metrics(decode_messages(batch), others={"price": "price", "holders": "holders"}).persist()
        try:
            counts = parsed.where(F.col("key").isNotNull() & (F.col("_parsed") | F.col("value").isNull()))
            write_batch(newest_snapshots(counts.select(
                F.col("key").alias("token"), F.struct("timestamp", *MESSAGE_ID).alias("at"), F.col("_parsed").alias("alive"), *_BOARD_FIELDS
            )), board_root, batch_id)
            write_batch(parsed.where(F.col("value").isNotNull() & ~F.col("_parsed")).select(*MESSAGE_ID, "value"), quarantine_root, batch_id)
        finally:
            parsed.unpersist()
    return write


def newest_snapshots(rows: DataFrame) -> DataFrame:
    """The last row of each token in the order of its messages, however they arrived."""
    return rows.groupBy("token").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "token"]), "at").alias("_r")).select("token", "_r.*")

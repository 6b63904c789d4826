import os
import time

import pytest
from pyspark.sql import functions as F

from streamtally.plans import jobs
from streamtally.sources.files import stream_text_folder
from streamtally.sources.tables import stream_table
from streamtally.streaming import jobs as J
from streamtally.streaming.late import judge_clicks, late_click_judge, read_counted_windows, read_late_clicks
from streamtally.streaming.runner import run_available
from streamtally.streaming.tables import changed_rows, complete_batches, parquet_append, read_batches, read_changed, read_newest, write_batch, write_run
from streamtally.plans.streams import _counts_schema

CLICK_SCHEMA = "user string, url string, time long, received_at timestamp"


def _land(spark, folder, batches, schema):
    """Writes one Parquet file per batch, modification times in batch order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 100
    start = len([d for d in os.listdir(folder) if d.startswith("b")])
    for i, rows in enumerate(batches, start):
        staging = f"{folder}.staging{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
        part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        target = os.path.join(folder, f"b{i:03d}.parquet")
        os.replace(os.path.join(staging, part), target)
        os.utime(target, (base + i, base + i))


def _clicks(rows):
    return [("u", url, t, None) for url, t in rows]


# Clicks made up for the test: one list per micro-batch.
LATE_BATCHES = [
    _clicks([("a", 1000), ("a", 12000)]),
    _clicks([("a", 12500)]),
    _clicks([("late", 7000), ("old", 2000)]),
    _clicks([("z", 60000)]),
]


@pytest.mark.parametrize("stops", [False, True])
def test_late_clicks_are_dropped_alike_with_and_without_stops(spark, workdir, stops):
    src, out, ck = (os.path.join(workdir, n) for n in ("in", "out", "ck"))
    for arrived in [[batch] for batch in LATE_BATCHES] if stops else [LATE_BATCHES]:
        _land(spark, src, arrived, CLICK_SCHEMA)
        judge_clicks(stream_table(spark, src, max_files_per_trigger=1), out, ck)
    got = sorted((r.window_start, r.url, r["count"]) for r in read_counted_windows(spark, out).collect())
    assert got == [(-5000, "a", 1), (0, "a", 1), (5000, "a", 2), (5000, "late", 1), (10000, "a", 2)]
    dropped = sorted((r.url, r.window_start) for r in read_late_clicks(spark, out).collect())
    assert dropped == [("late", 0), ("old", -5000), ("old", 0)]


def test_judging_late_clicks_costs_few_jobs_and_survives_batches_without_clicks(spark, workdir):
    batches = [LATE_BATCHES[0], [], *LATE_BATCHES[2:]]
    found = []
    for stops in (False, True):
        root = os.path.join(workdir, f"stops-{stops}")
        judge = late_click_judge(root)
        spark.sparkContext.setJobGroup(root, "late clicks")
        for k, rows in enumerate(batches):
            judge = late_click_judge(root) if stops else judge
            judge(spark.createDataFrame(rows, CLICK_SCHEMA), k)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(root)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert stops or len(jobs) <= 3 * len(batches)
        found.append([sorted(map(tuple, read(spark, root).collect())) for read in (read_counted_windows, read_late_clicks)])
    assert found[0] == found[1]
    assert sorted((row[1], row[4]) for row in found[0][1]) == [("late", 0), ("old", -5000), ("old", 0)]


def test_out_of_order_requests_count_alike_in_one_or_many_batches(spark, workdir):
    # Log lines made up for the test; second 11 arrives after second 13 while its window is open.
    lines = [(f"2024-03-01 00:00:{s:02d}.000 [main] INFO  a.B - get url -> /x",) for s in (12, 13, 11, 40, 59)]
    src = os.path.join(workdir, "in")
    _land(spark, src, [[("f", i, *line)] for i, line in enumerate(lines)], "file string, line_no long, value string")
    found = []
    for files in (1, 10):
        out = os.path.join(workdir, f"out{files}")
        stream = J.closed_page_views(stream_table(spark, src, max_files_per_trigger=files))
        run_available(stream, parquet_append(out), f"{out}-ck", 2)
        found.append(sorted((r.window_start, r["count"]) for r in spark.read.parquet(out).collect()))
    assert found[0] == found[1]
    assert 3 in [n for _, n in found[0]]


def test_page_views_from_landed_text_files(spark, workdir):
    # Log lines made up for the test, in server time two hours ahead of UTC; one names an impossible date.
    src, out = os.path.join(workdir, "logs"), os.path.join(workdir, "out")
    for times in (["2024-03-01 02:00:01", "2024-02-30 02:00:02"], ["2024-03-01 02:00:31"]):
        text = [(f"{t}.000 [main] INFO  a.B - get url -> /x",) for t in times]
        spark.createDataFrame(text, "value string").coalesce(1).write.mode("append").text(src)
        stream = J.closed_page_views(stream_text_folder(spark, src), strict=True, tz="Europe/Helsinki")
        run_available(stream, parquet_append(out), f"{out}-ck", 2)
    got = sorted((r.window_start, r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(1709251195000, 1), (1709251200000, 1)]


def test_failed_replay_leaves_the_table_as_it_was(spark, workdir):
    table, numbers = os.path.join(workdir, "table"), spark.range(1000)
    write_run(numbers, table)
    broken = spark.range(10).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    for batch_id in (max(complete_batches(spark, table)), time.time_ns()):
        with pytest.raises(Exception, match="made to fail"):
            write_batch(broken, table, batch_id)
    assert read_newest(spark, table, numbers.schema).count() == 1000


def test_latest_rows_survive_replays(spark, workdir):
    schema, log = _counts_schema("word"), os.path.join(workdir, "log")
    assert read_changed(spark, log, schema, ["word"]).count() == 0
    for batch_id, rows in [(0, [("a", 1), ("b", 1)]), (1, [("a", 9)]), (1, [("a", 3)]), (2, [("b", 4), ("c", 1)]), (10, [("a", 5)])]:
        write_batch(spark.createDataFrame(rows, schema), log, batch_id)
    assert sorted(map(tuple, read_changed(spark, log, schema, ["word"]).collect())) == [("a", 5), ("b", 4), ("c", 1)]
    assert read_batches(spark, log, schema).where("batch_id = 1").collect()[0]["count"] == 3


def test_closed_windows_survive_a_restart(spark, workdir):
    src, sink, ck = (os.path.join(workdir, n) for n in ("in", "out", "ck"))
    _land(spark, src, [_clicks([("a", 1000), ("b", 3000)]), _clicks([("a", 8000)])], CLICK_SCHEMA)
    run_available(J.closed_url_views(stream_table(spark, src, 1)), parquet_append(sink), ck, 2)
    first = spark.read.parquet(sink).count()
    _land(spark, src, [_clicks([("a", 21000), ("c", 26000)])], CLICK_SCHEMA)
    run_available(J.closed_url_views(stream_table(spark, src, 1)), parquet_append(sink), ck, 2)
    got = sorted((r.window_start, r.url, r["count"]) for r in spark.read.parquet(sink).collect())
    assert first > 0
    # Windows closed by the largest time so far (26 s); later ones stay open.
    assert got == [(-5000, "a", 1), (-5000, "b", 1), (0, "a", 2), (0, "b", 1), (5000, "a", 1), (15000, "a", 1)]


LINE_SCHEMA = "file string, line_no long, value string"


def test_running_totals_update_and_per_record(spark, workdir):
    src = os.path.join(workdir, "in")
    _land(spark, src, [[("f", 0, "a b a")], [("g", 0, "a"), ("f", 0, "a b a")]], LINE_SCHEMA)
    log = os.path.join(workdir, "log")
    totals = J.word_totals(J.line_tokens(stream_table(spark, src, 1)))
    run_available(totals, changed_rows(log), os.path.join(workdir, "ck"), 2)
    batches = read_batches(spark, log, _counts_schema("word")).collect()
    emitted = sorted((r.batch_id, r.word, r["count"]) for r in batches)
    assert emitted == [(0, "a", 2), (0, "b", 1), (1, "a", 3)]
    latest = sorted((r.word, r["count"]) for r in read_changed(spark, log, _counts_schema("word"), ["word"]).collect())
    assert latest == [("a", 3), ("b", 1)]

    out = os.path.join(workdir, "per_record")
    writer = J.per_token_writer(out, os.path.join(workdir, "totals"), chunk=2)
    per = J.line_tokens(stream_table(spark, src, 1)).select("word")
    run_available(per, lambda w: w.foreachBatch(writer), os.path.join(workdir, "ck2"), 2)
    got = sorted((r.batch_id, r.word, r["count"]) for r in read_batches(spark, out, _counts_schema("word")).collect())
    assert got == [(0, "a", 1), (0, "a", 2), (0, "b", 1), (1, "a", 3)]


def test_per_token_numbers_split_a_hot_word(spark, workdir):
    src = os.path.join(workdir, "in")
    hot = " ".join(["w"] * 50 + ["x"] * 3)
    _land(spark, src, [[("f", i, hot) for i in range(4)], [("g", 0, "w x y")]], LINE_SCHEMA)
    out = os.path.join(workdir, "out")
    writer = J.per_token_writer(out, os.path.join(workdir, "totals"), chunk=7)
    run_available(J.line_tokens(stream_table(spark, src, 1)).select("word"), lambda w: w.foreachBatch(writer),
                  os.path.join(workdir, "ck"), 2)
    got = {}
    for r in read_batches(spark, out, _counts_schema("word")).collect():
        got.setdefault(r.word, []).append(r["count"])
    assert sorted(got["w"]) == list(range(1, 202))
    assert sorted(got["x"]) == list(range(1, 14))
    assert got["y"] == [1]


MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _msg(offset, text):
    """A topic record made up for the test."""
    return (b"K", None if text is None else text.encode(), "token", 0, offset, None, 0)


def test_screen_stream_quarantines_rejects(spark, workdir):
    src = os.path.join(workdir, "in")
    _land(spark, src, [[_msg(0, '{"volumn24":2e7,"circulatingMarketCap":5e7}'), _msg(1, "not json")],
                       [_msg(2, '{"volumn24":5}'), _msg(3, None)]], MESSAGE_SCHEMA)
    writer = J.screen_writer(os.path.join(workdir, "res"), os.path.join(workdir, "quar"))
    run_available(stream_table(spark, src, 1), lambda w: w.foreachBatch(writer), os.path.join(workdir, "ck"))
    schema = "topic string, partition int, offset long, value string"
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema)
    res = [(r.offset, r.value) for r in read_batches(spark, os.path.join(workdir, "res"), st).collect()]
    quar = sorted(r.offset for r in read_batches(spark, os.path.join(workdir, "quar"), st).collect())
    assert res == [(0, '处理结果:{"volumn24":2e7,"circulatingMarketCap":5e7}')]
    assert quar == [1, 3]
    tap = J.tapped_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(src))
    assert sorted(r.offset for r in tap.collect()) == [0, 1, 2]


def test_word_count_merge_counts_each_file_once(spark, workdir):
    land, table = os.path.join(workdir, "land"), os.path.join(workdir, "table")
    os.makedirs(land)
    with open(os.path.join(land, "one.txt"), "w") as f:
        f.write("a b\r\na\n")
    jobs.word_count_merge(spark, land, table)
    with open(os.path.join(land, "two.txt"), "w") as f:
        f.write("b  c\n")
    jobs.word_count_merge(spark, land, table)
    jobs.word_count_merge(spark, land, table)
    got = sorted((r.word, r["count"]) for r in jobs.read_word_totals(spark, table).collect())
    assert got == [("", 1), ("a", 2), ("b", 2), ("c", 1)]


def test_word_count_job_replaces_earlier_run(spark, workdir):
    land, out = os.path.join(workdir, "land"), os.path.join(workdir, "out")
    os.makedirs(land)
    with open(os.path.join(land, "x.txt"), "w") as f:
        f.write("x y x\n")
    jobs.word_count_job(spark, land, out)
    first = set(complete_batches(spark, out))
    with open(os.path.join(land, "x.txt"), "a") as f:
        f.write("y\n")
    jobs.word_count_job(spark, land, out)
    assert set(complete_batches(spark, out)) > first
    assert sorted((r.word, r["count"]) for r in jobs.read_word_counts(spark, out).collect()) == [("x", 2), ("y", 2)]


def test_request_stream_writes_each_line_once_across_restarts(spark, workdir):
    src, sink, ck = (os.path.join(workdir, n) for n in ("in", "out", "ck"))
    line = "2024-03-01 10:00:01.500 [exec-1] INFO app - get /home -> 200"
    _land(spark, src, [[("f", 0, line), ("f", 1, "noise")]], LINE_SCHEMA)
    run_available(J.request_stream(stream_table(spark, src, 1)), parquet_append(sink), ck, 2)
    # The same line is delivered again after a restart, next to a new one.
    _land(spark, src, [[("f", 0, line), ("f", 2, line.replace("get", "post"))]], LINE_SCHEMA)
    run_available(J.request_stream(stream_table(spark, src, 1)), parquet_append(sink), ck, 2)
    got = sorted((r.line_no, r.method) for r in spark.read.parquet(sink).collect())
    assert got == [(0, "get"), (2, "post")]


def test_ranked_windows_are_written_once_across_restarts(spark, workdir):
    src, out, ck = (os.path.join(workdir, n) for n in ("in", "out", "ck"))
    _land(spark, src, [_clicks([("a", 1000), ("b", 2000), ("b", 3000)])], CLICK_SCHEMA)
    writer = J.rank_writer(out, 2)
    def stream():
        return J.closed_url_views(stream_table(spark, src, 1))

    run_available(stream(), lambda w: w.outputMode("append").foreachBatch(writer), ck, 2)
    _land(spark, src, [_clicks([("c", 12000)])], CLICK_SCHEMA)
    run_available(stream(), lambda w: w.outputMode("append").foreachBatch(writer), ck, 2)
    from streamtally.plans.streams import _TOP
    rows = read_batches(spark, out, _TOP).collect()
    got = sorted((r.window_start, r["rank"], r.url, r["count"]) for r in rows)
    assert got == [(-5000, 1, "b", 2), (-5000, 2, "a", 1), (0, 1, "b", 2), (0, 2, "a", 1)]


def test_replayed_merge_batch_does_not_count_twice(spark, workdir):
    land, table = os.path.join(workdir, "land"), os.path.join(workdir, "table")
    os.makedirs(land)
    for name, text in (("one", "a b a\n"), ("two", "b\n")):
        with open(os.path.join(land, name), "w") as f:
            f.write(text)
        jobs.word_count_merge(spark, land, table)
    # As after a crash between writing the last batch and recording it: the next run replays it.
    commits = os.path.join(table, "checkpoint", "commits")
    last = max(name for name in os.listdir(commits) if name.isdigit())
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    jobs.word_count_merge(spark, land, table)
    got = sorted((r.word, r["count"]) for r in jobs.read_word_totals(spark, table).collect())
    assert got == [("a", 2), ("b", 2)]


def test_topic_screen_joins_at_the_latest_records(spark, workdir):
    topic, root = os.path.join(workdir, "topic"), os.path.join(workdir, "screen")
    hot = '{"volumn24":2e7,"circulatingMarketCap":5e7}'
    _land(spark, topic, [[_msg(0, hot), _msg(1, hot)]], MESSAGE_SCHEMA)
    J.screen_topic_table_from_latest(spark, topic, root)  # first start: joins after offset 1
    _land(spark, topic, [[_msg(2, hot), _msg(3, "not json")]], MESSAGE_SCHEMA)
    J.screen_topic_table_from_latest(spark, topic, root)  # restart: resumes from the checkpoint
    from streamtally.plans.streams import _MESSAGE
    got = sorted(r.offset for r in read_batches(spark, os.path.join(root, "result"), _MESSAGE).collect())
    quarantined = sorted(r.offset for r in read_batches(spark, os.path.join(root, "quarantine"), _MESSAGE).collect())
    assert (got, quarantined) == ([2], [3])


def test_page_views_job_reads_text_folders(spark, workdir):
    logs_dir, out = os.path.join(workdir, "logs", "gw-1"), os.path.join(workdir, "out")
    os.makedirs(logs_dir)
    # Log files made up for the test: CR LF line ends, a lone CR inside a line, a non-request.
    with open(os.path.join(logs_dir, "a.log"), "w", newline="") as f:
        f.write("2024-03-01 10:00:01.000 [t] INFO x - get /a -> 200\r\n")
        f.write("2024-03-01 10:00:04.000 [t] INFO x - post /b\r -> 200\n")
        f.write("2024-03-01 10:00:06.000 [t] DEBUG x - get /c -> 200\n")
    jobs.page_views_job(spark, os.path.join(workdir, "logs"), out)
    got = sorted((r.method, r.window_start, r["count"], r.first_ts_ms) for r in jobs.read_page_views(spark, out).collect())
    t0, w = 1709287201000, 1709287200000  # 10:00:01.000 and the 10:00:00 window start
    assert got == [("get", w - 5000, 1, t0), ("get", w, 1, t0),
                   ("post", w - 5000, 1, t0 + 3000), ("post", w, 1, t0 + 3000)]


def test_word_count_stream_keeps_complete_totals(spark, workdir):
    land, table, ck = (os.path.join(workdir, n) for n in ("land", "table", "ck"))
    os.makedirs(land)
    for name, text in (("one", "a b a\n"), ("two", "a c\n")):
        with open(os.path.join(land, name), "w") as f:
            f.write(text)
        jobs.start_word_count_stream(spark, land, table, ck, available_now=True, partitions=2).awaitTermination()
    assert sorted(map(tuple, jobs.read_word_counts(spark, table).collect())) == [("a", 3), ("b", 1), ("c", 1)]

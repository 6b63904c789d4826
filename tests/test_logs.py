import datetime

import pytest

from streamtally.operators.logs import marker_lines, parse_requests, total_requests, unparsed_lines
from streamtally.plans import logs

# Log lines made up for the test, including deliberately malformed ones.
LINES = [
    "2024-03-01 10:00:01.500 [exec-1] INFO app - get /home -> 200",
    "2024-03-01 10:00:06.000 [exec-2] INFO app - post url -> /pay",
    "web1 2024-03-01 10:00:07.000 [exec-1] INFO get /a?b=1 -> 200",
    "2024-03-01 10:00:08.000 [exec-1] ERROR app - get url -> 500",
    "2024-03-01 10:00:08.000 [exec-1] INFO app - GET /home -> 200",
    "2024-03-01 10:00:08.000 [exec-1] INFO app - put /home -> 200",
    "2024-03-01 10:00:08.000 [exec-1]  INFO app - get /home -> 200",
    "2024-03-01 10:00:08.000 [exec-1] INFO app - get /home",
    "2023-02-30 25:00:00.000 [exec-1] INFO app - get /x -> 200",
    "2024-13-01 00:00:00.000 [t] INFO a - post /y -> 1\r",
]


def _ms(*args):
    return int(datetime.datetime(*args, tzinfo=datetime.timezone.utc).timestamp() * 1000)


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(LINES)], "file string, line_no long, value string")


def test_lenient_requests(lines):
    got = {r.line_no: (r.ts_ms, r.method, r.path) for r in parse_requests(lines).collect()}
    assert got == {
        0: (_ms(2024, 3, 1, 10, 0, 1, 500000), "get", "/home"),
        1: (_ms(2024, 3, 1, 10, 0, 6), "post", "url"),
        2: (_ms(2024, 3, 1, 10, 0, 7), "get", "/a?b=1"),
        8: (_ms(2023, 3, 3, 1, 0, 0), "get", "/x"),
        9: (_ms(2025, 1, 1, 0, 0, 0), "post", "/y"),
    }


def test_strict_requests_drop_impossible_times(lines):
    got = sorted(r.line_no for r in parse_requests(lines, strict=True).collect())
    assert got == [0, 1, 2]


def test_marker_lines_and_total(lines):
    kept = sorted(r.line_no for r in marker_lines(lines).collect())
    assert kept == [1, 3]
    assert total_requests(marker_lines(lines)).first().asDict() == {"label": "TotalRequests", "count": 2}


def test_total_requests_empty(spark):
    empty = spark.createDataFrame([], "file string, line_no long, value string")
    assert total_requests(marker_lines(empty)).first()["count"] == 0


def test_unparsed_lines_keep_text(lines):
    got = {r.line_no: r.value for r in unparsed_lines(lines).collect()}
    assert sorted(got) == [3, 4, 5, 6, 7]
    assert got[4] == LINES[4]


def test_requests_and_unparsed_cover_all_lines(spark, sf001):
    req = logs.log_requests(spark, sf001).select("file", "line_no")
    bad = logs.log_unparsed_lines(spark, sf001).select("file", "line_no")
    everything = spark.read.parquet(f"{sf001}/access_log.parquet").select("file", "line_no").distinct()
    assert req.intersect(bad).count() == 0
    assert req.unionByName(bad).count() == everything.count()
    assert req.unionByName(bad).distinct().exceptAll(everything).count() == 0


def test_strict_rows_are_a_subset(spark, sf001):
    strict = logs.log_requests_strict(spark, sf001)
    lenient = logs.log_requests(spark, sf001)
    assert strict.exceptAll(lenient).count() == 0


def test_lenient_times_in_another_zone(spark):
    df = spark.createDataFrame([("f", 0, LINES[0]), ("f", 1, LINES[8])], "file string, line_no long, value string")
    utc = {r.line_no: r.ts_ms for r in parse_requests(df).collect()}
    tokyo = {r.line_no: r.ts_ms for r in parse_requests(df, tz="Asia/Tokyo").collect()}
    assert {k: utc[k] - tokyo[k] for k in utc} == {0: 9 * 3_600_000, 1: 9 * 3_600_000}


@pytest.mark.parametrize("text,valid", [
    ("2024-02-29 00:00:00.000", True), ("2023-02-29 00:00:00.000", False),
    ("1900-02-29 00:00:00.000", False), ("2000-02-29 23:59:59.999", True),
    ("2024-04-31 00:00:00.000", False), ("2024-12-31 24:00:00.000", False),
    ("2024-00-10 00:00:00.000", False), ("2024-01-00 00:00:00.000", False),
    ("2024-01-01 00:60:00.000", False), ("2024-01-01 00:00:60.000", False),
])
def test_valid_time_text(spark, text, valid):
    from pyspark.sql import functions as F

    from streamtally.functions.logs import valid_time_text
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(valid_time_text(F.col("t"))).first()[0] is valid


@pytest.mark.parametrize("text,expected", [
    ("2024-00-10 00:00:00.000", (2023, 12, 10, 0)), ("2024-01-00 00:00:00.000", (2023, 12, 31, 0)),
    ("2024-12-32 00:00:00.000", (2025, 1, 1, 0)), ("2023-02-29 99:00:00.000", (2023, 3, 5, 3)),
])
def test_lenient_rollover(spark, text, expected):
    from pyspark.sql import functions as F

    from streamtally.functions.logs import lenient_epoch_ms
    df = spark.createDataFrame([(text,)], "t string")
    y, m, d, h = expected
    assert df.select(lenient_epoch_ms(F.col("t"))).first()[0] == _ms(y, m, d, h, 0, 0)

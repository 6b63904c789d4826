"""Streams that correct themselves: any split of the clicks and messages into batches gives the same tables."""

import glob
import os

from pyspark.sql import functions as F

from streamtally.plans import clicks_sql, streams, visits_sql
from streamtally.sources.tables import stream_table
from streamtally.streaming.visits import follow_carts, follow_visits, read_carts, read_visits_under_way
from tests.oracle import diff, duck


def _split(spark, source, target, parts):
    """The rows of a table in ``parts`` files, without regard to their times."""
    rows = spark.read.parquet(source)
    for part in range(parts):
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(target)
        yield stream_table(spark, target, 1, rows.schema)


def test_visits_and_carts_from_shuffled_batches(spark, data_dir, workdir):
    small = os.path.join(data_dir, "sf0.001")
    for clicks in _split(spark, f"{small}/click_log.parquet", f"{workdir}/clicks", 3):
        follow_visits(clicks, f"{workdir}/visits", f"{workdir}/visits-checkpoint")
        follow_carts(clicks, f"{workdir}/carts", f"{workdir}/carts-checkpoint")
    for got, sql in ((read_visits_under_way(spark, f"{workdir}/visits"), visits_sql.VISITS_UNDER_WAY_SQL),
                     (read_carts(spark, f"{workdir}/carts"), visits_sql.ABANDONED_CARTS_SQL)):
        rows, _, only_spark, only_sql = diff(got, duck(small), sql)
        assert rows > 0 and (only_spark, only_sql) == ([], [])


def test_window_counts_over_batches(spark, data_dir, workdir):
    small = os.path.join(data_dir, "sf0.001")
    for _ in _split(spark, f"{small}/click_log.parquet", f"{workdir}/click_log.parquet", 3):
        pass
    got = streams.url_view_counts_merge(spark, workdir, max_files_per_trigger=1)
    rows, _, only_spark, only_sql = diff(got, duck(small), clicks_sql.URL_VIEWS_SQL)
    assert rows > 0 and (only_spark, only_sql) == ([], [])
    assert not glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/streamtally/url_view_counts_merge/*/checkpoint/state/*")


def test_board_holds_the_newest_snapshots(spark, workdir):
    # Messages made up for the test: (key, offset, second, text).
    sent = [("A", 1, 5, '{"price": 2, "volumn24": "1,000"}'), ("A", 2, 4, '{"price": 1}'), ("B", 3, 1, '{"price": 7}'), ("B", 4, 9, None),
            ("C", 5, 3, None), ("C", 6, 3, '{"price": "x", "holders": 4}'), ("C", 7, 8, "no json"), (None, 8, 9, '{"price": 5}')]
    rows = [(k and k.encode(), t and t.encode(), "token", 0, o) for k, o, _, t in sent]
    feed = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    times = F.element_at(F.array(*[F.lit(s) for _, _, s, _ in sent]), F.col("offset").cast("int"))
    feed = feed.withColumn("timestamp", F.timestamp_seconds(times)).withColumn("timestampType", F.lit(0))
    for name, order in (("up", "offset"), ("down", F.desc("offset"))):
        feed.orderBy(order).repartitionByRange(4, F.col("offset") if name == "up" else F.desc("offset")).write.parquet(f"{workdir}/{name}/token_feed.parquet")
        board = streams.token_board(spark, f"{workdir}/{name}", max_files_per_trigger=1)
        got = sorted((r.token, r.offset, r.price, r.volume, r.market_cap, r.holders) for r in board.collect())
        assert got == [("A", 1, 2.0, 1000.0, None, None), ("C", 6, None, None, None, 4.0)]

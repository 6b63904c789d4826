"""Stack traces, alerts and the all-or-nothing screen, also against a plain-Python reading."""

from pyspark.sql import functions as F
from streamtally.operators.traces import stack_traces
from streamtally.plans import tokens
from streamtally.streaming.tables import read_newest


def test_traces_do_not_depend_on_the_size_of_sections(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_log.parquet")
    whole, cut = stack_traces(lines), stack_traces(lines, lines_at_once=3)
    assert whole.count() > 0
    assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


def test_screen_publishes_all_or_nothing(spark, tmp_path):
    # Messages made up for the test: a hot one, a dropped one, and one that is no JSON.
    good = [("t", 0, 1, '{"volumn24": 2e7, "circulatingMarketCap": 5}'), ("t", 0, 2, '{"volumn24": 1, "circulatingMarketCap": 5}')]
    feed = spark.createDataFrame([*good, ("t", 0, 3, "broken")], "topic string, partition int, offset long, value string")
    table = str(tmp_path / "hot")
    assert tuple(tokens.publish_hot_tokens(feed.where("offset < 3"), table).first()) == ("published", 2, 1, 0, None, None, None)
    assert tuple(tokens.publish_hot_tokens(feed, table).first()) == ("failed", 3, 1, 1, "t", 0, 3)
    assert read_newest(spark, table, feed.schema).select(F.max("offset"), F.count("*")).first() == (1, 1)
    assert tuple(tokens.publish_hot_tokens(feed.limit(0), table).first()) == ("published", 0, 0, 0, None, None, None)

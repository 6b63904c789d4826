"""Live alerts of the token screen, with a timer for tokens that fall silent.

A token's messages are judged in the order of their broker times. Messages wait in the token's state
until the watermark reaches them, so those that arrive out of order by no more than its delay are put
in order first. What the waiting messages would add is reported at once all the same, and corrected
should an earlier message still come. An alert whose token falls silent is ended by a timer, without
a further message of that token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from streamtally.operators.feeds import HOT, REJECTED, screen
from streamtally.sources.kafka import decode_messages
from streamtally.streaming.runner import run_available
from streamtally.streaming.tables import changed_rows, read_changed

SILENCE = "1 hour"
DROPPED, SILENT = "dropped", "silent"
ID = ["topic", "partition", "offset"]

_MESSAGE = "at long, topic string, partition int, offset long, volume double"  # volume: of hot messages only
_ALERT = "topic string, partition int, offset long, started_at long, last_at long, ended_at long, ended_by string, messages long, peak_volume double"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Message(NamedTuple):
    at: int  # microseconds since 1970
    topic: str
    partition: int
    offset: int
    volume: float | None


class Alert(NamedTuple):
    topic: str
    partition: int
    offset: int
    started_at: int
    last_at: int
    ended_at: int | None
    ended_by: str | None
    messages: int
    peak_volume: float | None

    def ended(self, at: int, by: str) -> Alert:
        return self._replace(ended_at=at, ended_by=by)


def follow(alert: Alert | None, messages: Iterable[Message], silence: int) -> tuple[list[Alert], Alert | None]:
    """The alerts that end while a token sends `messages`, in order, and the one still running then."""
    ended = []
    for m in messages:
        if alert and m.at > alert.last_at + silence:
            ended.append(alert.ended(alert.last_at + silence, SILENT))
            alert = None
        if m.volume is None:
            if alert:
                ended.append(alert.ended(m.at, DROPPED))
                alert = None
        elif alert:
            alert = alert._replace(last_at=m.at, messages=alert.messages + 1, peak_volume=max(alert.peak_volume, m.volume))
        else:
            alert = Alert(m.topic, m.partition, m.offset, m.at, m.at, None, None, 1, m.volume)
    return ended, alert


class TokenAlerts(StatefulProcessor):
    """Per token: the running alert, the messages that wait, and the alerts told of that may still change."""

    def __init__(self, silence: int) -> None:
        self.silence = silence

    def init(self, handle) -> None:
        self.handle = handle
        self.running = handle.getValueState("running", _ALERT)
        self.waiting = handle.getListState("waiting", _MESSAGE)
        self.told = handle.getListState("told", "topic string, partition int, offset long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        yield from self._go_on(key, [Message(*(r[name] for name in Message._fields)) for r in rows], timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._go_on(key, [], timerValues)

    def close(self) -> None:
        pass

    def _go_on(self, key, arrived: list[Message], timer_values) -> Iterator[Row]:
        now = timer_values.getCurrentWatermarkInMs() * 1000
        messages = sorted([*(Message(*m) for m in self.waiting.get()), *arrived], key=lambda m: m[:4])
        due = [m for m in messages if m.at <= now]
        later = messages[len(due) :]
        before = self.running.get() if self.running.exists() else None
        ended, running = follow(Alert(*before) if before else None, due, self.silence)
        if running and now > running.last_at + self.silence:
            ended.append(running.ended(running.last_at + self.silence, SILENT))
            running = None
        expected, open_alert = follow(running, later, self.silence)
        expected += [open_alert] if open_alert else []

        told = {tuple(x) for x in self.told.get()} - {alert[:3] for alert in ended + expected}
        for alert in ended + expected:
            yield Row(token=key[0], **alert._asdict())
        for withdrawn in told:  # an earlier message has come since and begins the alert instead
            yield Row(token=key[0], **Alert(*withdrawn, 0, 0, None, None, 0, None)._asdict())

        if running:
            self.running.update(running)
        else:
            self.running.clear()
        for state, values in ((self.waiting, later), (self.told, [alert[:3] for alert in expected])):
            if values:
                state.put([tuple(x) for x in values])
            else:
                state.clear()
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        wake = [running.last_at + self.silence] if running else []
        wake += [later[-1].at] if later else []
        if wake:
            self.handle.registerTimer(max(min(wake) // 1000, now // 1000) + 1)


def alert_changes(records: DataFrame, silence: str = SILENCE, delay: str = "0 seconds") -> DataFrame:
    """Alerts of a stream of topic records, one row whenever an alert starts, changes or ends.

    An alert begins with a token's hot message and takes in the hot ones after it. It ends as
    ``dropped`` with the token's next dropped message, or as ``silent`` once ``silence`` has passed
    since its last message. Messages without a key and rejected ones are left out. ``delay`` is how
    much later than the newest message one may arrive and still count. A row with no messages takes
    back the alert of that first message."""
    judged = screen(decode_messages(records.withWatermark("timestamp", delay)))
    judged = judged.where(F.col("key").isNotNull() & (F.col("outcome") != REJECTED)).select(
        F.col("key").alias("token"), "timestamp", F.unix_micros("timestamp").alias("at"), *ID,
        F.when(F.col("outcome") == HOT, F.col("volume")).alias("volume"),
    )
    length = records.sparkSession.sql(f"SELECT CAST(INTERVAL '{silence}' AS INTERVAL DAY TO SECOND)").first()[0]
    return judged.groupBy("token").transformWithState(
        TokenAlerts(int(length.total_seconds() * 1_000_000)), f"token string, {_ALERT}", outputMode="Update", timeMode="EventTime"
    )


def follow_alerts(records: DataFrame, table: str, checkpoint: str, silence: str = SILENCE, delay: str = "0 seconds",
                  partitions: int | None = None) -> None:
    """Brings the alerts at ``table`` up to the records that have arrived; called again, it goes on
    where it stopped. State with timers needs the RocksDB store, which is chosen for this query only."""
    spark = records.sparkSession
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        run_available(alert_changes(records, silence, delay), changed_rows(table), checkpoint, partitions)
    finally:
        spark.conf.set(_STATE_STORE, before)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts at ``table`` as known by now; ``ended_at`` and ``ended_by`` are null while one runs."""
    time = lambda name: F.timestamp_micros(name).alias(name)
    return read_changed(spark, table, f"token string, {_ALERT}", ID).where("messages > 0").select(
        "token", *ID, time("started_at"), time("ended_at"), "ended_by", "messages", "peak_volume"
    )

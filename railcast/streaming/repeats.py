"""Drops repeated arrivals from a stream, whatever order they come in.

Rows wait in keyed state until the watermark has passed them, so that their
order is sure.  An event-time timer then takes them in turn.  Series are dealt
to buckets, whose rows are read from and written to the state together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Seconds within which a repeat of a kept arrival is dropped.
REPEAT_SECONDS = 3600
BUCKETS = 32
ARRIVAL_SCHEMA = "series_name string, predicted_time timestamp, actual_time timestamp, time_diff double"
WAITING = "series_name string, predicted long, actual long, time_diff double"


class FirstArrivals(StatefulProcessor):
    """Keeps an arrival unless one of the same series and predicted time was kept shortly before."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", WAITING)
        self.kept = handle.getListState("kept", "series_name string, predicted long, second long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs()
        fresh = [(r.series_name, r.predicted, r.actual, r.time_diff) for r in rows if r.actual // 1000 >= passed]
        if fresh:
            self.waiting.appendList(fresh)
            self._wake(fresh)
        return iter(())

    def _wake(self, rows: list[tuple]) -> None:
        self.handle.registerTimer(min(actual for _, _, actual, _ in rows) // 1000 + 1)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs()
        waiting = [tuple(row) for row in self.waiting.get()] if self.waiting.exists() else []
        due = [row for row in waiting if row[2] // 1000 < passed]
        if not due:  # an earlier timer has taken them
            return
        kept = {(series, predicted): second for series, predicted, second in self.kept.get()} if self.kept.exists() else {}
        for series, predicted, actual, diff in sorted(due, key=lambda row: row[2]):
            second = actual // 1_000_000
            if second - kept.get((series, predicted), second - self.gap) >= self.gap:
                kept[series, predicted] = second
                yield Row(series_name=series, predicted=predicted, actual=actual, time_diff=diff)
        still = [row for row in waiting if row[2] // 1000 >= passed]
        recent = [(*name, second) for name, second in kept.items() if (second + self.gap) * 1000 >= passed]
        for state, rows in ((self.waiting, still), (self.kept, recent)):
            state.put(rows) if rows else state.clear()
        if still:
            self._wake(still)


def first_arrivals(arrivals: DataFrame, lateness: str = "2 hours", gap: int = REPEAT_SECONDS) -> DataFrame:
    """Streaming arrivals without repeats.

    Of the rows with one series and predicted time the first by actual_time is
    kept, and then each that comes ``gap`` seconds or more after the last kept
    one.  A row is passed on once the watermark, which is ``lateness`` behind the
    latest actual_time, has passed it; one that comes later than that is dropped.
    Null predicted times count as equal, and a row without actual_time is dropped.
    """
    rows = arrivals.where("actual_time is not null").withWatermark("actual_time", lateness).select(
        F.pmod(F.xxhash64("series_name", "predicted_time"), F.lit(BUCKETS)).alias("bucket"), "series_name",
        F.unix_micros("predicted_time").alias("predicted"), F.unix_micros("actual_time").alias("actual"), "time_diff", "actual_time")
    kept = rows.groupBy("bucket").transformWithState(FirstArrivals(gap), WAITING, "Append", "EventTime")
    return kept.select("series_name", F.timestamp_micros("predicted").alias("predicted_time"),
                       F.timestamp_micros("actual").alias("actual_time"), "time_diff")

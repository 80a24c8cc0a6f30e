"""Tracks vehicles over a stream of line polls, with keyed state.

A line's vehicles are dealt to buckets, and every poll goes to all buckets of
its line with the vehicles that are theirs, since missing from a poll is what
counts.  A bucket keeps its vehicles in a map state, so a micro-batch writes only those
that appeared or arrived, and polls that may still be overtaken in another map.
A poll is taken in its turn once the line's newest poll is more than the
allowed lateness ahead of it.  Polls count as late by the order in which they
landed, so the division into micro-batches changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from railcast.functions.times import parse_feed_time
from railcast.operators.context import CROWDING_REFRESH_SECONDS, SEVERITY_REFRESH_SECONDS
from railcast.operators.tracking import CANCEL_SECONDS
from railcast.sources.feeds import PREDICTIONS_SCHEMA, is_json_array

DEFAULT_LATENESS = 2 * 3600
#: Buckets of one line's vehicles.
BUCKETS = 4
SEEN = "array<struct<vehicle_id:string,station:string,stop_id:string,expected:bigint>>"
EVENT_SCHEMA = ("kind string, line_id string, vehicle_id string, station string, stop_id string, "
                "predicted_secs long, actual_micros long, crowding_secs long, severity_secs long, dropped long")
Event = Row(*(field.split(" ")[0] for field in EVENT_SCHEMA.split(", ")))
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class Policy(NamedTuple):
    """When a vehicle that is missing from a poll is forgotten, and what context it gets."""

    #: Vehicles are tracked per station, and forgotten when first missed.
    by_station: bool
    lateness: int = DEFAULT_LATENESS
    cancel: int = CANCEL_SECONDS
    #: Seconds for which a stop's crowding and severity are held.
    periods: tuple[int, int] = (CROWDING_REFRESH_SECONDS, SEVERITY_REFRESH_SECONDS)


class VehicleTracker(StatefulProcessor):
    """Arrivals of one bucket of a line's vehicles."""

    def __init__(self, policy: Policy):
        self.policy = policy

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "newest long, dropped long")
        self.waiting = handle.getMapState("waiting", "micros long, poll_id long", f"seen {SEEN}, stops array<string>")
        self.tracked = handle.getMapState("tracked", "name string", "station string, stop_id string, expected long")
        self.held = handle.getMapState("held", "stop_id string", "crowding_secs long, severity_secs long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        newest, dropped = self.clock.get() if self.clock.exists() else (None, 0)
        fresh: dict[tuple[int, int], tuple] = {}
        late = set()
        margin = self.policy.lateness * 1_000_000
        for row in sorted(rows, key=lambda r: (r.landed, r.micros, r.poll_id)):
            place = row.micros, row.poll_id
            if row.ok and newest is not None and row.micros < newest - margin:
                late.add(place)  # what comes after it is already tracked
            elif row.ok:
                fresh[place] = [tuple(seen.values()) for seen in row.seen], list(row.stops)
            newest = row.micros if newest is None else max(newest, row.micros)
        due = {tuple(place) for place in self.waiting.keys() if place[0] < newest - margin}
        polls = {place: tuple(self.waiting.getValue(place)) for place in due}
        for place in due:
            self.waiting.removeKey(place)
        for place, poll in fresh.items():
            if place[0] < newest - margin:
                polls[place] = poll
            else:
                self.waiting.updateValue(place, poll)
        if polls:
            yield from self._arrivals(key[0], polls)
        self.clock.update((newest, dropped + len(late)))
        if late and key[1] == 0:
            yield Event("dropped", key[0], None, None, None, None, None, None, None, dropped + len(late))

    def _arrivals(self, line: str, polls: dict[tuple[int, int], tuple]) -> Iterator[Row]:
        """Take polls in order; only what they change is written back."""
        tracked = {name: tuple(value) for (name,), value in self.tracked.iterator()}
        held = {stop: tuple(value) for (stop,), value in self.held.iterator()}
        before = dict(tracked), dict(held)
        for micros, number in sorted(polls):
            seen, stops = polls[micros, number]
            now = micros // 1_000_000
            for stop in stops:
                last = held.get(stop, (None, None))
                held[stop] = tuple(now if at is None or now - at >= period else at
                                   for at, period in zip(last, self.policy.periods))
            present = {}
            for row in seen:
                name = json.dumps([row[0], row[1]] if self.policy.by_station else [row[0]])
                present.setdefault(name, tuple(row[1:]))
            for name in [name for name in tracked if name not in present]:
                station, stop, expected = tracked[name]
                arrived = expected is not None and now - expected > -self.policy.cancel
                if arrived:
                    yield Event("arrival", line, json.loads(name)[0], station, stop, expected, micros,
                                *held.get(stop, (None, None)), None)
                if arrived or self.policy.by_station:
                    del tracked[name]
            tracked = present | tracked
        for state, old, new in ((self.tracked, before[0], tracked), (self.held, before[1], held)):
            for name in old.keys() - new.keys():
                state.removeKey((name,))
            for name, value in new.items():
                if old.get(name) != value:
                    state.updateValue((name,), value)


def track(polls: DataFrame, policy: Policy, buckets: int = BUCKETS) -> DataFrame:
    """Streaming arrivals (kind 'arrival') and drop counters (kind 'dropped') of landed polls.

    An arrival names the seconds from which its stop's crowding and its line's
    severity are held, where the policy is by station.
    """
    good = is_json_array(F.col("body"))
    parsed = polls.select(
        "line_id", "poll_id", F.unix_micros("poll_ts").alias("micros"), F.unix_micros("landed_at").alias("landed"),
        good.alias("ok"), F.from_json(F.when(good, F.col("body")).otherwise("[]"), PREDICTIONS_SCHEMA).alias("p"))
    seen = F.transform(F.filter("p", lambda p: p["vehicleId"].isNotNull()), lambda p: F.struct(
        p["vehicleId"].alias("vehicle_id"), p["stationName"].alias("station"), p["naptanId"].alias("stop_id"),
        F.unix_seconds(parse_feed_time(p["expectedArrival"])).alias("expected")))
    stops = F.array_compact(F.array_distinct(F.transform("p", lambda p: p["naptanId"])))
    stops = stops if policy.by_station else F.array().cast("array<string>")
    dealt = parsed.select(
        "line_id", "poll_id", "micros", "landed", "ok", seen.cast(SEEN).alias("all"), stops.alias("stops"),
        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    mine = F.filter("all", lambda row: F.pmod(F.xxhash64(row["vehicle_id"]), F.lit(buckets)) == F.col("bucket"))
    rows = dealt.select("line_id", "bucket", "poll_id", "micros", "landed", "ok", mine.alias("seen"), "stops")
    return rows.groupBy("line_id", "bucket").transformWithState(VehicleTracker(policy), EVENT_SCHEMA, "Append", "None")


def start_with_keyed_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state has several named parts, which only the RocksDB store keeps."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()  # the query keeps the settings with which it starts
    finally:
        spark.conf.set(STATE_STORE, before)

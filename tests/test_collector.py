"""The streaming processors, fed directly: order, lateness, restarts and what they write."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import Row

from railcast.operators.context import Holder
from railcast.streaming.repeats import FirstArrivals
from railcast.streaming.tracker import Policy, VehicleTracker
from tests.states import Handle, Watermark

SECOND = 1_000_000
HOUR = 3600 * SECOND


def poll(number: int, micros: int, *vehicles: tuple[str, str, int], landed: int | None = None) -> Row:
    """A made-up poll; a vehicle has an id, a station and its expected arrival in seconds."""
    seen = [dict(vehicle_id=v, station=s, stop_id=s.lower(), expected=e) for v, s, e in vehicles]
    return Row(poll_id=number, micros=micros, landed=micros if landed is None else landed, ok=True, seen=seen,
               stops=sorted({s.lower() for _, s, _ in vehicles}))


def tracker(**policy) -> VehicleTracker:
    started = VehicleTracker(Policy(**{"by_station": False, **policy}))
    started.init(Handle())
    return started


def run(processor: VehicleTracker, *polls: Row) -> tuple[list[tuple], int]:
    events = list(processor.handleInputRows(("line", 0), iter(polls), None))
    return ([(e.vehicle_id, e.station, e.actual_micros // SECOND - e.predicted_secs) for e in events if e.kind == "arrival"],
            max((e.dropped for e in events if e.kind == "dropped"), default=0))


def test_late_polls_are_dropped_and_counted():
    line = tracker()
    assert run(line, poll(1, 10 * HOUR, ("A", "Oak", 36_000)), poll(3, 12 * HOUR)) == ([], 0)
    assert run(line, poll(2, 11 * HOUR, ("B", "Oak", 39_600))) == ([], 0)  # out of order but in time
    assert run(line, poll(4, 20 * HOUR)) == ([("A", "Oak", 3600), ("B", "Oak", 3600)], 0)
    assert run(line, poll(5, 11 * HOUR, ("C", "Oak", 0))) == ([], 1)
    assert run(line, poll(6, 30 * HOUR), poll(7, 11 * HOUR, landed=31 * HOUR)) == ([], 2)


def test_per_station_arrivals_and_held_context():
    line = tracker(by_station=True, lateness=0)
    events = list(line.handleInputRows(("line", 0), iter([
        poll(0, 0, ("A", "X", 15), ("A", "Y", 100)), poll(2, 20 * SECOND), poll(1, 10 * SECOND, ("A", "Y", 110), landed=20 * SECOND),
        poll(3, 90 * SECOND)]), None))
    assert [(e.station, e.actual_micros // SECOND, e.predicted_secs, e.crowding_secs) for e in events if e.kind == "arrival"
            ] == [("X", 10, 15, 0), ("Y", 20, 100, 0)]


@pytest.mark.parametrize("by_station", [False, True])
def test_batches_and_restarts_change_nothing_and_write_only_what_changed(by_station):
    rng = random.Random(4)
    polls, trains = [], {}
    for i in range(400):
        for name in "ABCDEFGH":
            if rng.random() < 0.15:
                trains[name] = None if trains.get(name) else (name, rng.choice(["Oak", "Elm"]), i * 30 + rng.randrange(900))
        now = i * 30 * SECOND
        polls.append(poll(i, now, *filter(None, trains.values()), landed=now + rng.randrange(1800) * SECOND))
    polls.append(poll(400, 90 * HOUR))
    polls.sort(key=lambda p: p.landed)
    whole = run(tracker(by_station=by_station), *polls)
    parts = tracker(by_station=by_station)
    found, at = [], 0
    while at < len(polls):
        size = rng.randrange(1, 9)
        found += run(parts, *polls[at:at + size])[0]
        at += size
    assert len(whole[0]) > 100 and sorted(found) == sorted(whole[0])
    run(parts, poll(500, 91 * HOUR), poll(501, 94 * HOUR))
    before = parts.tracked.writes
    run(parts, poll(502, 97 * HOUR), poll(503, 100 * HOUR))
    assert parts.tracked.writes == before


def test_repeats_are_dropped_in_any_order_and_state_is_given_up():
    rng = random.Random(2)
    rows = [Row(series_name=rng.choice("ab"), predicted=rng.choice([None, 7]), actual=t * 60 * SECOND, time_diff=0.0)
            for t in rng.choices(range(2000), k=900)]
    kept: dict = {}
    wanted = []
    for r in sorted(rows, key=lambda r: r.actual):
        name = r.series_name, r.predicted
        if name not in kept or r.actual - kept[name] >= HOUR:
            kept[name] = r.actual
            wanted.append((*name, r.actual))
    rows.sort(key=lambda r: r.actual + rng.randrange(7200) * SECOND)  # up to two hours late
    first, handle, found, latest = FirstArrivals(3600), Handle(), [], 0
    first.init(handle)
    for start in range(0, len(rows), 37):
        mark = Watermark(max(0, latest // 1000 - 7_200_000))
        list(first.handleInputRows((0,), iter(rows[start:start + 37]), mark))
        latest = max([latest, *(r.actual for r in rows[start:start + 37])])
        mark = Watermark(max(0, latest // 1000 - 7_200_000))
        found += list(first.handleExpiredTimer((0,), mark, None))
    found += list(first.handleExpiredTimer((0,), Watermark(latest // 1000 + 10 * 3_600_000), None))
    assert {(r.series_name, r.predicted, r.actual) for r in found} == set(wanted) and len(found) == len(wanted)
    assert handle.timers and not first.waiting.exists() and not first.kept.exists()


def test_refreshes_match_a_plain_loop():
    rng = random.Random(1)
    holder = Holder([45, 75])
    for key in "ab":
        times = list(accumulate(rng.choice([1, 10, 26, 45, 80]) for _ in range(500)))
        found = [holder.refreshes((key,), t) for t in times]
        for i, period in enumerate((45, 75)):
            last = times[0]
            for t, held in zip(times, found):
                last = t if t - last >= period else last
                assert held[i] == last

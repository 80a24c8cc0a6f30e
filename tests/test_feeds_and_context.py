"""Feed parsers, per-poll aggregates and context readings (values made up)."""

from __future__ import annotations

import json

from railcast.operators import context
from railcast.sources import feeds
from tests.feedgen import POLL_DDL, at, iso, poll_rows


def test_line_predictions_keep_empty_polls_and_quarantine_objects(spark):
    rows = poll_rows({0: [("A", "X", 100)], 10: [], 20: None})
    rows.append((9, "l1", at(30), at(30), 504, None))
    rows.append((0, "l1", at(0), at(0), 200, rows[0][5]))  # landed twice
    parsed = feeds.line_predictions(spark.createDataFrame(rows, POLL_DDL))
    got = sorted((r.poll_id, r.pos, r.vehicle_id) for r in parsed.rows.collect())
    assert got == [(0, 0, "A"), (1, None, None)]
    bad = sorted((r.poll_id, r.reason) for r in parsed.quarantine.collect())
    assert bad == [(2, "not_array"), (9, "null_body")]


def test_only_polls_with_copies_are_shuffled(spark):
    rows = poll_rows({i * 10: [("A", "X", 500), ("B", "X", 600)] for i in range(30)})
    landed = spark.createDataFrame([*rows, rows[4], (None, *rows[5][1:]), (None, *rows[5][1:])], POLL_DDL).coalesce(1)
    got = [(r.poll_id, r.pos) for r in feeds.parse_line_polls(landed).rows.collect()]
    assert [r for r in got if r[0] not in (4, None)] == [(i, pos) for i in range(30) if i != 4 for pos in (0, 1)]
    assert sorted(r for r in got if r[0] == 4) == [(4, 0), (4, 1)]
    assert sorted(r for r in got if r[0] is None) == [(None, 0), (None, 1)]


def test_unrelated_fields_give_one_row_each(spark):
    body = json.dumps([{"other": 1}, {"other": 2}])
    df = spark.createDataFrame([(1, "l1", at(0), at(0), 200, body)], POLL_DDL)
    assert feeds.line_predictions(df).rows.count() == 2


def test_next_trains_minimum_per_destination(spark):
    body = json.dumps([{"stationName": "S", "towards": t, "timeToStation": n,
                        "expectedArrival": iso(n)} for t, n in
                       [("Station1", 100), ("Station2", 200), ("Station1", 400)]])
    df = spark.createDataFrame([(1, "l1", at(0), at(0), 200, body),
                                (2, "l1", at(10), at(10), 200, "[]")], POLL_DDL)
    trains = context.next_trains(feeds.line_predictions(df).rows)
    assert sorted((r.towards, r.time_to_station) for r in trains.collect()) == \
        [("Station1", 100), ("Station2", 200)]


def test_status_severity_means(spark):
    body = json.dumps([
        {"id": "bakerloo", "lineStatuses": [{"statusSeverity": 5}]},
        {"id": "circle", "lineStatuses": [{"statusSeverity": 3}, {"statusSeverity": 4}]},
        {"id": "quiet", "lineStatuses": []}])
    df = spark.createDataFrame([(1, at(0), body), (2, at(5), '{"message": "made-up error"}')],
                               "snapshot_id long, observed_at timestamp, body string")
    parsed = feeds.status_reports(df)
    sev = {r.line_id: r.mean_severity for r in context.line_severity(parsed.rows).collect()}
    assert sev == {"bakerloo": 5.0, "circle": 3.5, "quiet": None}
    assert parsed.quarantine.count() == 1


def test_crowding_values_unscaled(spark):
    df = spark.createDataFrame([
        (1, "s1", at(0), json.dumps({"percentageOfBaseline": 70})),
        (2, "s1", at(1), json.dumps({"percentageOfBaseline": 1.25})),
        (3, "s1", at(2), json.dumps({"isFound": False, "percentageOfBaseline": None})),
        (4, "s1", at(3), json.dumps({"message": "made-up error"}))],
        "reading_id long, stop_id string, observed_at timestamp, body string")
    parsed = feeds.crowding_readings(df)
    assert sorted(r.crowding for r in parsed.rows.collect()) == [1.25, 70.0]
    assert parsed.quarantine.count() == 2


def test_weather_items_and_failures(spark):
    def body(item, v):
        return json.dumps({"current": {"time": "2024-03-29T00:00", item: v}})
    df = spark.createDataFrame([
        (at(0), "apparent_temperature", body("apparent_temperature", 20)),
        (at(0), "apparent_temperature", body("apparent_temperature", -50)),
        (at(0), "precipitation", body("precipitation", 5.2)),
        (at(0), "wind_speed", body("wind_speed", 3)),
        (at(0), "precipitation", json.dumps({"error": True, "reason": "made-up"}))],
        "observed_at timestamp, item string, body string")
    parsed = feeds.weather_readings(df)
    assert sorted(r.value for r in parsed.rows.collect()) == [-50.0, 5.2, 20.0]
    assert sorted(r.reason for r in parsed.quarantine.collect()) == ["fetch_failed", "unknown_item"]


def test_context_is_latest_reading_at_or_before(spark):
    arrivals = spark.createDataFrame([("l1", "s1", at(100)), ("l1", "s1", at(5)),
                                      ("l1", "s2", at(100))],
                                     "line_id string, stop_id string, actual_time timestamp")
    readings = spark.createDataFrame([(1, "s1", at(10), 0.1), (2, "s1", at(100), 0.2),
                                      (3, "s1", at(100), 0.3), (4, "s1", at(200), 0.9)],
                                     "reading_id long, stop_id string, observed_at timestamp, "
                                     "crowding double")
    got = {(r.stop_id, r.actual_time.second + 60 * r.actual_time.minute): r.crowding
           for r in context.attach_crowding(arrivals, readings, "actual_time").collect()}
    assert got == {("s1", 100): 0.3, ("s1", 5): None, ("s2", 100): None}


def test_copies_of_empty_and_rejected_polls_count_once(spark):
    rows = poll_rows({0: [("A", "X", 100), ("B", "Y", 200)], 10: [], 20: None})
    rows += [rows[0], rows[1], rows[1], rows[2], rows[2]]  # every poll landed again
    parsed = feeds.line_predictions(spark.createDataFrame(rows, POLL_DDL))
    got = sorted((r.poll_id, r.pos, r.vehicle_id) for r in parsed.rows.collect())
    assert got == [(0, 0, "A"), (0, 1, "B"), (1, None, None)]
    assert [(r.poll_id, r.reason) for r in parsed.quarantine.collect()] == [(2, "not_array")]


def test_held_context_reads_the_polls_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ddl = "line_id string, stop_id string, poll_ts timestamp"
    polls = spark.createDataFrame([("l1", "N1", at(i * 30)) for i in range(6)], ddl).mapInArrow(count, ddl)
    crowding = spark.createDataFrame([(1, "N1", at(0), 0.5)], "reading_id long, stop_id string, observed_at timestamp, crowding double")
    severity = spark.createDataFrame([(1, at(0), "l1", 9.0)], "snapshot_id long, observed_at timestamp, line_id string, mean_severity double")
    held = context.throttled_context(polls, crowding, severity).collect()
    assert [(r.crowding, r.status_severity) for r in held] == [(0.5, 9.0)] * 6
    assert read.value == 6

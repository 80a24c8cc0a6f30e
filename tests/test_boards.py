"""Boards, live features and the recorded probe over a small made-up network."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from railcast.plans import collect, serve
from railcast.streaming import heartbeat
from tests.feedgen import POLL_DDL, at, iso

#: Stops of two lines; the hub has a stop id on each.
STOPS = [("l1", 1, "O1", "Oak Underground Station", ["tube"]), ("l1", 2, "H1", "Hub Underground Station", ["tube"]),
         ("l2", 1, "H2", "Hub Underground Station", ["tube", "bus"]), ("l2", 2, "B1", "Mill Lane", ["bus"])]
PLACES = [("Hub", "Underground", "L1,L2", "1", 11.5, 48.5), ("Hub", "Tram", "", "1", 0.0, 0.0),
          ("Oak", "Underground", "L1", "2", 11.0, 48.0), ("Oak", "Underground", "L1", "2", 11.1, 48.0)]
REQUESTS = [(1, at(10), "oak"), (2, at(10), "Nowhere"), (3, at(10), None), (4, at(10), "HUB"), (5, at(3700), "hub")]


def body(*trains: tuple[str, str, str, str | None, int]) -> str:
    return json.dumps([{"vehicleId": v, "naptanId": stop, "stationName": name, "towards": towards,
                        "timeToStation": t, "expectedArrival": iso(t)} for v, stop, name, towards, t in trains])


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("town"))
    oak, hub = "Oak Underground Station", "Hub Underground Station"
    polls = [
        (1, "l1", body(("A", "O1", oak, "North", 60), ("B", "O1", oak, None, 10), ("C", "H1", hub, "South", 120),
                       ("D", "H1", hub, "South", 90)), 0),
        (2, "l2", body(("A", "B1", "Mill Lane", "East", 5)), 0), (3, "l1", "[]", 3600), (4, "l1", None, 3650)]
    status = json.dumps([{"id": "l1", "lineStatuses": [{"statusSeverity": 9}, {"statusSeverity": 10}]}])
    tables = {
        "line_polls": ([(i, line, at(t), at(t), 200, b) for i, line, b, t in polls], POLL_DDL),
        "stop_points": (STOPS, "line_id string, seq int, stop_id string, common_name string, modes array<string>"),
        "station_places": (PLACES, "name string, network string, lines string, zone string, x double, y double"),
        "crowding_polls": ([(1, "H2", at(0), '{"percentageOfBaseline": 0.5}'), (2, "H2", at(20), '{"percentageOfBaseline": 0.9}')],
                           "reading_id long, stop_id string, observed_at timestamp, body string"),
        "status_polls": ([(1, at(5), status)], "snapshot_id long, observed_at timestamp, body string"),
        "weather_polls": ([(at(0), i, json.dumps({"current": {i: v}})) for i, v in
                           (("apparent_temperature", 7.5), ("precipitation", 0.0))],
                          "observed_at timestamp, item string, body string"),
        "board_requests": (REQUESTS, "request_id long, requested_at timestamp, station string"),
        "arrival_log": ([("l1_OakUndergroundStation", "l1", oak, at(60), at(100))],
                        "series_name string, line_id string, station string, predicted_time timestamp, actual_time timestamp"),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def no_model(monkeypatch):
    monkeypatch.setattr(serve, "_model", lambda *_: None)


def test_request_boards(spark, town, no_model):
    boards = {r["request_id"]: r for r in serve.serve_station_boards(spark, town).collect()}
    assert {i: r["next_arrivals"] for i, r in boards.items()} == {
        1: {"l1": {"North": 60}}, 2: {}, 3: {}, 4: {"l1": {"South": 90}, "l2": {}}, 5: {"l1": {}, "l2": {}}}
    assert [len(boards[i]["lines_served"]) for i in range(1, 6)] == [1, 0, 0, 2, 2]


def test_station_boards_at_each_hour(spark, town, no_model):
    rows = serve.station_board_history(spark, town, at(0), at(5400)).collect()
    assert {(r["as_of"].minute, r["as_of"] - min(x["as_of"] for x in rows), r["station"][:3]): r["next_arrivals"]
            for r in rows} == {
        (0, dt.timedelta(0), "Oak"): {"l1": {"North": 60}}, (0, dt.timedelta(0), "Hub"): {"l1": {"South": 90}, "l2": {}},
        (0, dt.timedelta(hours=1), "Oak"): {"l1": {}}, (0, dt.timedelta(hours=1), "Hub"): {"l1": {}, "l2": {}}}
    last = {r["station"][:3]: r["next_arrivals"] for r in serve.station_board(spark, town).collect()}
    assert last == {"Oak": {"l1": {}}, "Hub": {"l1": {}, "l2": {}}}


def test_live_features(spark, town):
    found = {(r["request_id"], r["line"]): tuple(r)[1:] for r in serve.live_features(spark, town).collect()}
    assert set(found) == {(1, "l1"), (4, "l1"), (4, "l2"), (5, "l1"), (5, "l2")}
    assert found[4, "l1"] == ("Hub", "l1", 0.5, 9.5, 48.5, 11.5, 7.5, 0.0, 5, "00:00:00")
    assert found[5, "l2"] == ("Hub", "l2", 0.9, None, 48.5, 11.5, 7.5, 0.0, 5, "01:00:00")
    assert found[1, "l1"][4:6] == (None, None)  # two places bear the name


def test_recorded_arrivals(spark, town):
    found = {r["vehicle_id"]: r["recorded"] for r in collect.already_recorded(spark, town).collect()}
    assert found == {"A": True, "B": False, "C": False, "D": False}


def test_heartbeat_goes_on_after_a_restart(spark, town, out_dir):
    def beat() -> list[tuple]:
        heartbeat.start_heartbeat(spark, f"{out_dir}/in", f"{out_dir}/log", f"{out_dir}/checkpoint").awaitTermination()
        log = spark.read.schema(heartbeat.LOG_SCHEMA).parquet(f"{out_dir}/log")
        lines = spark.createDataFrame(STOPS, ["line_id", "seq", "stop_id", "common_name", "modes"])
        rows = heartbeat.summarize(log, lines).orderBy("period_start").collect()
        return [tuple(r)[1:] for r in rows]

    polls = spark.read.parquet(f"{town}/line_polls.parquet")
    polls.where("poll_id > 1").write.parquet(f"{out_dir}/in")
    assert beat() == [(1, 0, 0, ["l1"]), (2, 1, 1, ["l2"])]
    polls.where("poll_id < 3").write.mode("append").parquet(f"{out_dir}/in")  # one is late, one a copy
    assert beat() == [(2, 0, 0, []), (2, 1, 1, ["l2"])] == beat()

"""Vehicle tracker: the worked scenario and random polls against a sequential model."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from railcast.operators import tracking
from railcast.sources import feeds
from tests.feedgen import BASE, POLL_DDL, poll_rows, sequential_drop, sequential_hold

SCENARIO = {
    0: [("A", "X", 15), ("A", "Y", 100), ("B", "X", 620), ("C", "X", 2000), ("D", "X", 30)],
    10: [("A", "Y", 110), ("D", "X", 40)],
    20: [("C", "Y", 25), ("D", "X", 50)],
    25: None,
    30: [("A", "Z", 45), ("D", "X", 60)],
    40: [],
    50: [("E", "X", 90)],
}


def _run(spark, polls):
    df = spark.createDataFrame(poll_rows(polls), POLL_DDL)
    good = feeds.successful_polls(df).rows
    preds = feeds.explode_predictions(good)
    return preds, tracking.poll_index(preds)


def _secs(ts):
    return int((ts - BASE.replace(tzinfo=None)).total_seconds())


def test_hold_policy_scenario(spark):
    preds, index = _run(spark, SCENARIO)
    got = sorted((r.vehicle_id, r.station, _secs(r.actual_time), r.delay)
                 for r in tracking.detect_arrivals(preds, index).collect())
    assert got == [("A", "X", 20, 5), ("A", "Z", 40, -5), ("B", "X", 30, -590), ("D", "X", 40, 10)]


def test_drop_policy_scenario(spark):
    preds, index = _run(spark, SCENARIO)
    got = sorted((r.vehicle_id, r.station, _secs(r.actual_time), r.delay)
                 for r in tracking.detect_station_arrivals(preds, index).collect())
    assert got == [("A", "X", 10, -5), ("A", "Y", 20, -80), ("A", "Z", 40, -5),
                   ("C", "Y", 30, 5), ("D", "X", 40, 10)]


def test_snapshot_changes_skip_failed_polls(spark):
    preds, index = _run(spark, SCENARIO)
    got = sorted((_secs(r.poll_ts), r.vehicle_id, r.change)
                 for r in tracking.snapshot_changes(preds, index).collect())
    assert (20, "A", "vanished") in got and (30, "C", "vanished") in got
    assert not [g for g in got if g[0] == 25]
    assert (50, "E", "appeared") in got and len(got) == 13


def test_first_prediction_freezes_payload_order(spark):
    preds, index = _run(spark, SCENARIO)
    runs = {(r.vehicle_id, _secs(r.first_poll_ts)): r
            for r in tracking.first_predictions(preds, index).collect()}
    assert runs[("A", 0)].station == "X" and runs[("A", 0)].polls == 2
    assert runs[("D", 0)].polls == 4 and _secs(runs[("D", 0)].expected_arrival) == 30


polls_strategy = st.dictionaries(
    keys=st.integers(min_value=0, max_value=40).map(lambda i: i * 60),
    values=st.one_of(st.none(), st.lists(st.tuples(
        st.sampled_from("ABCD"), st.sampled_from("XY"),
        st.integers(min_value=0, max_value=3000)), max_size=5)),
    min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(polls=polls_strategy)
def test_batch_trackers_equal_sequential_models(spark, polls):
    preds, index = _run(spark, polls)
    hold = sorted((r.vehicle_id, r.station, _secs(r.predicted_time), _secs(r.actual_time))
                  for r in tracking.detect_arrivals(preds, index).collect())
    assert hold == sequential_hold(polls)
    drop = sorted((r.vehicle_id, r.station, _secs(r.predicted_time), _secs(r.actual_time))
                  for r in tracking.detect_station_arrivals(preds, index).collect())
    assert drop == sequential_drop(polls)


def test_hold_policy_short_example(spark):
    # B's prediction is 620 s ahead: held at polls 10 and 20, emitted at 30.
    polls = {0: [("A", "X", 15), ("A", "Y", 100), ("B", "X", 620)], 10: [("A", "Y", 110)],
             20: [("C", "Y", 25)], 30: [("D", "X", 60)]}
    preds, index = _run(spark, polls)
    got = sorted((r.vehicle_id, r.station, _secs(r.actual_time), r.delay)
                 for r in tracking.detect_arrivals(preds, index).collect())
    assert got == [("A", "X", 20, 5), ("B", "X", 30, -590), ("C", "Y", 30, 5)]


def test_runs_go_on_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(tracking, "RUN_CHUNK", 3)
    # Made-up polls: A is there in all but one, B in every other pair, C once.
    polls = {i * 60: [("A", "X", i * 60 + 90)] * (i != 10) + [("B", "Y", i * 60 + 30)] * (i % 4 < 2) + [("C", "X", 500)] * (i == 5)
             for i in range(20)}
    preds, index = _run(spark, polls)
    runs = sorted((r.vehicle_id, _secs(r.first_poll_ts) // 60, r.polls) for r in tracking.first_predictions(preds, index).collect())
    assert runs == [("A", 0, 10), ("A", 11, 9), *[("B", i, 2) for i in range(0, 20, 4)], ("C", 5, 1)]
    found = tracking.detect_arrivals(preds, index).collect()
    assert sorted((r.vehicle_id, r.station, _secs(r.predicted_time), _secs(r.actual_time)) for r in found) == sequential_hold(polls)


def test_runs_need_one_shuffle_of_the_sightings(spark, capsys):
    preds, index = _run(spark, SCENARIO)
    key = ["line_id", "station", "vehicle_id"]
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy("poll_seq")
    tracking.presence(preds, index, key).withColumn("n", F.row_number().over(in_chunk)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1

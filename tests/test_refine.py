"""Refine steps: bounds, quarantine, exact split sizes and the store upsert."""

from __future__ import annotations

import datetime as dt

import pytest

from railcast.operators import refine
from railcast.sources.store import upsert_partitions

UTC = dt.timezone.utc


def test_trim_bounds_are_strict(spark):
    df = spark.createDataFrame([(v,) for v in (-300.0, -299.0, 599.0, 600.0, None)],
                               "time_diff double")
    assert sorted(r[0] for r in refine.trim_outliers(df).collect()) == [-299.0, 599.0]


@pytest.mark.parametrize("n,sizes", [(10, (8, 1, 1, 0)), (11, (8, 1, 1, 1)), (1, (0, 0, 0, 1)),
                                     (0, (0, 0, 0, 0))])
def test_split_sizes(n, sizes):
    s = refine.split_sizes(n)
    assert (s["train"], s["test"], s["validation"], s["unused"]) == sizes


def test_split_labels_exact_and_reproducible(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(11)], "a int, time_diff double")
    first = refine.split_dataset(df)
    counts = {r.split: r["count"] for r in first.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 1, "validation": 1, "unused": 1}
    again = refine.split_dataset(df)
    a = sorted((r.a, r.split) for r in first.collect())
    assert a == sorted((r.a, r.split) for r in again.collect())


def test_weather_quarantines_missing_hour(spark):
    hours = spark.createDataFrame([("2024-02-15T12:00", 1.0, 0.5), ("2024-02-15T13:00", 2.0, None),
                                   ("2024-02-15T13:00", 2.0, None), ("2024-02-15T14:00", 3.0, 0.0),
                                   ("2024-02-15T14:00", 3.5, 0.0)],
                                  "time string, apparent_temperature double, precipitation double")
    dim = refine.weather_dimension(hours)
    assert dim.rows.count() == 2 and dim.quarantine.count() == 1
    events = spark.createDataFrame(
        [(dt.datetime(2024, 2, 15, 12, 30, tzinfo=UTC),), (dt.datetime(2024, 2, 15, 13, 0, tzinfo=UTC),),
         (dt.datetime(2023, 3, 1, 12, 0, tzinfo=UTC),), (dt.datetime(2024, 2, 15, 14, 1, tzinfo=UTC),)],
        "predicted_time timestamp")
    out = refine.enrich_weather(events, dim.rows)
    assert sorted(r.app_temperature for r in out.rows.collect()) == [1.0, 2.0]
    assert out.quarantine.count() == 2
    empty = refine.enrich_weather(events.limit(0), dim.rows)
    assert empty.rows.count() == 0


def test_location_matches_exactly_one_metro_place(spark):
    places = spark.createDataFrame([
        ("Station1", "Underground", "", "1", 51.5074, -0.1278),
        ("Station1", "Underground", "", "1", 51.5074, -0.1278),
        ("Station1", "Rail", "", "1", 1.0, 2.0),
        ("Twin", "Underground", "", "1", 1.0, 2.0), ("Twin", "Underground", "", "1", 1.5, 2.0)],
        "name string, network string, lines string, zone string, x double, y double")
    events = spark.createDataFrame([("Station1 Underground Station",), ("Twin",), ("Nowhere",)],
                                   "station string")
    out = refine.enrich_location(events, places)
    row = out.rows.first()
    assert (row.longitude, row.latitude) == (51.5074, -0.1278) and out.rows.count() == 1
    assert sorted(r.reason for r in out.quarantine.collect()) == ["ambiguous_location",
                                                                 "no_location"]


def test_series_mean_merges_repeats_and_parses_text(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    df = spark.createDataFrame([("l", "s", t, t, "0.5", None, 10.0), ("l", "s", t, t, "0.5", None, 20.0),
                                ("l", "s", t, t, "bad", "9.5", 5.0)],
                               "line_id string, station string, predicted_time timestamp, "
                               "actual_time timestamp, crowding string, status_severity string, "
                               "time_diff double")
    got = sorted(((r.crowding, r.status_severity, r.time_diff)
                  for r in refine.series_mean(df).collect()), key=repr)
    assert got == sorted([(None, 9.5, 5.0), (0.5, None, 15.0)], key=repr)


def test_upsert_is_idempotent_and_replaces_keys(spark, out_dir):
    d = dt.date(2024, 3, 1)
    rows = spark.createDataFrame([("l1", "a", 1.0, d), ("l1", "b", 2.0, d), ("l2", "a", 3.0, d)],
                                 "line_id string, k string, v double, event_date date")
    path = f"{out_dir}/store"
    upsert_partitions(rows, path, ["line_id", "k"])
    upsert_partitions(rows, path, ["line_id", "k"])
    assert spark.read.parquet(path).count() == 3
    change = spark.createDataFrame([("l1", "a", 9.0, d)], rows.schema)
    upsert_partitions(change, path, ["line_id", "k"])
    got = sorted((r.line_id, r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("l1", "a", 9.0), ("l1", "b", 2.0), ("l2", "a", 3.0)]

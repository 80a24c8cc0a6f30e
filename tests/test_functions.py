"""Column rules: calendar slots, names, wording and time parsing."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from railcast.functions import names, times

UTC = dt.timezone.utc


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("clock,slot", [
    ((12, 0, 0), "12:00:00"), ((12, 15, 30), "12:00:00"), ((12, 29, 59), "12:00:00"),
    ((12, 30, 0), "12:30:00"), ((12, 59, 59), "12:30:00"), ((0, 0, 0), "00:00:00")])
def test_time_slot_half_hours(spark, clock, slot):
    ts = dt.datetime(2024, 3, 4, *clock, tzinfo=UTC)
    assert one(spark, times.time_slot, ts, "timestamp") == slot


@pytest.mark.parametrize("day,iso", [((2024, 4, 7), 7), ((2024, 4, 1), 1), ((2024, 3, 29), 5)])
def test_iso_weekday_monday_first(spark, day, iso):
    ts = dt.datetime(*day, 23, 59, 59, tzinfo=UTC)
    assert one(spark, times.iso_weekday, ts, "timestamp") == iso


def test_feed_times_drop_fraction_and_reject_other_forms(spark):
    parse = times.parse_feed_time
    assert one(spark, parse, "2024-03-29T12:34:56.999Z", "string") == dt.datetime(
        2024, 3, 29, 12, 34, 56)
    assert one(spark, parse, "2024-03-29T12:34:56Z", "string") == dt.datetime(2024, 3, 29, 12, 34, 56)
    assert one(spark, parse, "2024-03-29 12:34:56", "string") is None
    assert one(spark, parse, "2024-13-29T12:34:56Z", "string") is None
    assert one(spark, times.parse_weather_time, "2024-03-29T12:00", "string") == dt.datetime(
        2024, 3, 29, 12, 0)


def test_series_name_removes_spaces_only(spark):
    df = spark.createDataFrame([("bakerloo", "Baker Street Underground Station")], "l string, s string")
    assert df.select(names.series_name(F.col("l"), F.col("s"))).first()[0] == \
        "bakerloo_BakerStreetUndergroundStation"


@pytest.mark.parametrize("raw,clean", [
    ("Paddington (H&C Line)-Underground", "Paddington (H&C Line)"),
    ("Battersea Power Station Underground Station", "Battersea Power Station"),
    ("Oak Park Underground Station", "Oak Park")])
def test_clean_station_name(spark, raw, clean):
    assert one(spark, names.clean_station_name, raw, "string") == clean


@pytest.mark.parametrize("short,full", [
    ("abbot's lane", "Abbot's Lane Underground Station"),
    ("ST. OAK", "St. Oak Underground Station"),
    ("King's Cross St. Pancras", "King's Cross St. Pancras Underground Station"),
    ("Hammersmith (H&C Line)", "Hammersmith (H&C Line) Underground Station"),
    ("Bromley-by-Bow", "Bromley-By-Bow Underground Station"),
    ("  padded ", "  Padded  Underground Station")])
def test_canonical_station_name(spark, short, full):
    assert one(spark, names.canonical_station_name, short, "string") == full


def test_canonical_overrides_apply_to_whole_name(spark):
    overrides = {"Paddington (H&C Line) Underground Station": "Paddington (H&C Line)-Underground"}

    def expr(c):
        return names.canonical_station_name(c, overrides)

    assert one(spark, expr, "paddington (h&c line)", "string") == "Paddington (H&C Line)-Underground"
    assert one(spark, names.canonical_station_name, None, "string") is None


def test_line_ids(spark):
    assert one(spark, names.line_ids, "Circle, Hammersmith & City", "string") == \
        ["circle", "hammersmith-city"]
    assert one(spark, names.line_ids, "Kestrel, Harbour & Quay", "string") == \
        ["kestrel", "harbour-quay"]


@pytest.mark.parametrize("delay,label", [
    (-1, "early"), (0, "0 minutes and 0 seconds late"), (61, "1 minute and 1 seconds late"),
    (125, "2 minutes and 5 seconds late"), (-600, "early")])
def test_delay_labels(spark, delay, label):
    assert one(spark, names.delay_label, delay, "bigint") == label


@pytest.mark.parametrize("raw,whole", [(-0.9, 0), (59.9, 59), (-59.9, -59), (3.0, 3)])
def test_truncate_toward_zero(spark, raw, whole):
    assert one(spark, names.truncate_seconds, raw, "double") == whole


def _canonical_by_hand(short: str) -> str:
    text = short + " Underground Station"
    text = re.sub(r"[^\W\d_]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), text)
    i = text.find("'S")
    return text if i < 0 else text[:i] + "'s" + text[i + 2:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_canonical_names_of_every_request_match_hand_rule(spark, scale):
    from railcast.plans.names import canonical_station_names
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = canonical_station_names(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.canonical == _canonical_by_hand(r.station), r.station

"""Refine: stored arrival history to enriched, split training examples.

History is scanned for the catalogued series inside a lookback window,
repeated points are merged, outliers trimmed, then location, weather and
calendar features are attached by broadcast-sized dimension joins (Spark
decides the broadcast from measured sizes).  Rows whose lookups fail are
returned in a quarantine frame with a reason instead of aborting the job.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.names import clean_station_name
from railcast.functions.times import (floor_to_hour, iso_weekday, parse_weather_time,
                                      time_slot)
from railcast.operators.network import METRO_NETWORK
from railcast.operators.ordering import number_rows
from railcast.operators.stages import materialize

#: Defaults of the refine job: history end, lookback and delay bounds (s).
DEFAULT_AS_OF = dt.datetime(2024, 3, 29, tzinfo=dt.timezone.utc)
DEFAULT_DAYS = 400
LOW_DELAY, HIGH_DELAY = -300, 600
#: Seed of the training split shuffle, and the train share as a fraction.
SPLIT_SEED = 80626
TRAIN_NUM, TRAIN_DEN = 8, 10

EXAMPLE_COLUMNS = ("station", "line", "crowding", "status_severity", "time_diff",
                   "latitude", "longitude", "app_temperature", "precipitation", "day", "time")


class Enriched(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def scan_history(arrivals: DataFrame, pairs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 days: int = DEFAULT_DAYS) -> DataFrame:
    """Stored points of catalogued (line, station) series in [as_of - days, as_of)."""
    start = as_of - dt.timedelta(days=days)
    window = (F.col("actual_time") >= F.lit(start)) & (F.col("actual_time") < F.lit(as_of))
    if "event_date" in arrivals.columns:
        window = window & F.col("event_date").between(F.lit(start.date()), F.lit(as_of.date()))
    series = pairs.select("line_id", "station").distinct()
    return arrivals.filter(window).join(series, ["line_id", "station"], "left_semi")


def series_mean(history: DataFrame) -> DataFrame:
    """Mean delay per full series key; stored text turned into numbers."""
    key = ["line_id", "station", "predicted_time", "actual_time", "crowding",
           "status_severity"]
    merged = history.groupBy(*key).agg(F.avg("time_diff").alias("time_diff"))
    return merged.select("line_id", "station", "predicted_time", "actual_time",
                         F.col("crowding").try_cast("double").alias("crowding"),
                         F.col("status_severity").try_cast("double").alias("status_severity"),
                         "time_diff")


def trim_outliers(events: DataFrame, low: float = LOW_DELAY, high: float = HIGH_DELAY) -> DataFrame:
    """Keep delays strictly inside (low, high)."""
    return events.filter((F.col("time_diff") > low) & (F.col("time_diff") < high))


def metro_locations(station_places: DataFrame) -> DataFrame:
    """Per metro station name: number of distinct locations and the location."""
    metro = (station_places.filter(F.col("network") == METRO_NETWORK)
             .select("name", "x", "y").distinct())
    return metro.groupBy("name").agg(F.count(F.lit(1)).alias("_places"),
                                     F.min("y").alias("_lat"), F.min("x").alias("_lon"))


def enrich_location(events: DataFrame, station_places: DataFrame,
                    station_col: str = "station") -> Enriched:
    """Latitude and longitude of the event's cleaned station name."""
    loc = metro_locations(station_places)
    keyed = events.withColumn("_clean", clean_station_name(F.col(station_col)))
    joined = keyed.join(loc, keyed["_clean"] == loc["name"], "left").drop("name")
    reason = (F.when(F.col("_places").isNull(), F.lit("no_location"))
              .when(F.col("_places") > 1, F.lit("ambiguous_location")))
    tagged = joined.withColumn("_reason", reason)
    rows = (tagged.filter(F.col("_reason").isNull())
            .withColumn("latitude", F.col("_lat")).withColumn("longitude", F.col("_lon"))
            .drop("_clean", "_places", "_lat", "_lon", "_reason"))
    bad = (tagged.filter(F.col("_reason").isNotNull())
           .drop("_clean", "_places", "_lat", "_lon").withColumnRenamed("_reason", "reason"))
    return Enriched(rows, bad)


def weather_dimension(weather_hours: DataFrame) -> Enriched:
    """Hourly weather keyed by hour; conflicting or unreadable hours reported."""
    # Versions are counted rather than de-duplicated, so the kept values are
    # the stored ones (a grouping key would turn -0.0 into 0.0).
    typed = weather_hours.select(parse_weather_time(F.col("time")).alias("hour"), "time",
                                 F.col("apparent_temperature").cast("double"),
                                 F.col("precipitation").cast("double"))
    counted = typed.groupBy("hour").agg(
        F.count_distinct(F.struct("time", "apparent_temperature", "precipitation"))
        .alias("_versions"),
        F.first("apparent_temperature").alias("apparent_temperature"),
        F.first("precipitation").alias("precipitation"))
    good = counted.filter(F.col("hour").isNotNull() & (F.col("_versions") == 1)).drop("_versions")
    bad = counted.filter(F.col("hour").isNull() | (F.col("_versions") > 1)).select(
        "hour", F.when(F.col("hour").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("conflicting_values")).alias("reason"), "_versions")
    return Enriched(good, bad)


def enrich_weather(events: DataFrame, weather: DataFrame,
                   time_col: str = "predicted_time") -> Enriched:
    """Temperature and precipitation of the hour the time falls in."""
    keyed = events.withColumn("_hour", floor_to_hour(F.col(time_col)))
    dim = weather.select(F.col("hour").alias("_hour"),
                         F.col("apparent_temperature").alias("app_temperature"),
                         "precipitation", F.lit(True).alias("_found"))
    joined = keyed.join(dim, "_hour", "left")
    rows = joined.filter(F.col("_found").isNotNull()).drop("_hour", "_found")
    bad = (joined.filter(F.col("_found").isNull()).drop("_hour", "_found", "app_temperature",
                                                        "precipitation")
           .withColumn("reason", F.lit("no_weather")))
    return Enriched(rows, bad)


def enrich_events(arrivals: DataFrame, pairs: DataFrame, station_places: DataFrame,
                  weather_hours: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                  days: int = DEFAULT_DAYS) -> Enriched:
    """Stored arrivals without outliers, each with its features.

    ``raw_station`` is the stored name and ``station`` the short one.
    """
    events = trim_outliers(series_mean(scan_history(arrivals, pairs, as_of, days)))
    located = enrich_location(events, station_places)
    weathered = enrich_weather(located.rows, weather_dimension(weather_hours).rows)
    rows = weathered.rows.select(
        "line_id", F.col("station").alias("raw_station"), "predicted_time", "actual_time",
        clean_station_name(F.col("station")).alias("station"),
        F.col("line_id").alias("line"), "crowding", "status_severity", "time_diff",
        "latitude", "longitude", "app_temperature", "precipitation",
        iso_weekday(F.col("predicted_time")).alias("day"),
        time_slot(F.col("predicted_time")).alias("time"))
    quarantine = (located.quarantine.select("line_id", "station", "predicted_time",
                                            "actual_time", "reason")
                  .unionByName(weathered.quarantine.select(
                      "line_id", "station", "predicted_time", "actual_time", "reason")))
    return Enriched(rows, quarantine)


def training_table(arrivals: DataFrame, pairs: DataFrame, station_places: DataFrame,
                   weather_hours: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   days: int = DEFAULT_DAYS, keep_raw_station: bool = False) -> Enriched:
    """Stored arrivals to training examples (flagship refine plan)."""
    events = enrich_events(arrivals, pairs, station_places, weather_hours, as_of, days)
    kept = [*EXAMPLE_COLUMNS, *(["raw_station"] if keep_raw_station else [])]
    return Enriched(events.rows.select(kept), events.quarantine)


def split_sizes(n: int) -> dict[str, int]:
    """Exact split sizes: train floor(0.8 n); the rest halves, odd row unused."""
    train = n * TRAIN_NUM // TRAIN_DEN
    rest = n - train
    return {"train": train, "test": rest // 2, "unused": rest % 2, "validation": rest // 2}


def shuffle_rank(examples: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded pseudo-random order 1..n fixed by the seed and each row's values.

    The order is a 64-bit hash of the seed and the row.  Rows are numbered
    inside buckets of the hash's top bits and shifted by the sizes of earlier
    buckets, so the global rank needs no single-partition sort.
    """
    cols = examples.columns
    hashed = examples.withColumn("_h", F.xxhash64(F.lit(seed), *cols))
    return number_rows(hashed, by=[], chunk=F.shiftright("_h", 52),
                       order=["_h", *cols], name="shuffle_rank").drop("_h")


def label_splits(ranked: DataFrame, n: int) -> DataFrame:
    """Label ranked rows train, test, unused or validation by exact sizes."""
    s = split_sizes(n)
    r = F.col("shuffle_rank")
    split = (F.when(r <= s["train"], "train")
             .when(r <= s["train"] + s["test"], "test")
             .when(r <= s["train"] + s["test"] + s["unused"], "unused")
             .otherwise("validation"))
    return ranked.withColumn("split", split)


def split_dataset(examples: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Examples with ``shuffle_rank`` and ``split``; the count runs one job."""
    ranked = shuffle_rank(examples, seed)
    ranked = materialize(ranked)
    return label_splits(ranked, ranked.count())


def ordinal_encode(examples: DataFrame, stop_points: DataFrame, catalog: DataFrame,
                   station_col: str = "raw_station") -> DataFrame:
    """Legacy encoding: line number by byte order of ids, station by catalog ordinal."""
    lines = stop_points.select("line_id").distinct()
    lines = number_rows(lines, by=[], chunk=F.lit(0), order=["line_id"], name="line_no")
    lines = lines.select(F.col("line_id").alias("line"), F.col("line_no").cast("int"))
    cat = catalog.select(F.col("station").alias(station_col),
                         F.col("ordinal").cast("int").alias("station_no"))
    return (examples.join(lines, "line", "left").join(cat, station_col, "left")
            .select("line", "line_no", "station_no", "time_diff", "day", "time"))

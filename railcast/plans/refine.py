"""Refine plans: stored history to enriched, split training examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators import refine
from railcast.plans import common
from railcast.plans.feeds import LINE_PREDICTIONS_SQL
from railcast.plans.network import STATION_CATALOG_SQL
from railcast.session import shared_dir
from railcast.sources.feeds import parse_line_polls
from railcast.sources.store import read_json_table, write_json_table
from railcast.sources.tables import Tables

SPLITS = ("train", "test", "validation")


def scan_history(spark: SparkSession, folder: str, as_of: dt.datetime = refine.DEFAULT_AS_OF,
                 days: int = refine.DEFAULT_DAYS) -> DataFrame:
    t = Tables(spark, folder)
    history = refine.scan_history(t.arrival_log, common.pairs(spark, folder), as_of, days)
    return history.select("series_name", "line_id", "station", "predicted_time", "actual_time",
                          "crowding", "status_severity", "time_diff")


def series_mean(spark: SparkSession, folder: str) -> DataFrame:
    return refine.series_mean(scan_history(spark, folder))


def trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return refine.trim_outliers(series_mean(spark, folder))


def enrich_location(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = refine.enrich_location(t.arrival_log, t.station_places)
    return out.rows.select("series_name", "line_id", "station", "predicted_time",
                           "actual_time", "time_diff", "latitude", "longitude")


def enrich_weather(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = refine.enrich_weather(t.arrival_log, refine.weather_dimension(t.weather_hours).rows)
    return out.rows.select("series_name", "line_id", "station", "predicted_time",
                           "actual_time", "time_diff", "app_temperature", "precipitation")


def training_examples(spark: SparkSession, folder: str, as_of: dt.datetime = refine.DEFAULT_AS_OF,
                      days: int = refine.DEFAULT_DAYS, keep_raw_station: bool = False
                      ) -> refine.Enriched:
    t = Tables(spark, folder)
    return refine.training_table(t.arrival_log, common.pairs(spark, folder), t.station_places,
                                 t.weather_hours, as_of, days, keep_raw_station)


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: stored arrivals to enriched training examples."""
    return training_examples(spark, folder).rows


def ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    examples = training_examples(spark, folder, keep_raw_station=True).rows
    t = Tables(spark, folder)
    return refine.ordinal_encode(examples, t.stop_points, common.catalog(spark, folder))


def labelled_examples(spark: SparkSession, folder: str, seed: int = refine.SPLIT_SEED
                      ) -> DataFrame:
    """Training examples with shuffle_rank and split label."""
    return refine.split_dataset(training_table(spark, folder), seed)


def split_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_examples(spark, folder).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"))


def write_splits(labelled: DataFrame, out: str, splits=SPLITS) -> str:
    """Row-oriented JSON files, one folder per split label."""
    write_json_table(labelled.filter(F.col("split").isin(*splits)), out, ["split"])
    return out


def read_splits(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_json_table(spark, path, schema)


def split_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write train/test/validation as JSON folders, read back, count and sum."""
    labelled = labelled_examples(spark, folder)
    path = write_splits(labelled, out or shared_dir(spark, "splits"))
    back = read_splits(spark, path, labelled.schema)
    return back.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum("time_diff").alias("sum_time_diff"))


def refine_history(spark: SparkSession, folder: str, out: str | None = None,
                   as_of: dt.datetime = refine.DEFAULT_AS_OF, days: int = refine.DEFAULT_DAYS,
                   seed: int = refine.SPLIT_SEED) -> DataFrame:
    """Refine job: labelled examples written per split (unused row included), read back.

    Events without one location or one weather hour are appended, with the
    reason, to a table beside the output whose name ends in ``-rejected``.
    """
    out = out or shared_dir(spark, "refined")
    examples = training_examples(spark, folder, as_of, days)
    examples.quarantine.write.mode("append").parquet(f"{out}-rejected")
    labelled = refine.split_dataset(examples.rows, seed)
    path = write_splits(labelled, out,
                        splits=(*SPLITS, "unused"))
    back = read_splits(spark, path, labelled.schema)
    return back.select(*refine.EXAMPLE_COLUMNS, "split")


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions and arrivals of every line/station series, and why refining would drop it.

    A series with neither is silent; it stays in the result.
    """
    t = Tables(spark, folder)
    series = ["line_id", "station"]
    nothing = {"predictions": F.lit(0), "arrivals": F.lit(0), "catalogued": F.lit(0),
               "actual_time": F.lit(None).cast("timestamp")}

    def counted(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(*series, *[
            (F.lit(1) if name == column else F.col(name) if name in rows.columns else other).alias(name)
            for name, other in nothing.items()])

    seen = (counted(common.pairs(spark, folder), "catalogued")
            .unionByName(counted(t.arrival_log.distinct(), "arrivals"))
            .unionByName(counted(parse_line_polls(t.line_polls).rows.filter("station is not null"), "predictions"))
            .groupBy(*series).agg(F.sum("predictions").alias("predictions"), F.sum("arrivals").alias("arrivals"),
                                  F.max("actual_time").alias("last_arrival"), F.max("catalogued").alias("known")))
    located = refine.enrich_location(seen, t.station_places)
    kept = located.rows.withColumn("reason", F.lit(None).cast("string"))
    return kept.select(*seen.columns, "reason").unionByName(located.quarantine.select(*seen.columns, "reason")).select(
        *series, "predictions", "arrivals", "last_arrival",
        F.when(F.col("known") == 0, "not_catalogued").otherwise(F.col("reason")).alias("problem"))


SERIES_COVERAGE_SQL = f"""
WITH preds AS ({LINE_PREDICTIONS_SQL}),
p AS (SELECT line_id, station, count(*) AS n FROM preds WHERE station IS NOT NULL GROUP BY ALL),
a AS (SELECT line_id, station, count(*) AS n, max(actual_time) AS latest
      FROM (SELECT DISTINCT * FROM arrival_log) GROUP BY ALL),
c AS (SELECT DISTINCT line_id, common_name AS station FROM stop_points WHERE list_contains(modes, 'tube')),
loc AS (SELECT name, count(*) AS n FROM (
          SELECT DISTINCT name, x, y FROM station_places WHERE network = 'Underground') GROUP BY name),
s AS (SELECT line_id, station FROM p UNION SELECT line_id, station FROM a UNION SELECT line_id, station FROM c)
SELECT s.line_id, s.station, coalesce(p.n, 0) AS predictions, coalesce(a.n, 0) AS arrivals, a.latest AS last_arrival,
       CASE WHEN c.station IS NULL THEN 'not_catalogued' WHEN loc.n IS NULL THEN 'no_location'
            WHEN loc.n > 1 THEN 'ambiguous_location' END AS problem
FROM s LEFT JOIN p USING (line_id, station) LEFT JOIN a USING (line_id, station) LEFT JOIN c USING (line_id, station)
LEFT JOIN loc ON loc.name
  = trim(replace(trim(replace(s.station, 'Underground Station', '')), '-Underground', ''))
"""

SCAN_HISTORY_SQL = """
WITH pairs AS (
  SELECT DISTINCT line_id, common_name AS station FROM stop_points
  WHERE list_contains(modes, 'tube')
)
SELECT a.series_name, a.line_id, a.station, a.predicted_time, a.actual_time,
       a.crowding, a.status_severity, a.time_diff
FROM arrival_log a SEMI JOIN pairs p ON a.line_id = p.line_id AND a.station = p.station
WHERE a.actual_time >= TIMESTAMPTZ '2024-03-29 00:00:00+00' - INTERVAL 400 DAY
  AND a.actual_time < TIMESTAMPTZ '2024-03-29 00:00:00+00'
"""

SERIES_MEAN_SQL = f"""
WITH h AS ({SCAN_HISTORY_SQL})
SELECT line_id, station, predicted_time, actual_time,
       TRY_CAST(crowding AS DOUBLE) AS crowding,
       TRY_CAST(status_severity AS DOUBLE) AS status_severity,
       avg(time_diff) AS time_diff
FROM h GROUP BY line_id, station, predicted_time, actual_time, h.crowding, h.status_severity
"""

TRIM_OUTLIERS_SQL = f"""
SELECT * FROM ({SERIES_MEAN_SQL}) WHERE time_diff > -300 AND time_diff < 600
"""

ENRICH_WEATHER_SQL = """
WITH d AS (SELECT DISTINCT time, apparent_temperature, precipitation FROM weather_hours),
g AS (SELECT time, count(*) AS n, any_value(apparent_temperature) AS t,
             any_value(precipitation) AS p FROM d GROUP BY time HAVING count(*) = 1)
SELECT a.series_name, a.line_id, a.station, a.predicted_time, a.actual_time, a.time_diff,
       g.t AS app_temperature, g.p AS precipitation
FROM arrival_log a JOIN g
  ON strftime(date_trunc('hour', a.predicted_time AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M') = g.time
"""

ENRICH_LOCATION_SQL = """
WITH loc AS (
  SELECT name, count(*) AS n, min(y) AS lat, min(x) AS lon
  FROM (SELECT DISTINCT name, x, y FROM station_places WHERE network = 'Underground')
  GROUP BY name HAVING count(*) = 1
)
SELECT a.series_name, a.line_id, a.station, a.predicted_time, a.actual_time, a.time_diff,
       loc.lat AS latitude, loc.lon AS longitude
FROM arrival_log a JOIN loc
  ON trim(replace(trim(replace(a.station, 'Underground Station', '')), '-Underground', ''))
     = loc.name
"""

#: Training examples keeping the stored station name beside the cleaned one.
TRAINING_ROWS_SQL = f"""
WITH e AS ({TRIM_OUTLIERS_SQL}),
loc AS (
  SELECT name, min(y) AS lat, min(x) AS lon
  FROM (SELECT DISTINCT name, x, y FROM station_places WHERE network = 'Underground')
  GROUP BY name HAVING count(*) = 1
),
d AS (SELECT DISTINCT time, apparent_temperature, precipitation FROM weather_hours),
w AS (SELECT time, any_value(apparent_temperature) AS t, any_value(precipitation) AS p
      FROM d GROUP BY time HAVING count(*) = 1),
c AS (
  SELECT *, trim(replace(trim(replace(station, 'Underground Station', '')), '-Underground', ''))
            AS clean
  FROM e
)
SELECT c.station AS raw_station, c.clean AS station, c.line_id AS line, c.crowding,
       c.status_severity, c.time_diff,
       loc.lat AS latitude, loc.lon AS longitude, w.t AS app_temperature, w.p AS precipitation,
       CAST(isodow(c.predicted_time AT TIME ZONE 'UTC') AS INTEGER) AS day,
       strftime(time_bucket(INTERVAL 30 MINUTE, c.predicted_time AT TIME ZONE 'UTC'), '%H:%M:00')
         AS time
FROM c JOIN loc ON c.clean = loc.name
JOIN w ON strftime(date_trunc('hour', c.predicted_time AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M')
          = w.time
"""

TRAINING_TABLE_SQL = f"""
SELECT station, line, crowding, status_severity, time_diff, latitude, longitude,
       app_temperature, precipitation, day, time
FROM ({TRAINING_ROWS_SQL})
"""

ORDINAL_ENCODE_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
lines AS (
  SELECT line_id, CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS line_no
  FROM (SELECT DISTINCT line_id FROM stop_points)
),
cat AS ({STATION_CATALOG_SQL})
SELECT t.line, lines.line_no, cat.ordinal AS station_no, t.time_diff, t.day, t.time
FROM t LEFT JOIN lines ON t.line = lines.line_id LEFT JOIN cat ON t.raw_station = cat.station
"""

SPLIT_DATASET_SQL = f"""
WITH sizes AS (
  SELECT n * 8 // 10 AS train, n - n * 8 // 10 AS r
  FROM (SELECT count(*) AS n FROM ({TRAINING_TABLE_SQL}))
)
SELECT 'train' AS split, train AS rows FROM sizes
UNION ALL SELECT 'test', r // 2 FROM sizes
UNION ALL SELECT 'validation', r // 2 FROM sizes
UNION ALL SELECT 'unused', r % 2 FROM sizes WHERE r % 2 = 1
"""

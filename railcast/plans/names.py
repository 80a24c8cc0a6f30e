"""Plans for calendar features, name rules and delay wording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions import names, times
from railcast.operators.network import display_line_ids
from railcast.plans import common
from railcast.sources.tables import Tables


def time_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hour slot 'HH:MM:00' of each distinct predicted time."""
    t = Tables(spark, folder).arrival_log.select("predicted_time").distinct()
    return t.select("predicted_time", times.time_slot(F.col("predicted_time")).alias("slot"))


def iso_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """ISO weekday (Monday 1) of each distinct predicted time."""
    t = Tables(spark, folder).arrival_log.select("predicted_time").distinct()
    return t.select("predicted_time", times.iso_weekday(F.col("predicted_time")).alias("day"))


def series_names(spark: SparkSession, folder: str) -> DataFrame:
    """Series name of every catalogued line/station pair."""
    pairs = common.pairs(spark, folder).select("line_id", "station").distinct()
    return pairs.withColumn("series_name", names.series_name(F.col("line_id"), F.col("station")))


def clean_station_names(spark: SparkSession, folder: str) -> DataFrame:
    stations = Tables(spark, folder).arrival_log.select("station").distinct()
    return stations.withColumn("clean", names.clean_station_name(F.col("station")))


def canonical_station_names(spark: SparkSession, folder: str,
                            overrides: dict[str, str] | None = None) -> DataFrame:
    stations = (Tables(spark, folder).board_requests.select("station")
                .filter(F.col("station").isNotNull()).distinct())
    return stations.withColumn("canonical",
                               names.canonical_station_name(F.col("station"), overrides))


def line_ids(spark: SparkSession, folder: str) -> DataFrame:
    return display_line_ids(Tables(spark, folder).station_places)


def delay_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Board wording of each distinct whole-second stored delay."""
    delays = Tables(spark, folder).arrival_log.select(
        names.truncate_seconds(F.col("time_diff")).alias("delay")).distinct()
    return delays.withColumn("label", names.delay_label(F.col("delay")))


TIME_SLOT_SQL = """
SELECT DISTINCT predicted_time,
       strftime(time_bucket(INTERVAL 30 MINUTE, predicted_time AT TIME ZONE 'UTC'), '%H:%M:00')
         AS slot
FROM arrival_log
"""

ISO_WEEKDAY_SQL = """
SELECT DISTINCT predicted_time,
       CAST(isodow(predicted_time AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM arrival_log
"""

CLEAN_STATION_NAMES_SQL = """
SELECT DISTINCT station,
       trim(replace(trim(replace(station, 'Underground Station', '')), '-Underground', ''))
         AS clean
FROM arrival_log
"""

DELAY_LABELS_SQL = """
WITH d AS (SELECT DISTINCT CAST(trunc(time_diff) AS BIGINT) AS delay FROM arrival_log)
SELECT delay,
  CASE WHEN delay < 0 THEN 'early'
       ELSE CAST(delay // 60 AS VARCHAR)
            || CASE WHEN delay // 60 = 1 THEN ' minute' ELSE ' minutes' END
            || ' and ' || CAST(delay % 60 AS VARCHAR) || ' seconds late' END AS label
FROM d
"""

LINE_IDS_SQL = """
SELECT DISTINCT lines,
  list_transform(string_split(regexp_replace(lines, '(\\S) & (\\S)', '\\1-\\2', 'g'), ', '),
                 lambda x: lower(x)) AS line_ids
FROM station_places WHERE lines IS NOT NULL AND lines <> ''
"""

SERIES_NAMES_SQL = """
SELECT DISTINCT line_id, common_name AS station,
       line_id || '_' || replace(common_name, ' ', '') AS series_name
FROM stop_points WHERE list_contains(modes, 'tube')
"""

CANONICAL_STATION_NAMES_SQL = r"""
WITH s AS (
  SELECT DISTINCT station FROM board_requests WHERE station IS NOT NULL
), suffixed AS (
  SELECT station, station || ' Underground Station' AS t FROM s
), titled AS (
  SELECT station, list_aggr(list_transform(range(1, length(t) + 1), lambda i:
           CASE WHEN NOT regexp_matches(substr(t, i, 1), '^\p{L}$') THEN substr(t, i, 1)
                WHEN i = 1 OR NOT regexp_matches(substr(t, i - 1, 1), '^\p{L}$')
                THEN upper(substr(t, i, 1))
                ELSE lower(substr(t, i, 1)) END), 'string_agg', '') AS t
  FROM suffixed
)
SELECT station,
       CASE WHEN strpos(t, '''S') > 0
            THEN substr(t, 1, strpos(t, '''S') - 1) || '''s' || substr(t, strpos(t, '''S') + 2)
            ELSE t END AS canonical
FROM titled
"""

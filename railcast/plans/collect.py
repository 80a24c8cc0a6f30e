"""Collector plans: landed polls to stored arrival events."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.functions.names import series_name
from railcast.functions.times import epoch_seconds, utc_date
from railcast.operators import board, context, tracking
from railcast.operators.asof import asof_join
from railcast.operators.stages import materialize
from railcast.plans import common
from railcast.plans.feeds import LINE_PREDICTIONS_SQL
from railcast.session import shared_dir
from railcast.sources.store import SERIES_KEY, read_store, upsert_partitions
from railcast.sources.tables import Tables

STORE_COLUMNS = ("series_name", "line_id", "station", "predicted_time", "actual_time",
                 "crowding", "status_severity", "time_diff", "event_date")
#: Look-back of the legacy "already recorded" probe, in seconds.
RECORDED_LOOKBACK_SECONDS = 10 * 3600
#: Minimum spacing of kept repeats in the opt-in dedupe, in seconds.
DEDUPE_SECONDS = 3600


def first_prediction(spark: SparkSession, folder: str) -> DataFrame:
    feed = common.line_feed(spark, folder)
    return tracking.first_predictions(feed.predictions, feed.index)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    feed = common.line_feed(spark, folder)
    return tracking.snapshot_changes(feed.predictions, feed.index)


def detect_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    feed = common.line_feed(spark, folder)
    return tracking.detect_arrivals(feed.predictions, feed.index)


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals later than the cancellation bound, with their whole-second delay."""
    arrivals = detect_arrivals(spark, folder)
    return arrivals.filter(F.col("delay") > -tracking.CANCEL_SECONDS).select(
        "line_id", "vehicle_id", "station", "predicted_time", "actual_time", "delay")


def detect_station_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    feed = common.line_feed(spark, folder)
    return tracking.detect_station_arrivals(feed.predictions, feed.index).select(
        "line_id", "station", "vehicle_id", "predicted_time", "actual_time", "delay")


def countdown_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far the board's countdown can be trusted, per line and minutes shown."""
    feed = common.line_feed(spark, folder)
    minutes = F.floor(F.col("time_to_station") / 60).cast("int").alias("minutes")
    return tracking.countdown_errors(feed.predictions, feed.index).groupBy("line_id", minutes).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"))


def enrich_context(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals with the stop's crowding and the line's severity at arrival."""
    arrivals = detect_arrivals(spark, folder)
    enriched = context.enrich_context(arrivals, common.crowding(spark, folder),
                                      common.severity(spark, folder))
    return enriched.select("line_id", "vehicle_id", "station", "predicted_time",
                           "actual_time", "delay", "crowding", "status_severity")


def throttled_context(spark: SparkSession, folder: str,
                      crowding_period: int = context.CROWDING_REFRESH_SECONDS,
                      severity_period: int = context.SEVERITY_REFRESH_SECONDS) -> DataFrame:
    """Sample-and-hold context per (line, stop) poll."""
    feed = common.line_feed(spark, folder)
    stops = board.station_predictions(feed.predictions, Tables(spark, folder).stop_points)
    polls = stops.select("line_id", "stop_id", "poll_ts").distinct()
    return context.throttled_context(polls, common.crowding(spark, folder),
                                     common.severity(spark, folder),
                                     crowding_period, severity_period)


def store_rows(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        series_name(F.col("line_id"), F.col("station")).alias("series_name"),
        "line_id", "station", "predicted_time", "actual_time",
        F.col("crowding").cast("double"), F.col("status_severity").cast("double"),
        F.col("delay").cast("double").alias("time_diff"),
        utc_date(F.col("actual_time")).alias("event_date"))


def _write_and_read(rows: DataFrame, store: str) -> DataFrame:
    key = [c for c in rows.columns if c != "event_date"]
    upsert_partitions(rows, store, key)
    return read_store(rows.sparkSession, store, rows.schema).select(*STORE_COLUMNS)


def collect_arrivals(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Detect, enrich and append arrivals to the store; returns the stored rows.

    Polls that can't be read are appended, with the reason, to a table beside
    the store whose name ends in ``-rejected``.
    """
    store = store or shared_dir(spark, "arrival_store")
    feed = common.line_feed(spark, folder)
    feed.quarantine.write.mode("append").parquet(f"{store}-rejected")
    arrivals = tracking.detect_arrivals(feed.predictions, feed.index)
    enriched = context.enrich_context(arrivals, common.crowding(spark, folder),
                                      common.severity(spark, folder))
    return _write_and_read(store_rows(enriched), store)


def collect_station_arrivals(spark: SparkSession, folder: str,
                             store: str | None = None) -> DataFrame:
    """Legacy collector: drop-policy arrivals with throttled context, stored."""
    feed = common.line_feed(spark, folder)
    arrivals = tracking.detect_station_arrivals(feed.predictions, feed.index)
    stops = board.station_predictions(feed.predictions, Tables(spark, folder).stop_points)
    polls = stops.select("line_id", "stop_id", "poll_ts").distinct()
    held = context.throttled_context(polls, common.crowding(spark, folder),
                                     common.severity(spark, folder))
    # The as-of join reads its right side twice.
    held = materialize(held.select("line_id", "stop_id", F.unix_micros("poll_ts").alias("_pt"),
                                   "crowding", "status_severity"))
    enriched = asof_join(arrivals.withColumn("_at", F.unix_micros("actual_time")), held,
                         on=["line_id", "stop_id"], left_time="_at", right_time="_pt",
                         columns=["crowding", "status_severity"],
                         bucket_width=context.MICROS_PER_BUCKET).drop("_at")
    return _write_and_read(store_rows(enriched),
                           store or shared_dir(spark, "station_arrival_store"))


def already_recorded(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each detected arrival's point is already stored within 10 hours."""
    arrivals = detect_arrivals(spark, folder).withColumn(
        "series_name", series_name(F.col("line_id"), F.col("station")))
    log = Tables(spark, folder).arrival_log.select(
        F.col("series_name").alias("_s"), F.col("predicted_time").alias("_p"),
        F.col("actual_time").alias("_a"))
    a_secs = epoch_seconds(arrivals["actual_time"])
    cond = ((arrivals["series_name"] == log["_s"]) & (arrivals["predicted_time"] == log["_p"])
            & (epoch_seconds(log["_a"]) >= a_secs - RECORDED_LOOKBACK_SECONDS)
            & (log["_a"] < arrivals["actual_time"]))
    cols = ["line_id", "vehicle_id", "actual_time", "series_name", "predicted_time"]
    hit = arrivals.join(log, cond, "left_semi").select(*cols, F.lit(True).alias("recorded"))
    miss = arrivals.join(log, cond, "left_anti").select(*cols, F.lit(False).alias("recorded"))
    return hit.unionByName(miss)


def write_arrivals(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the arrival log, one row per series key; returns the stored rows."""
    log = Tables(spark, folder).arrival_log
    rows = log.withColumn("event_date", utc_date(F.col("actual_time"))).select(*STORE_COLUMNS)
    store = store or shared_dir(spark, "arrival_store")
    upsert_partitions(rows, store, SERIES_KEY)
    return read_store(spark, store, rows.schema).select(*STORE_COLUMNS)


def dedupe_repeats(events: DataFrame, key: list[str], time_col: str,
                   min_gap: int = DEDUPE_SECONDS) -> DataFrame:
    """Keep the first event per key and any later one at least ``min_gap`` s after
    the last kept one; closer repeats are dropped."""
    staged = events.withColumn("_secs", epoch_seconds(F.col(time_col)))
    instants = staged.select(*key, F.col(time_col).alias("poll_ts")).distinct()
    kept = context.refresh_instants(instants, key, {"keep_at": min_gap})
    kept = kept.filter(F.col("keep_at") == F.col("_secs")).select(*key, "_secs")
    same = reduce(and_, [staged[c].eqNullSafe(kept[c]) for c in (*key, "_secs")])
    return (staged.join(kept, same, "left_semi")
            .dropDuplicates([*key, "_secs"]).drop("_secs"))


def dedupe_arrivals(spark: SparkSession, folder: str, min_gap: int = DEDUPE_SECONDS) -> DataFrame:
    log = Tables(spark, folder).arrival_log.select("series_name", "predicted_time",
                                                   "actual_time", "time_diff")
    return dedupe_repeats(log, ["series_name", "predicted_time"], "actual_time", min_gap)


#: Presence runs: successful polls numbered per line in (poll_ts, poll_id)
#: order; a vehicle's consecutive polls share ``run`` (gaps and islands).
PRESENCE_RUNS_SQL = f"""
WITH preds AS ({LINE_PREDICTIONS_SQL}),
seqd AS (
  SELECT line_id, poll_id, poll_ts,
         row_number() OVER (PARTITION BY line_id ORDER BY poll_ts, poll_id) AS seq
  FROM (SELECT DISTINCT line_id, poll_id, poll_ts FROM preds)
), present AS (
  SELECT p.line_id, p.vehicle_id, s.seq, s.poll_ts,
         arg_min(struct_pack(station := p.station, stop_id := p.stop_id,
                             expected_arrival := p.expected_arrival), p.pos) AS first
  FROM preds p JOIN seqd s ON p.line_id = s.line_id AND p.poll_id = s.poll_id
  WHERE p.vehicle_id IS NOT NULL
  GROUP BY p.line_id, p.vehicle_id, s.seq, s.poll_ts
), runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY line_id, vehicle_id ORDER BY seq) AS run
  FROM present
)
"""

FIRST_PREDICTION_SQL = PRESENCE_RUNS_SQL + """
SELECT line_id, vehicle_id, min(poll_ts) AS first_poll_ts, max(poll_ts) AS last_poll_ts,
       CAST(count(*) AS INTEGER) AS polls, arg_min(first, seq).station AS station,
       arg_min(first, seq).stop_id AS stop_id,
       arg_min(first, seq).expected_arrival AS expected_arrival
FROM runs GROUP BY line_id, vehicle_id, run
"""

SNAPSHOT_CHANGES_SQL = PRESENCE_RUNS_SQL + """
, ends AS (
  SELECT line_id, vehicle_id, max(seq) + 1 AS seq FROM runs GROUP BY line_id, vehicle_id, run
)
SELECT line_id, min(poll_ts) AS poll_ts, vehicle_id, 'appeared' AS change
FROM runs GROUP BY line_id, vehicle_id, run
UNION ALL
SELECT e.line_id, s.poll_ts, e.vehicle_id, 'vanished'
FROM ends e JOIN seqd s ON e.line_id = s.line_id AND e.seq = s.seq
"""

DETECT_STATION_ARRIVALS_SQL = f"""
WITH preds AS ({LINE_PREDICTIONS_SQL}),
seqd AS (
  SELECT line_id, poll_id, poll_ts,
         row_number() OVER (PARTITION BY line_id ORDER BY poll_ts, poll_id) AS seq
  FROM (SELECT DISTINCT line_id, poll_id, poll_ts FROM preds)
), present AS (
  SELECT p.line_id, p.station, p.vehicle_id, s.seq,
         arg_min(struct_pack(e := p.expected_arrival), p.pos) AS first
  FROM preds p JOIN seqd s ON p.line_id = s.line_id AND p.poll_id = s.poll_id
  WHERE p.vehicle_id IS NOT NULL
  GROUP BY p.line_id, p.station, p.vehicle_id, s.seq
), runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY line_id, station, vehicle_id ORDER BY seq)
         AS run
  FROM present
), episodes AS (
  SELECT line_id, station, vehicle_id, arg_min(first, seq).e AS predicted_time,
         max(seq) + 1 AS close_seq
  FROM runs GROUP BY line_id, station, vehicle_id, run
), closed AS (
  SELECT e.line_id, e.station, e.vehicle_id, e.predicted_time, s.poll_ts AS actual_time,
         epoch_us(s.poll_ts) // 1000000 - epoch_us(e.predicted_time) // 1000000 AS delay
  FROM episodes e JOIN seqd s ON e.line_id = s.line_id AND e.close_seq = s.seq
)
SELECT line_id, station, vehicle_id, predicted_time, actual_time, CAST(delay AS BIGINT) AS delay
FROM closed WHERE delay > -600
"""

COUNTDOWN_ACCURACY_SQL = f"""
WITH preds AS ({LINE_PREDICTIONS_SQL}),
seqd AS (
  SELECT line_id, poll_id, poll_ts,
         row_number() OVER (PARTITION BY line_id ORDER BY poll_ts, poll_id) AS seq
  FROM (SELECT DISTINCT line_id, poll_id, poll_ts FROM preds)
), present AS (
  SELECT p.line_id, p.station, p.vehicle_id, s.seq,
         arg_min(struct_pack(e := p.expected_arrival), p.pos) AS first
  FROM preds p JOIN seqd s ON p.line_id = s.line_id AND p.poll_id = s.poll_id
  WHERE p.vehicle_id IS NOT NULL
  GROUP BY p.line_id, p.station, p.vehicle_id, s.seq
), runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY line_id, station, vehicle_id ORDER BY seq)
         AS run
  FROM present
), episodes AS (
  SELECT line_id, station, vehicle_id, arg_min(first, seq).e AS predicted_time,
         min(seq) AS start_seq, max(seq) + 1 AS close_seq
  FROM runs GROUP BY line_id, station, vehicle_id, run
), closed AS (
  SELECT e.line_id, e.station, e.vehicle_id, e.start_seq, e.close_seq, s.poll_ts AS actual_time,
         epoch_us(s.poll_ts) // 1000000 - epoch_us(e.predicted_time) // 1000000 AS delay
  FROM episodes e JOIN seqd s ON e.line_id = s.line_id AND e.close_seq = s.seq
), shown AS (
  SELECT p.line_id, CAST(floor(p.time_to_station / 60.0) AS INTEGER) AS minutes,
         epoch_us(c.actual_time) // 1000000 - epoch_us(p.expected_arrival) // 1000000 AS error
  FROM preds p JOIN seqd s ON p.line_id = s.line_id AND p.poll_id = s.poll_id
  JOIN closed c ON p.line_id = c.line_id AND p.station IS NOT DISTINCT FROM c.station
    AND p.vehicle_id = c.vehicle_id AND s.seq >= c.start_seq AND s.seq < c.close_seq
  WHERE c.delay > -600 AND p.time_to_station IS NOT NULL AND p.expected_arrival IS NOT NULL
)
SELECT line_id, minutes, count(*) AS predictions, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM shown GROUP BY line_id, minutes
"""

WRITE_ARRIVALS_SQL = """
SELECT DISTINCT ON (line_id, station, predicted_time, actual_time, crowding, status_severity)
       series_name, line_id, station, predicted_time, actual_time, crowding, status_severity,
       time_diff, CAST(actual_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM arrival_log
"""

#: Kept repeats per (series, predicted time): the first, then the next at least an hour
#: after the last kept one, found step by step with a recursive query.
DEDUPE_ARRIVALS_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT series_name, predicted_time, epoch_us(actual_time) // 1000000 AS s
  FROM arrival_log
), kept(series_name, predicted_time, s) AS (
  SELECT series_name, predicted_time, min(s) FROM t GROUP BY series_name, predicted_time
  UNION ALL
  SELECT k.series_name, k.predicted_time,
         (SELECT min(t.s) FROM t WHERE t.series_name = k.series_name
            AND t.predicted_time IS NOT DISTINCT FROM k.predicted_time AND t.s >= k.s + 3600)
  FROM kept k WHERE k.s IS NOT NULL
)
SELECT DISTINCT ON (a.series_name, a.predicted_time, a.actual_time)
       a.series_name, a.predicted_time, a.actual_time, a.time_diff
FROM arrival_log a JOIN kept k
  ON a.series_name = k.series_name AND a.predicted_time IS NOT DISTINCT FROM k.predicted_time
 AND epoch_us(a.actual_time) // 1000000 = k.s
"""

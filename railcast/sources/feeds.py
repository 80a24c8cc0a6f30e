"""Parsers of landed JSON responses: arrivals, crowding, status and weather.

Each landed row carries a timestamp and a JSON ``body``.  Parsers return the
typed rows and a quarantine frame of rejected responses with a reason, so bad
responses are counted instead of silently turning into empty snapshots.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.times import parse_feed_time
from railcast.operators.stages import materialize

#: Fields of one arrival prediction that the pipeline reads.
PREDICTION_FIELDS = ("vehicleId string, naptanId string, stationName string, "
                     "towards string, timeToStation int, expectedArrival string")
PREDICTIONS_SCHEMA = f"array<struct<{PREDICTION_FIELDS}>>"
STATUS_SCHEMA = ("array<struct<id string, name string, "
                 "lineStatuses array<struct<statusSeverity int>>>>")
CROWDING_SCHEMA = "struct<percentageOfBaseline double>"

#: The two weather items the network's features use.
WEATHER_ITEMS = ("apparent_temperature", "precipitation")


class Parsed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def is_json_array(body: Column) -> Column:
    """True when the text is a JSON array (``[]`` included).

    ``from_json`` with an array schema turns an error object into one all-null
    element, so the shape is tested on the text first.
    """
    return F.coalesce(F.json_array_length(body).isNotNull(), F.lit(False))


def body_reason(body: Column) -> Column:
    return (F.when(body.isNull(), F.lit("null_body"))
            .when(~is_json_array(body), F.lit("not_array")))


def successful_polls(line_polls: DataFrame) -> Parsed:
    """Landed polls split by body shape.

    Copies of a poll share its poll_id.  Good polls keep their copies, which
    ``parse_line_polls`` removes; the narrow quarantine rows are de-duplicated
    here.
    """
    polls = line_polls.select("poll_id", "line_id", "poll_ts", "landed_at", "body")
    tagged = polls.withColumn("reason", body_reason(F.col("body")))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "poll_id", "line_id", "poll_ts", "landed_at", "reason").dropDuplicates(["poll_id"])
    return Parsed(good, bad)


def parse_line_polls(line_polls: DataFrame) -> Parsed:
    """Predictions of every successful poll, each (poll_id, pos) once, and the quarantine.

    Few polls have copies.  Their ids are found first, so that only their
    predictions are shuffled to drop the repeated ones.
    """
    polls = successful_polls(line_polls)
    copied = materialize(line_polls.groupBy(F.col("poll_id").alias("_copied")).count().filter("count > 1").select("_copied"))
    has_copies = polls.rows["poll_id"].eqNullSafe(copied["_copied"])
    once = explode_predictions(polls.rows.join(copied, has_copies, "left_anti"))
    again = explode_predictions(polls.rows.join(copied, has_copies, "left_semi"))
    return Parsed(once.unionByName(again.dropDuplicates(["poll_id", "pos"])), polls.quarantine)


def explode_predictions(polls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per prediction of each successful poll, array position kept.

    An empty poll gives one row with ``pos`` and every prediction column null,
    so downstream operators still see the poll as an absence of all vehicles.
    """
    parsed = polls.select("poll_id", "line_id", "poll_ts", *keep,
                          F.from_json("body", PREDICTIONS_SCHEMA).alias("arr"))
    exploded = parsed.select("poll_id", "line_id", "poll_ts", *keep,
                             F.posexplode_outer("arr").alias("pos", "p"))
    return exploded.select(
        "poll_id", "line_id", "poll_ts", *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("p.vehicleId").alias("vehicle_id"),
        F.col("p.naptanId").alias("stop_id"),
        F.col("p.stationName").alias("station"),
        F.col("p.towards").alias("towards"),
        F.col("p.timeToStation").alias("time_to_station"),
        parse_feed_time(F.col("p.expectedArrival")).alias("expected_arrival"),
    )


def line_predictions(line_polls: DataFrame) -> Parsed:
    """Landed line polls to one row per prediction; non-array bodies quarantined."""
    return parse_line_polls(line_polls)


def crowding_readings(crowding_polls: DataFrame) -> Parsed:
    """Share-of-baseline crowding per stop and reading, unscaled."""
    parsed = crowding_polls.select(
        "reading_id", "stop_id", "observed_at",
        F.when(F.ltrim("body").startswith("{"),
               F.from_json("body", CROWDING_SCHEMA)).alias("b"),
        F.col("body"))
    value = F.col("b.percentageOfBaseline")
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(F.col("b").isNull(), F.lit("not_object"))
              .when(value.isNull(), F.lit("no_value")))
    tagged = parsed.withColumn("reason", reason)
    rows = tagged.filter(F.col("reason").isNull()).select(
        "reading_id", "stop_id", "observed_at", value.alias("crowding"))
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "reading_id", "stop_id", "observed_at", "reason")
    return Parsed(rows, bad)


def status_reports(status_polls: DataFrame) -> Parsed:
    """Network status snapshots unnested to (snapshot, line, report)."""
    tagged = status_polls.select("snapshot_id", "observed_at", "body").withColumn(
        "reason", body_reason(F.col("body")))
    good = tagged.filter(F.col("reason").isNull())
    lines = good.select("snapshot_id", "observed_at",
                        F.explode(F.from_json("body", STATUS_SCHEMA)).alias("l"))
    reports = lines.select(
        "snapshot_id", "observed_at", F.col("l.id").alias("line_id"),
        F.posexplode_outer("l.lineStatuses").alias("report_pos", "s"))
    rows = reports.select(
        "snapshot_id", "observed_at", "line_id",
        F.col("report_pos").cast("int").alias("report_pos"),
        F.col("s.statusSeverity").alias("status_severity"))
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "snapshot_id", "observed_at", "reason")
    return Parsed(rows, bad)


def weather_readings(weather_polls: DataFrame,
                     items: tuple[str, ...] = WEATHER_ITEMS) -> Parsed:
    """Current value of a known weather item per landed response."""
    known = F.col("item").isin(*items)
    value_text = None
    for item in items:
        branch = F.get_json_object("body", f"$.current.{item}")
        value_text = (F.when(F.col("item") == item, branch) if value_text is None
                      else value_text.when(F.col("item") == item, branch))
    value = F.when(value_text.rlike(r"^-?\d+(\.\d+)?([eE][-+]?\d+)?$"),
                   value_text.cast("double"))
    tagged = weather_polls.select("observed_at", "item", value.alias("value")).withColumn(
        "reason", F.when(~known | F.col("item").isNull(), F.lit("unknown_item"))
        .when(F.col("value").isNull(), F.lit("fetch_failed")))
    rows = tagged.filter(F.col("reason").isNull()).select("observed_at", "item", "value")
    bad = tagged.filter(F.col("reason").isNotNull()).select("observed_at", "item", "reason")
    return Parsed(rows, bad)

"""Shared inputs of the plans: parsed feeds, poll index and dimensions."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from railcast.operators import context, network, tracking
from railcast.operators.stages import materialize
from railcast.sources import feeds
from railcast.sources.tables import Tables

#: The time that the live feeds cover.
LIVE_START = dt.datetime(2024, 3, 29, tzinfo=dt.timezone.utc)
LIVE_END = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)


class Feed(NamedTuple):
    polls: DataFrame
    quarantine: DataFrame
    predictions: DataFrame
    index: DataFrame


def line_feed(spark: SparkSession, folder: str) -> Feed:
    """Successful polls, their predictions (materialized) and the poll index."""
    t = Tables(spark, folder)
    polls = feeds.successful_polls(t.line_polls)
    parsed = feeds.parse_line_polls(t.line_polls)
    predictions = materialize(parsed.rows)
    index = tracking.poll_index(predictions)
    return Feed(polls.rows, parsed.quarantine, predictions, index)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_catalog(Tables(spark, folder).stop_points)


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    return network.line_station_pairs(Tables(spark, folder).stop_points)


def crowding(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.crowding_readings(Tables(spark, folder).crowding_polls).rows


def severity(spark: SparkSession, folder: str) -> DataFrame:
    return context.line_severity(feeds.status_reports(Tables(spark, folder).status_polls).rows)


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.weather_readings(Tables(spark, folder).weather_polls).rows

"""Serving plans: live features, delay predictions and station boards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators import board, model, network
from railcast.plans import common
from railcast.plans.common import LIVE_END, LIVE_START
from railcast.plans.train import save_default_model
from railcast.sources.tables import Tables


def live_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    feats = board.live_features(t.board_requests, common.catalog(spark, folder),
                                common.pairs(spark, folder), t.station_places,
                                common.crowding(spark, folder), common.severity(spark, folder),
                                common.weather(spark, folder))
    return feats.select("request_id", *board.FEATURE_COLUMNS)


#: Models that this process has saved, by application and table folder.
_SAVED: dict[tuple[str, str], str] = {}


def _model(spark: SparkSession, folder: str, model_path: str | None):
    """The given model, or one that is trained for the folder once and then only loaded."""
    key = (spark.sparkContext.applicationId, folder)
    if not model_path and key not in _SAVED:
        _SAVED[key] = save_default_model(spark, folder)
    return model.load_model(model_path or _SAVED[key])


def predict_delay(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Raw score and whole-second delay for every live feature row."""
    scored = model.predict_delay(_model(spark, folder, model_path), live_features(spark, folder))
    return scored.select("request_id", "line", "raw", "delay")


def latest_poll_time(index: DataFrame):
    """Time of the most recent successful poll in a poll index (one scalar)."""
    return index.agg(F.max("poll_ts")).first()[0]


def _boards_at(spark: SparkSession, folder: str, feed: common.Feed, instants: Column,
               model_path: str | None) -> DataFrame:
    """Board of every catalogued station at every element of ``instants``."""
    t = Tables(spark, folder)
    pairs = common.pairs(spark, folder)
    stations = board.station_instants(common.catalog(spark, folder), instants)
    feats = board.station_features_at(stations, pairs, t.station_places, common.crowding(spark, folder),
                                      common.severity(spark, folder), common.weather(spark, folder))
    return board.station_boards(
        stations, pairs, network.network_membership(pairs), feed.index,
        board.station_predictions(feed.predictions, t.stop_points), t.stop_points,
        feats, _model(spark, folder, model_path))


def station_board(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                  model_path: str | None = None) -> DataFrame:
    """Every station's board at ``as_of`` (default: the latest successful poll)."""
    feed = common.line_feed(spark, folder)
    instant = F.lit(as_of or latest_poll_time(feed.index)).cast("timestamp")
    return _boards_at(spark, folder, feed, F.array(instant), model_path).drop("as_of")


def station_board_history(spark: SparkSession, folder: str, start: dt.datetime = LIVE_START,
                          end: dt.datetime = LIVE_END, model_path: str | None = None) -> DataFrame:
    """Every station's board at each hour from ``start`` up to, not including, ``end``."""
    hours = range(-((start - end) // dt.timedelta(hours=1)))
    instants = F.array(*[F.lit(start + dt.timedelta(hours=h)) for h in hours])
    return _boards_at(spark, folder, common.line_feed(spark, folder), instants, model_path)


def serve_station_boards(spark: SparkSession, folder: str,
                         model_path: str | None = None) -> DataFrame:
    """Serve job: one board per request, computed as of its request time."""
    t = Tables(spark, folder)
    feed = common.line_feed(spark, folder)
    cat, pairs = common.catalog(spark, folder), common.pairs(spark, folder)
    loaded = _model(spark, folder, model_path)
    feats = board.live_features(t.board_requests, cat, pairs, t.station_places,
                                common.crowding(spark, folder), common.severity(spark, folder),
                                common.weather(spark, folder))
    return board.serve_requests(
        t.board_requests, cat, pairs, network.network_membership(pairs), feed.index,
        board.station_predictions(feed.predictions, t.stop_points), t.stop_points, feats, loaded)

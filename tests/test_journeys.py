"""Journeys and disruptions over small made-up feeds."""

from __future__ import annotations

import json

from railcast.operators import tracking
from railcast.sources import feeds
from tests.feedgen import POLL_DDL, at, poll_rows


def test_legs_need_unbroken_presence(spark):
    # Vehicle 8 is missed once between its stations, so only 7 gives legs.
    polls = {0: [("7", "X", 20), ("7", "Y", 40), ("8", "X", 20)], 30: [("7", "Y", 40)], 60: [("8", "Y", 80)],
             150: [("7", "Z", 200), ("8", "Y", 160)], 300: []}
    polls[60].append(("7", "Y", 140))
    preds = feeds.explode_predictions(feeds.successful_polls(spark.createDataFrame(poll_rows(polls), POLL_DDL)).rows)
    found = tracking.legs(preds, tracking.poll_index(preds)).collect()
    assert sorted((r.from_station, r.to_station, r.seconds) for r in found) == [("X", "Y", 120), ("Y", "Z", 150)]

"""Builders of small landed line-poll tables for tests (all values made up)."""

from __future__ import annotations

import datetime as dt
import json

BASE = dt.datetime(2024, 3, 29, tzinfo=dt.timezone.utc)
POLL_DDL = ("poll_id long, line_id string, poll_ts timestamp, landed_at timestamp, "
            "http_status int, body string")


def iso(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def at(seconds: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def poll_rows(polls: dict[int, list[tuple]], line: str = "l1", first_id: int = 0) -> list[tuple]:
    """polls: poll second -> [(vehicle, station, predicted second)] in payload order.

    A value of None makes an unsuccessful poll (an error object).
    """
    rows = []
    for i, (t, items) in enumerate(sorted(polls.items())):
        if items is None:
            body = json.dumps({"message": "made-up outage"})
        else:
            body = json.dumps([{"vehicleId": v, "stationName": s, "naptanId": f"N{s}",
                                "towards": "T", "timeToStation": e - t,
                                "expectedArrival": iso(e)} for v, s, e in items])
        rows.append((first_id + i, line, at(t), at(t), 200 if items is not None else 500, body))
    return rows


def sequential_hold(polls: dict[int, list[tuple]], cancel: int = 600) -> list[tuple]:
    """Plain sequential model of the hold policy: (vehicle, station, pred, actual)."""
    tracked, out = {}, []
    for t, items in sorted(polls.items()):
        if items is None:
            continue
        present = {}
        for v, s, e in items:
            present.setdefault(v, (s, e))
        for v, (s, e) in present.items():
            tracked.setdefault(v, (s, e))
        for v in list(tracked):
            if v not in present:
                s, e = tracked[v]
                if t - e > -cancel:
                    out.append((v, s, e, t))
                    del tracked[v]
    return sorted(out)


def sequential_drop(polls: dict[int, list[tuple]], cancel: int = 600) -> list[tuple]:
    """Plain sequential model of the drop policy keyed by (station, vehicle)."""
    tracked, out = {}, []
    for t, items in sorted(polls.items()):
        if items is None:
            continue
        present = {}
        for v, s, e in items:
            present.setdefault((s, v), e)
        for k, e in present.items():
            tracked.setdefault(k, e)
        for k in list(tracked):
            if k not in present:
                e = tracked.pop(k)
                if t - e > -cancel:
                    out.append((k[1], k[0], e, t))
    return sorted(out)

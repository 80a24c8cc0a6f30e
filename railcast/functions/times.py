"""UTC time arithmetic that does not depend on the session time zone.

Calendar fields are derived from whole epoch seconds so that the same
instant gives the same slot, weekday and hour on any cluster setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Accepted text forms of timestamps in the landed data.
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
WEATHER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (fractions dropped)."""
    return F.unix_seconds(ts)


def from_epoch_seconds(secs: Column) -> Column:
    return F.timestamp_seconds(secs)


def parse_feed_time(text: Column) -> Column:
    """'2024-03-29T12:34:56Z', optionally with a fraction, as a UTC instant.

    The fraction is dropped, not rounded.  Text in any other form is null.
    """
    head = F.substring(text, 1, 19)
    parsed = F.try_to_timestamp(F.concat(head, F.lit("Z")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(FEED_TIME_PATTERN), parsed)


def parse_weather_time(text: Column) -> Column:
    """'2024-03-29T12:00' read as UTC."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                F.lit("yyyy-MM-dd'T'HH:mmX"))
    return F.when(text.rlike(WEATHER_TIME_PATTERN), parsed)


def floor_to_hour(ts: Column) -> Column:
    secs = epoch_seconds(ts)
    return from_epoch_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def time_slot(ts: Column) -> Column:
    """Time of day floored to 30 minutes, as 'HH:MM:00' (48 values)."""
    of_day = F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY))
    hour = F.floor(of_day / 3600).cast("int")
    half = (F.floor(F.pmod(of_day, F.lit(3600)) / 1800) * 30).cast("int")
    return F.format_string("%02d:%02d:00", hour, half)


def iso_weekday(ts: Column) -> Column:
    """ISO weekday of the UTC date: Monday 1 to Sunday 7."""
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY)
    # 1970-01-01 was a Thursday (ISO day 4).
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")

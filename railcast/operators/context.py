"""Context of an arrival: crowding at the stop and severity of the line.

Context readings are joined "as of" the event: the latest reading at or
before it.  The as-of join is bucketed by half hour, so the hub stop or a busy
line does not concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.times import epoch_seconds
from railcast.operators.asof import asof_join
from railcast.operators.stages import materialize

#: Width of the time buckets that spread a busy key over many tasks.
MICROS_PER_BUCKET = 1_800_000_000
#: Refresh periods of the sample-and-hold context, in seconds.
CROWDING_REFRESH_SECONDS = 45
SEVERITY_REFRESH_SECONDS = 75


def line_severity(reports: DataFrame) -> DataFrame:
    """Plain mean of each line's severities in each snapshot; null if none."""
    return reports.groupBy("snapshot_id", "observed_at", "line_id").agg(
        F.avg("status_severity").alias("mean_severity"),
        F.count("status_severity").cast("int").alias("reports"))


def next_trains(predictions: DataFrame) -> DataFrame:
    """Soonest prediction per (line, poll, station, towards)."""
    rows = predictions.filter(F.col("pos").isNotNull())
    return rows.groupBy("line_id", "poll_ts", "station", "towards").agg(
        F.min("time_to_station").alias("time_to_station"))


def attach_crowding(events: DataFrame, readings: DataFrame, at: str,
                    stop_col: str = "stop_id", name: str = "crowding") -> DataFrame:
    """Latest crowding reading of the event's stop at or before ``at``."""
    right = readings.select(F.col("stop_id").alias(stop_col),
                            F.unix_micros("observed_at").alias("_obs"),
                            "reading_id", F.col("crowding").alias(name))
    return asof_join(events.withColumn("_at", F.unix_micros(at)), right, on=[stop_col],
                     left_time="_at", right_time="_obs", columns=[name],
                     tiebreak=["reading_id"], bucket_width=MICROS_PER_BUCKET).drop("_at")


def attach_severity(events: DataFrame, severity: DataFrame, at: str,
                    line_col: str = "line_id", name: str = "status_severity",
                    reported: bool = True) -> DataFrame:
    """Mean severity of the line in the latest snapshot at or before ``at`` listing it.

    With ``reported`` a snapshot that lists the line without any report is passed
    over; else it gives null.
    """
    right = (severity.filter(F.col("mean_severity").isNotNull() | F.lit(not reported))
             .select(F.col("line_id").alias(line_col),
                     F.unix_micros("observed_at").alias("_obs"),
                     "snapshot_id", F.col("mean_severity").alias(name)))
    return asof_join(events.withColumn("_at", F.unix_micros(at)), right, on=[line_col],
                     left_time="_at", right_time="_obs", columns=[name],
                     tiebreak=["snapshot_id"], bucket_width=MICROS_PER_BUCKET).drop("_at")


def enrich_context(arrivals: DataFrame, crowding: DataFrame, severity: DataFrame) -> DataFrame:
    """Crowding of the arrival's stop and severity of its line at actual_time."""
    with_crowding = attach_crowding(arrivals, crowding, "actual_time")
    return attach_severity(with_crowding, severity, "actual_time")


class Holder:
    """The sample-and-hold rule over rows that are sorted by key and time.

    The first time of a key refreshes, and then the first one a period or more
    after the last refresh.  Only the current key's last refreshes are kept.
    """

    def __init__(self, periods: Sequence[int]):
        self.periods, self.key, self.last = periods, None, []

    def refreshes(self, key: tuple, time: int) -> list[int]:
        """For each period, the last refresh at or before this row."""
        if key != self.key:
            self.key, self.last = key, [time] * len(self.periods)
        else:
            self.last = [time if time - last >= period else last for last, period in zip(self.last, self.periods)]
        return self.last


def refresh_instants(polls: DataFrame, key: list[str], periods: dict[str, int]) -> DataFrame:
    """Give each distinct poll second of a key (``_secs``) the time of its last refresh.

    There is one column per period.  The rule is sequential within a key, so a
    key's poll times are read in order by one task, which keeps none of them.
    """
    times = polls.select(*key, epoch_seconds(F.col("poll_ts")).alias("_secs")).distinct()
    ordered = times.repartition(*key).sortWithinPartitions(*key, "_secs")

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holder = Holder(list(periods.values()))
        for batch in batches:
            *keys, secs = (column.to_pylist() for column in batch.columns)
            held = [holder.refreshes(row, t) for row, t in zip(zip(*keys), secs)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([h[i] for h in held], pa.int64()) for i in range(len(periods)))],
                [*batch.schema.names, *periods])

    kinds = ", ".join(f"{name} {kind}" for name, kind in times.dtypes)
    return ordered.mapInArrow(hold, f"{kinds}, " + ", ".join(f"{name} long" for name in periods))


def throttled_context(station_polls: DataFrame, crowding: DataFrame, severity: DataFrame,
                      crowding_period: int = CROWDING_REFRESH_SECONDS,
                      severity_period: int = SEVERITY_REFRESH_SECONDS) -> DataFrame:
    """Context held per (line, stop) poll, refreshed on separate periods.

    ``station_polls`` holds distinct (line_id, stop_id, poll_ts).
    """
    key = ["line_id", "stop_id"]
    polls = materialize(station_polls.select(*key, "poll_ts").distinct())
    held = materialize(refresh_instants(polls, key, {"crowd_at": crowding_period, "sev_at": severity_period}))
    staged = polls.withColumn("_secs", epoch_seconds(F.col("poll_ts"))).join(held, [*key, "_secs"])
    crowd_at = held.select(*key, F.col("crowd_at")).distinct().withColumn(
        "_t", F.timestamp_seconds("crowd_at"))
    crowd_at = attach_crowding(crowd_at, crowding, "_t").drop("_t")
    sev_at = held.select("line_id", F.col("sev_at")).distinct().withColumn(
        "_t", F.timestamp_seconds("sev_at"))
    sev_at = attach_severity(sev_at, severity, "_t").drop("_t")
    return (staged.join(crowd_at, [*key, "crowd_at"], "left")
            .join(sev_at, ["line_id", "sev_at"], "left")
            .select(*key, "poll_ts", "crowding", "status_severity",
                    (F.col("crowd_at") == F.col("_secs")).alias("crowding_refreshed"),
                    (F.col("sev_at") == F.col("_secs")).alias("severity_refreshed")))

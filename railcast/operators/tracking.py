"""Vehicle tracking over successive polls of a line's prediction feed.

A vehicle is tracked from the poll where it first appears, with the station
and expected arrival of its first row in payload order.  When it is missing
from a later successful poll it is taken to have arrived; the delay is the
poll time minus the frozen prediction.

Batch design, all built-in Spark operators:

1. Successful polls get a per-line sequence number (``poll_seq``), chunked
   by day, so absence is "no row at seq s".
2. Presence rows (key, seq) become runs by one window per key and chunk of
   polls, so a busy vehicle is spread over many tasks.  Runs at the edges of
   chunks are then put together.
3. Hold policy: each run, taken as the start of an episode, closes at the
   first absent poll at or after ``x = max(first poll after predicted - 600 s,
   run end + 1)``.  A run j surely starts an episode when every earlier run's
   ``x`` is below j's first poll, which splits each vehicle's history into
   short independent segments; the exact sequential rule (an ``aggregate``
   fold) then runs per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.times import SECONDS_PER_DAY, epoch_seconds
from railcast.operators.asof import asof_join
from railcast.operators.ordering import number_rows, running_max
from railcast.operators.stages import materialize

#: A prediction at least this many seconds ahead of the poll that misses the
#: vehicle is taken as a cancellation rather than an arrival.
CANCEL_SECONDS = 600
#: Sequence-number span of one chunk when ordering runs of a key.
RUN_CHUNK = 4096
#: Sentinel close position for episodes that can never close.
NEVER = 1 << 62


def poll_index(polls: DataFrame) -> DataFrame:
    """Successful polls numbered 1..n per line in (poll_ts, poll_id) order."""
    idx = polls.select("line_id", "poll_id", "poll_ts").distinct()
    day = F.floor(epoch_seconds(F.col("poll_ts")) / SECONDS_PER_DAY)
    return materialize(number_rows(idx, by=["line_id"], chunk=day,
                                   order=["poll_ts", "poll_id"], name="poll_seq"))


def _first_known(name: str, order: str) -> Column:
    return F.min_by(name, F.when(F.col(name).isNotNull(), F.col(order))).alias(name)


def presence(predictions: DataFrame, index: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per (key, poll) holding the vehicle, with its first row's values and first known ``towards``.

    Rows are dealt by key and chunk of polls (``_chunk``), which is also how
    ``presence_runs`` reads them, so they are shuffled once for both.
    """
    rows = predictions.filter(F.col("vehicle_id").isNotNull()).drop("poll_ts", "time_to_station")
    idx = index.select("line_id", "poll_id", "poll_seq", "poll_ts", F.floor(F.col("poll_seq") / RUN_CHUNK).alias("_chunk"))
    dealt = rows.join(idx, ["line_id", "poll_id"]).drop("poll_id").repartition(*key, "_chunk")
    return dealt.groupBy(*key, "_chunk", "poll_seq", "poll_ts").agg(F.min_by(
        F.struct("station", "stop_id", "expected_arrival"), "pos").alias("first"),
        _first_known("towards", "pos"))


def presence_runs(present: DataFrame, key: Sequence[str]) -> DataFrame:
    """Maximal runs of consecutive polls holding each key.

    Columns: key, first_seq, last_seq, first_poll_ts, last_poll_ts, first, towards.
    Within a chunk of polls, a run is where sequence number and row number rise
    together.  Only runs at the edge of a chunk, two at most, can go on in the
    next one, and are put together there.
    """
    key = list(key)

    def merged(rows: DataFrame, *group: str) -> DataFrame:
        return rows.groupBy(*key, *group).agg(
            F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
            F.min("first_poll_ts").alias("first_poll_ts"), F.max("last_poll_ts").alias("last_poll_ts"),
            F.min_by("first", "first_seq").alias("first"), _first_known("towards", "first_seq")).drop(*group)

    seq = F.col("poll_seq")
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy("poll_seq")
    rows = present.withColumn("_run", seq - F.row_number().over(in_chunk))
    runs = materialize(merged(rows.select(
        *key, "_chunk", "_run", seq.alias("first_seq"), seq.alias("last_seq"), F.col("poll_ts").alias("first_poll_ts"),
        F.col("poll_ts").alias("last_poll_ts"), "first", "towards"), "_chunk", "_run"))
    edge = (F.col("first_seq") % RUN_CHUNK == 0) | ((F.col("last_seq") + 1) % RUN_CHUNK == 0)
    in_order = Window.partitionBy(*key).orderBy("first_seq")
    begins = F.when(F.lag("last_seq").over(in_order) == F.col("first_seq") - 1, 0).otherwise(1)
    stitched = runs.filter(edge).withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order))
    return runs.filter(~edge).unionByName(merged(stitched.drop("_begins"), "_run"))


def first_predictions(predictions: DataFrame, index: DataFrame) -> DataFrame:
    """Per presence run of (line, vehicle): the prediction frozen at its start."""
    runs = presence_runs(presence(predictions, index, ["line_id", "vehicle_id"]),
                         ["line_id", "vehicle_id"])
    return runs.select(
        "line_id", "vehicle_id", "first_poll_ts", "last_poll_ts",
        (F.col("last_seq") - F.col("first_seq") + 1).cast("int").alias("polls"),
        F.col("first.station").alias("station"), F.col("first.stop_id").alias("stop_id"),
        F.col("first.expected_arrival").alias("expected_arrival"))


def snapshot_changes(predictions: DataFrame, index: DataFrame) -> DataFrame:
    """Vehicles appearing in, or vanishing from, each successful poll."""
    key = ["line_id", "vehicle_id"]
    runs = presence_runs(presence(predictions, index, key), key)
    appeared = runs.select("line_id", F.col("first_poll_ts").alias("poll_ts"),
                           "vehicle_id", F.lit("appeared").alias("change"))
    ends = runs.select("line_id", "vehicle_id", (F.col("last_seq") + 1).alias("poll_seq"))
    idx = index.select("line_id", "poll_seq", "poll_ts")
    vanished = ends.join(idx, ["line_id", "poll_seq"]).select(
        "line_id", "poll_ts", "vehicle_id", F.lit("vanished").alias("change"))
    return appeared.unionByName(vanished)


def _episode(station: Column, stop_id: Column, expected: Column, close: Column) -> Column:
    return F.struct(station.alias("station"), stop_id.alias("stop_id"),
                    expected.alias("expected_arrival"), close.alias("close_seq"))


def hold_episodes(runs: DataFrame, index: DataFrame,
                  cancel_seconds: int = CANCEL_SECONDS) -> DataFrame:
    """Episodes of the hold policy: (line, vehicle, prediction, close_seq)."""
    key = ["line_id", "vehicle_id"]
    idx_secs = index.select("line_id", "poll_seq",
                            epoch_seconds(F.col("poll_ts")).alias("poll_secs"))
    threshold = epoch_seconds(F.col("first.expected_arrival")) - cancel_seconds
    with_t = runs.withColumn("_threshold", threshold)
    # First poll of the line whose time passes the cancellation threshold.
    q = asof_join(with_t, idx_secs.withColumnRenamed("poll_seq", "_q"), on=["line_id"],
                  left_time="_threshold", right_time="poll_secs", columns=["_q"],
                  direction="forward", inclusive=False, bucket_width=SECONDS_PER_DAY)
    x = (F.when(F.col("_q").isNull() | F.col("_threshold").isNull(), F.lit(NEVER))
         .otherwise(F.greatest(F.col("_q"), F.col("last_seq") + 1)))
    runs_x = materialize(q.withColumn("x", x.cast("long")).drop("_q", "_threshold"))
    chunk = F.floor(F.col("first_seq") / RUN_CHUNK)
    marked = running_max(runs_x, key, chunk, ["first_seq"], "x", "_prev_x", inclusive=False)
    marked = materialize(marked).withColumn(
        "_start", F.when(F.col("_prev_x").isNull() | (F.col("_prev_x") < F.col("first_seq")),
                         F.col("first_seq")))
    segmented = running_max(marked, key, chunk, ["first_seq"], "_start", "segment")

    run_struct = F.struct(F.col("first_seq").alias("f"), F.col("last_seq").alias("l"),
                          F.col("x"), F.col("first.station").alias("station"),
                          F.col("first.stop_id").alias("stop_id"),
                          F.col("first.expected_arrival").alias("e"))
    grouped = segmented.groupBy(*key, "segment").agg(
        F.array_sort(F.collect_list(run_struct)).alias("runs"))

    head = F.col("runs")[0]
    empty = F.filter(F.array(_episode(head["station"], head["stop_id"], head["e"], head["x"])),
                     lambda _: F.lit(False))
    init = F.struct(head["x"].alias("cx"),
                    F.struct(head["station"].alias("station"), head["stop_id"].alias("stop_id"),
                             head["e"].alias("e")).alias("cur"),
                    empty.alias("out"))

    def step(acc: Column, r: Column) -> Column:
        emit = acc["cx"] < r["f"]
        closed = _episode(acc["cur"]["station"], acc["cur"]["stop_id"], acc["cur"]["e"],
                          acc["cx"])
        out = F.when(emit, F.array_append(acc["out"], closed)).otherwise(acc["out"])
        cx = F.when(emit, r["x"]).otherwise(F.greatest(acc["cx"], r["l"] + 1))
        cur = F.when(emit, F.struct(r["station"].alias("station"),
                                    r["stop_id"].alias("stop_id"),
                                    r["e"].alias("e"))).otherwise(acc["cur"])
        return F.struct(cx.alias("cx"), cur.alias("cur"), out.alias("out"))

    def finish(acc: Column) -> Column:
        return F.array_append(acc["out"], _episode(acc["cur"]["station"], acc["cur"]["stop_id"],
                                                   acc["cur"]["e"], acc["cx"]))

    folded = grouped.select(*key, F.explode(F.aggregate(
        F.slice("runs", 2, F.size("runs")), init, step, finish)).alias("ep"))
    return folded.select(*key, "ep.station", "ep.stop_id", "ep.expected_arrival",
                         "ep.close_seq")


def _close(episodes: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the closing poll's time; episodes still open at the end drop out."""
    idx = index.select("line_id", F.col("poll_seq").alias("close_seq"),
                       F.col("poll_ts").alias("actual_time"))
    closed = episodes.join(idx, ["line_id", "close_seq"])
    delay = epoch_seconds(F.col("actual_time")) - epoch_seconds(F.col("expected_arrival"))
    return closed.withColumn("delay", delay.cast("long")).drop("close_seq")


def detect_arrivals(predictions: DataFrame, index: DataFrame,
                    cancel_seconds: int = CANCEL_SECONDS) -> DataFrame:
    """Hold policy, key (line, vehicle): arrivals with delay > -cancel_seconds."""
    key = ["line_id", "vehicle_id"]
    runs = presence_runs(presence(predictions, index, key), key)
    arrivals = _close(hold_episodes(runs, index, cancel_seconds), index)
    return arrivals.select("line_id", "vehicle_id", "station", "stop_id",
                           F.col("expected_arrival").alias("predicted_time"),
                           "actual_time", "delay")


def detect_station_arrivals(predictions: DataFrame, index: DataFrame,
                            cancel_seconds: int = CANCEL_SECONDS) -> DataFrame:
    """Drop policy, key (line, station, vehicle): forget at the first absence."""
    key = ["line_id", "station", "vehicle_id"]
    runs = presence_runs(presence(predictions, index, key), key)
    episodes = runs.select("line_id", "station", "vehicle_id",
                           F.col("first.stop_id").alias("stop_id"),
                           F.col("first.expected_arrival").alias("expected_arrival"), "towards",
                           (F.col("last_seq") + 1).alias("close_seq"))
    arrivals = _close(episodes, index).filter(F.col("delay") > -cancel_seconds)
    return arrivals.select("line_id", "station", "vehicle_id", "stop_id",
                           F.col("expected_arrival").alias("predicted_time"),
                           "actual_time", "delay", "towards")


def legs(predictions: DataFrame, index: DataFrame) -> DataFrame:
    """Neighbouring arrivals of a vehicle at two stations, with no poll in between that misses it.

    Returns line_id, from_station, to_station and seconds.  Arrivals at the same
    time give no leg, since their order is unknown.
    """
    key = ["line_id", "vehicle_id"]
    polls = index.groupBy("line_id", "poll_ts").agg(F.min("poll_seq").alias("seq")).withColumnRenamed("poll_ts", "actual_time")
    stops = (detect_station_arrivals(predictions, index).groupBy(*key, "actual_time")
             .agg(F.count(F.lit(1)).alias("n"), F.first("station").alias("station")).join(polls, ["line_id", "actual_time"]))
    in_order = Window.partitionBy(*key).orderBy("actual_time")
    then = lambda name: F.lead(name).over(in_order).alias(f"next_{name}")
    pairs = stops.select(*key, "seq", "n", "station", "actual_time", *map(then, ("seq", "n", "station", "actual_time")))
    moved = pairs.filter("n = 1 and next_n = 1 and station <> next_station")
    # Whether a vehicle was listed at all takes none of the values it was listed with.
    listed = predictions.select("poll_id", "pos", *key, *[
        F.lit(None).cast(predictions.schema[name].dataType).alias(name)
        for name in ("station", "stop_id", "towards", "expected_arrival")])
    runs = presence_runs(presence(listed, index, key), key).withColumn("began", F.col("first_seq"))
    seen = asof_join(moved, runs, on=key, left_time="seq", right_time="began", columns=["last_seq"], bucket_width=RUN_CHUNK)
    return seen.filter(F.col("last_seq") >= F.col("next_seq") - 1).select(
        "line_id", F.col("station").alias("from_station"), F.col("next_station").alias("to_station"),
        (epoch_seconds(F.col("next_actual_time")) - epoch_seconds(F.col("actual_time"))).alias("seconds"))


def countdown_errors(predictions: DataFrame, index: DataFrame,
                     cancel_seconds: int = CANCEL_SECONDS) -> DataFrame:
    """Every prediction of a train that arrived, with its ``error`` in seconds.

    A prediction belongs to the arrival that ends its unbroken run of polls.  The
    error is positive when the train came later than announced.
    """
    key = ["line_id", "station", "vehicle_id"]
    runs = presence_runs(presence(predictions, index, key), key)
    ended = _close(runs.select(*key, "first_seq", "last_seq", F.col("first.expected_arrival").alias("expected_arrival"),
                               (F.col("last_seq") + 1).alias("close_seq")), index)
    arrived = ended.filter(F.col("delay") > -cancel_seconds).withColumn("run_start", F.col("first_seq"))
    shown = (predictions.filter("vehicle_id is not null and time_to_station is not null and expected_arrival is not null")
             .join(index.select("line_id", "poll_id", "poll_seq"), ["line_id", "poll_id"])
             .select(*key, "poll_seq", "time_to_station", "expected_arrival"))
    matched = asof_join(shown, arrived, on=key, left_time="poll_seq", right_time="run_start",
                        columns=["last_seq", "actual_time"], bucket_width=RUN_CHUNK)
    return matched.filter(F.col("poll_seq") <= F.col("last_seq")).withColumn(
        "error", epoch_seconds(F.col("actual_time")) - epoch_seconds(F.col("expected_arrival")))

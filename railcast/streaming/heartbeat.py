"""Heartbeat of the line feed: polls, failures and silent lines per period.

The stream only reduces each landed poll to a few bytes and appends them to a
log, so it keeps no state, a poll may land at any time, and a restart goes on
from the checkpoint.  Counts are made from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railcast.session import shared_dir
from railcast.sources.tables import Tables, table_path
from railcast.streaming.collector import POLL_SCHEMA

DEFAULT_PERIOD = "10 minutes"
LOG_SCHEMA = "poll_id long, line_id string, poll_ts timestamp, elements int"


def start_heartbeat(spark: SparkSession, landing: str, log: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append each poll that lands in ``landing`` to ``log``, with the size of its array.

    ``elements`` is null for a body that isn't a JSON array.  The default trigger
    reads what is there and stops.
    """
    polls = spark.readStream.schema(POLL_SCHEMA).parquet(landing).select(
        "poll_id", "line_id", "poll_ts", F.json_array_length("body").alias("elements"))
    return (polls.writeStream.format("parquet").option("path", log)
            .option("checkpointLocation", checkpoint).trigger(**trigger or {"availableNow": True}).start())


def summarize(log: DataFrame, lines: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Count the polls of each period, and name the ``lines`` (line_id) without a successful one.

    Copies of a poll share its poll_id and count once.  Periods without any poll
    have no row.
    """
    every = lines.agg(F.array_sort(F.collect_set("line_id"))).scalar()
    good = F.col("elements").isNotNull()
    return (log.dropDuplicates(["poll_id"]).groupBy(F.window("poll_ts", period).alias("w"))
            .agg(F.count(F.lit(1)).alias("polls"), F.count_if(~good).alias("failed"),
                 F.count_if(F.col("elements") == 0).alias("empty"),
                 F.collect_set(F.when(good, F.col("line_id"))).alias("heard"))
            .select(F.col("w.start").alias("period_start"), "polls", "failed", "empty",
                    F.array_except(every, "heard").alias("silent_lines")))


def feed_health(spark: SparkSession, folder: str, out: str | None = None,
                period: str = DEFAULT_PERIOD) -> DataFrame:
    """Heartbeat of the whole feed; with the same ``out``, a later call reads only new files."""
    out = out or shared_dir(spark, "heartbeat")
    # A file stream takes a folder or a pattern; the pattern also fits a table that is a single file.
    landing = table_path(folder, "line_poll[s]")
    start_heartbeat(spark, landing, f"{out}/log", f"{out}/checkpoint").awaitTermination()
    return summarize(spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log"),
                     Tables(spark, folder).stop_points, period)


FEED_HEALTH_SQL = """
WITH p AS (
  SELECT poll_id, any_value(line_id) AS line_id, any_value(time_bucket(INTERVAL 10 MINUTE, poll_ts)) AS period_start,
         any_value(CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
                        THEN json_array_length(body) END) AS elements
  FROM line_polls GROUP BY poll_id
), periods AS (
  SELECT period_start, count(*) AS polls, count(*) FILTER (elements IS NULL) AS failed,
         count(*) FILTER (elements = 0) AS empty
  FROM p GROUP BY period_start
), silent AS (
  SELECT period_start, list(line_id ORDER BY line_id) AS silent_lines
  FROM periods, (SELECT DISTINCT line_id FROM stop_points) l
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.period_start = periods.period_start AND p.line_id = l.line_id
                    AND p.elements IS NOT NULL)
  GROUP BY period_start
)
SELECT period_start, polls, failed, empty, coalesce(silent_lines, []) AS silent_lines
FROM periods LEFT JOIN silent USING (period_start)
"""

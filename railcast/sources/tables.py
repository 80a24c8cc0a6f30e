"""Access to a folder of landed tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of the metro network's landed feeds and stored history.
TABLE_NAMES = (
    "line_polls", "arrival_log", "stop_points", "station_places", "line_shapes",
    "crowding_polls", "status_polls", "weather_polls", "weather_hours",
    "board_requests",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters down."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).line_polls`` and so on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

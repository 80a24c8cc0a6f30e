"""railcast: metro arrival-delay analytics on Apache Spark.

The library turns landed arrival-prediction feeds into arrival events,
enriches them with crowding, line status, location, weather and calendar
features, builds reproducible training splits, trains delay regressors with
MLlib and answers station boards.  Every operator takes and returns Spark
DataFrames; the ``plans`` package wires them into jobs over a folder of tables.
"""

__version__ = "0.1.0"

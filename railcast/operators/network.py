"""Network dimensions: catalog, line/station pairs, membership and geometry.

Dimensions grow with the network, not with traffic.  They are built with
plain aggregations; ordinals come from chunked numbering (one chunk per line)
so no step needs a single-task window over the whole dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.names import canonical_station_name, line_ids
from railcast.operators.ordering import number_rows
from railcast.sources.feeds import WEATHER_ITEMS

#: Mode marking a metro stop in the stop list, and the metro network's name.
METRO_MODE = "tube"
METRO_NETWORK = "Underground"


def metro_stops(stop_points: DataFrame) -> DataFrame:
    """Stop rows whose modes contain the metro mode (bus-only stops dropped)."""
    return stop_points.filter(F.array_contains("modes", METRO_MODE))


def line_station_pairs(stop_points: DataFrame) -> DataFrame:
    """One (line, station) per metro stop row, numbered in response order."""
    stops = metro_stops(stop_points).select("line_id", "seq", "stop_id",
                                            F.col("common_name").alias("station"))
    numbered = number_rows(stops, by=[], chunk="line_id", order=["seq"], name="ordinal")
    return numbered.select("line_id", "station", F.col("ordinal").cast("int"),
                           "stop_id", "seq")


def station_catalog(stop_points: DataFrame) -> DataFrame:
    """Distinct metro station names: last stop id wins, first position kept."""
    stops = metro_stops(stop_points)
    position = F.struct("line_id", "seq")
    per_name = stops.groupBy(F.col("common_name").alias("station")).agg(
        F.max_by("stop_id", position).alias("stop_id"),
        F.min(position).alias("first"))
    numbered = number_rows(per_name, by=[], chunk=F.col("first.line_id"),
                           order=[F.col("first.seq")], name="ordinal")
    return numbered.select("station", "stop_id", F.col("ordinal").cast("int"))


def network_membership(pairs: DataFrame) -> DataFrame:
    """Lines serving each station and stations on each line, in first-seen order.

    Station members are capitalised line ids (``initcap``), line members are
    station names; both are distinct and ordered by their first pair ordinal.
    """
    by_station = (pairs.groupBy("station", F.initcap("line_id").alias("member"))
                  .agg(F.min("ordinal").alias("o"))
                  .groupBy("station")
                  .agg(F.sort_array(F.collect_list(F.struct("o", "member"))).alias("m"))
                  .select(F.lit("station").alias("kind"), F.col("station").alias("name"),
                          F.col("m.member").alias("members")))
    by_line = (pairs.groupBy("line_id", F.col("station").alias("member"))
               .agg(F.min("ordinal").alias("o"))
               .groupBy("line_id")
               .agg(F.sort_array(F.collect_list(F.struct("o", "member"))).alias("m"))
               .select(F.lit("line").alias("kind"), F.col("line_id").alias("name"),
                       F.col("m.member").alias("members")))
    return by_station.unionByName(by_line)


def station_lines(pairs: DataFrame) -> DataFrame:
    """(station, line_id, first ordinal): raw line ids serving each station."""
    return pairs.groupBy("station", "line_id").agg(F.min("ordinal").alias("line_order"))


def station_features(station_places: DataFrame, axis_order: str = "lat_lon") -> DataFrame:
    """Metro station points with name, lines served and zone.

    Points are [lat, lon] by default, as the map expects; ``axis_order='lon_lat'``
    gives GeoJSON order.
    """
    metro = station_places.filter(F.col("network") == METRO_NETWORK).distinct()
    point = (F.array("y", "x") if axis_order == "lat_lon" else F.array("x", "y"))
    return metro.select("name", point.cast("array<double>").alias("point"),
                        F.col("lines").alias("lines_served"), "zone")


def metro_display_names(station_places: DataFrame) -> DataFrame:
    """Distinct metro line display names listed in the location file."""
    names = (station_places.filter(F.col("network") == METRO_NETWORK)
             .select(F.explode(F.split("lines", ",")).alias("raw"))
             .select(F.trim("raw").alias("display_name")))
    return names.filter(F.col("display_name") != "").distinct()


def line_features(line_shapes: DataFrame, station_places: DataFrame) -> DataFrame:
    """Geometry features of metro lines only, rows unchanged."""
    head = F.trim(F.substring_index("name", "-", 1))
    keyed = line_shapes.withColumn("_head", head)
    names = metro_display_names(station_places)
    return (keyed.join(names, keyed["_head"] == names["display_name"], "left_semi")
            .drop("_head"))


def resolve_station_ids(requests: DataFrame, catalog: DataFrame,
                        overrides: dict[str, str] | None = None) -> DataFrame:
    """Canonicalise the clicked name and look up the catalog's stop id."""
    canon = requests.withColumn("canonical", canonical_station_name(F.col("station"), overrides))
    cat = catalog.select(F.col("station").alias("_cat_station"),
                         F.col("stop_id"), F.col("ordinal").alias("station_no"))
    return canon.join(cat, canon["canonical"] == cat["_cat_station"], "left").drop("_cat_station")


def answer_requests(requests: DataFrame, catalog: DataFrame,
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """Request-side validation: canonical name, stop id and reject reason."""
    resolved = resolve_station_ids(requests, catalog, overrides)
    reason = (F.when(F.col("station").isNull(), F.lit("null_station"))
              .when(F.col("stop_id").isNull(), F.lit("unknown_station")))
    return resolved.withColumn("reject_reason", reason)


def validate_values(requests: DataFrame, line_polls: DataFrame, weather_polls: DataFrame,
                    stop_points: DataFrame, catalog: DataFrame,
                    items: tuple[str, ...] = WEATHER_ITEMS) -> DataFrame:
    """Check stations, lines and weather items against their fixed sets."""
    def reason(kind: str, valid):
        return (F.when(F.col("value").isNull(), F.lit("null_value"))
                .when(valid, F.lit(None).cast("string"))
                .otherwise(F.lit(f"unknown_{kind}")))

    stations = resolve_station_ids(requests, catalog).select(
        F.lit("station").alias("kind"), F.col("request_id").alias("ref"),
        F.col("canonical").alias("value"), F.col("stop_id"))
    stations = stations.withColumn("reason", reason("station", F.col("stop_id").isNotNull())) \
        .drop("stop_id")

    known_lines = stop_points.select(F.col("line_id").alias("_known")).distinct()
    lines = line_polls.select(F.col("line_id").alias("value")).distinct()
    lines = (lines.join(known_lines, lines["value"] == known_lines["_known"], "left")
             .select(F.lit("line").alias("kind"), F.lit(None).cast("bigint").alias("ref"),
                     "value", reason("line", F.col("_known").isNotNull()).alias("reason")))

    weather = weather_polls.select(F.col("item").alias("value")).distinct().select(
        F.lit("item").alias("kind"), F.lit(None).cast("bigint").alias("ref"), "value",
        reason("item", F.col("value").isin(*items)).alias("reason"))
    return stations.unionByName(lines).unionByName(weather)


def display_line_ids(station_places: DataFrame) -> DataFrame:
    """Distinct non-empty ``lines`` texts with their lower-case line ids."""
    texts = station_places.select("lines").filter(
        F.col("lines").isNotNull() & (F.col("lines") != "")).distinct()
    return texts.select("lines", line_ids(F.col("lines")).alias("line_ids"))

"""Station and line name rules, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Suffix the feed and the catalog put after a metro station's short name.
STATION_SUFFIX = " Underground Station"
#: Alternative suffix a few feed names carry instead.
FEED_ALT_SUFFIX = "-Underground"

_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def series_name(line: Column, station: Column) -> Column:
    """Line id, '_', then the station with every space removed."""
    return F.concat(line, F.lit("_"), F.replace(station, F.lit(" "), F.lit("")))


def clean_station_name(station: Column) -> Column:
    """Short name: drop every 'Underground Station', trim, drop every '-Underground', trim."""
    first = F.trim(F.replace(station, F.lit("Underground Station"), F.lit("")))
    return F.trim(F.replace(first, F.lit(FEED_ALT_SUFFIX), F.lit("")))


def title_letter_runs(text: Column) -> Column:
    """Capitalise every maximal run of letters; other characters stay.

    Spark's ``initcap`` splits words on white space only, which would leave
    '(h&c line)' as '(h&c Line)'; here 'h' and 'c' are runs of their own.
    """
    tokens = F.regexp_extract_all(text, F.lit(_LETTER_RUNS), 1)
    titled = F.transform(tokens, lambda t: F.when(
        t.rlike(r"^\p{L}"),
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))
        .otherwise(t))
    return F.array_join(titled, "")


def canonical_station_name(short: Column,
                           overrides: Mapping[str, str] | None = None) -> Column:
    """Catalog name of a station as clicked on the map.

    Appends the suffix, capitalises letter runs, applies whole-name overrides,
    then lowers the first "'S" (the possessive that title-casing raised).
    """
    titled = title_letter_runs(F.concat(short, F.lit(STATION_SUFFIX)))
    if overrides:
        lookup = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        titled = F.coalesce(F.element_at(lookup, titled), titled)
    pos = F.instr(titled, "'S")
    fixed = F.when(pos > 0, F.overlay(titled, F.lit("'s"), pos, F.lit(2))).otherwise(titled)
    return F.when(short.isNotNull(), fixed)


def line_ids(display_names: Column) -> Column:
    """'Kestrel, Harbour & Quay' -> ['kestrel', 'harbour-quay'] (order and repeats kept)."""
    dashed = F.regexp_replace(display_names, r"(?<=\S) & (?=\S)", "-")
    return F.transform(F.split(dashed, ", "), lambda s: F.lower(s))


def delay_label(delay: Column) -> Column:
    """'early' for any negative delay, else 'M minutes and S seconds late'."""
    minutes = F.floor(delay / 60).cast("long")
    seconds = F.pmod(delay, F.lit(60)).cast("long")
    unit = F.when(minutes == 1, F.lit("minute")).otherwise(F.lit("minutes"))
    late = F.format_string("%d %s and %d seconds late", minutes, unit, seconds)
    return F.when(delay.isNull(), F.lit(None)).when(delay < 0, F.lit("early")).otherwise(late)


def truncate_seconds(value: Column) -> Column:
    """Whole seconds toward zero (-0.9 -> 0, 59.9 -> 59)."""
    return F.when(value.isNotNull(), F.signum(value) * F.floor(F.abs(value))).cast("long")

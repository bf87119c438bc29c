"""Parsing of event distances and athlete performances into numbers and units.

An event distance such as ``50km``, ``24h`` or ``90km/3stages`` is a number and a unit.
A performance is either a duration (``6:43:49 h``, ``2d 02:17:00 h``) or a distance
(``127.5 km``). All parsing is built from ``regexp_extract`` and ``try_cast`` so malformed text
yields NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from racestar.config import (DISTANCE_UNITS, EVENT_TYPE_BY_UNIT, TIME_UNITS, UNKNOWN_EVENT_TYPE,
                             VALID_UNIT_PAIRS)

# First run of ASCII digits and dots; first run of ASCII letters; letters closing the text.
NUMBER_PATTERN = r"([0-9.]+)"
LETTERS_PATTERN = r"([a-zA-Z]+)"
TRAILING_UNIT_PATTERN = r"([a-zA-Z]+)\s*$"
DAYS_PATTERN = r"([0-9]+)d"
CLOCK_TEXT_PATTERN = r"([0-9]+:[0-9]+:[0-9]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_number(text: str | Column) -> Column:
    """The first run of digits and dots as a double; NULL when absent or not a number."""
    return F.regexp_extract(_col(text), NUMBER_PATTERN, 1).try_cast("double")


def first_letters(text: str | Column) -> Column:
    """The first run of ASCII letters, case kept; '' when there is none, NULL for NULL text."""
    return F.regexp_extract(_col(text), LETTERS_PATTERN, 1)


def trailing_unit(text: str | Column) -> Column:
    """The run of letters that ends the text, ignoring trailing white space."""
    return F.regexp_extract(_col(text), TRAILING_UNIT_PATTERN, 1)


def clock_text(text: str | Column) -> Column:
    """The first colon-joined digit triple of a duration, '' when there is none."""
    return F.regexp_extract(_col(text), CLOCK_TEXT_PATTERN, 1)


def days_text(text: str | Column) -> Column:
    """The digits before the first 'd' of a duration, '' when there are none."""
    return F.regexp_extract(_col(text), DAYS_PATTERN, 1)


def seconds_from_parts(clock: Column, days: Column) -> Column:
    """Seconds from the clock text ``H:M:S`` and the day digits (absent means 0 days).

    Both hold digits only. The sum is a double, which is exact for every value that an int can hold, and
    is narrowed with ``try_cast``, so an out-of-range value gives NULL, never an error."""
    fields = (F.substring_index(clock, ":", 1), F.substring_index(F.substring_index(clock, ":", 2), ":", -1),
              F.substring_index(clock, ":", -1))
    d = F.when(days == "", F.lit(0).cast("bigint")).otherwise(days.try_cast("bigint"))
    h, m, sec = (field.try_cast("bigint") for field in fields)
    total = d * F.lit(86400.0) + h * F.lit(3600.0) + m * F.lit(60.0) + sec
    return F.when(clock != "", total.try_cast("int"))


def duration_seconds(text: str | Column) -> Column:
    """Seconds of a ``[Nd ]H:M:S`` duration as an int; fields are not range-checked."""
    return seconds_from_parts(clock_text(text), days_text(text))


def event_type(unit: str | Column, by_unit: Mapping[str, str] = EVENT_TYPE_BY_UNIT,
               default: str = UNKNOWN_EVENT_TYPE) -> Column:
    """Classify an event by its unit with a ``CASE`` built from the mapping."""
    u = _col(unit)
    expr = None
    for unit_value, label in by_unit.items():
        expr = (F.when(u == unit_value, label) if expr is None
                else expr.when(u == unit_value, label))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def unit_pair_valid(event_unit: str | Column, perf_unit: str | Column,
                    pairs: Iterable[tuple[Iterable[str], Iterable[str]]] = VALID_UNIT_PAIRS) -> Column:
    """True when (event unit, performance unit) is one of the allowed pairs, in SQL
    three-valued logic: a NULL unit can make the flag NULL rather than false."""
    eu, pu = _col(event_unit), _col(perf_unit)
    expr = None
    for event_units, perf_units in pairs:
        term = eu.isin(*event_units) & pu.isin(*perf_units)
        expr = term if expr is None else (expr | term)
    return expr


def parse_measures(df, distance_col: str = "event_distance_length",
                   performance_col: str = "athlete_performance"):
    """Add event_value, event_unit, perf_unit, perf_distance, perf_seconds, event_type, is_valid.

    Each regular expression is evaluated once per row into its own column before the columns
    that use it, which keeps the generated code small enough for the JIT."""
    dist, perf = F.col(distance_col), F.col(performance_col)
    df = df.withColumns(
        {
            "event_value": first_number(dist),
            "event_unit": first_letters(dist),
            "perf_unit": trailing_unit(perf),
            "__perf_number": first_number(perf),
            "__clock": clock_text(perf),
            "__days": days_text(perf),
        }
    )
    df = df.withColumns(
        {
            "perf_distance": F.when(F.col("perf_unit").isin(*DISTANCE_UNITS), F.col("__perf_number")),
            "perf_seconds": F.when(F.col("perf_unit").isin(*TIME_UNITS),
                                   seconds_from_parts(F.col("__clock"), F.col("__days"))),
            "event_type": event_type("event_unit"),
            "is_valid": unit_pair_valid("event_unit", "perf_unit"),
        }
    )
    return df.drop("__perf_number", "__clock", "__days")

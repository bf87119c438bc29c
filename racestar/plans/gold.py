"""Gold stage: the star schema built from silver results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.config import FACT_COLUMNS
from racestar.functions.dates import calendar_attributes, date_spine
from racestar.functions.measures import event_type
from racestar.operators.keys import checkpointed, number_rows

DIM_EVENT_COLUMNS = ["event_id", "event_name", "event_distance_value", "event_distance_unit", "event_type"]
YEAR_IDS = 10**12  # result ids that each event year has for itself in an updatable fact table


def dim_event(silver: DataFrame) -> DataFrame:
    """One row per event id. All silver rows of an id share its attributes, so a distinct over
    the five columns is exact and aggregates map-side."""
    return silver.select(*DIM_EVENT_COLUMNS).distinct()


def dim_event_from_keys(event_keys: DataFrame) -> DataFrame:
    """The event dimension from the event key table written with silver: the same rows as
    :func:`dim_event` (one per distinct name, value and unit of the kept rows), without a
    scan of silver. The type follows from the unit."""
    return event_keys.select(
        "event_id", "event_name", F.col("event_value").alias("event_distance_value"),
        F.col("event_unit").alias("event_distance_unit"), event_type("event_unit").alias("event_type"),
    )


def dim_athlete(silver: DataFrame) -> DataFrame:
    """One row per athlete id. When an athlete's rows disagree, the attributes come together
    from the row that is lowest on (start date, event id, birth year, gender, country),
    NULLs first, so the choice is reproducible; when they agree, that value is kept."""
    pick = F.min(F.struct("start_date", "event_id", "athlete_year_of_birth",
                          "athlete_gender", "athlete_country")).alias("r")
    return silver.groupBy("athlete_id").agg(pick).select(
        "athlete_id",
        F.col("r.athlete_year_of_birth").alias("athlete_year_of_birth"),
        F.col("r.athlete_gender").alias("athlete_gender"),
        F.col("r.athlete_country").alias("country_code"),
    )


def date_bounds(silver: DataFrame) -> DataFrame:
    """One row: the earliest start date and the latest end date (each ignoring NULLs)."""
    return silver.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi"))


def dim_date(silver: DataFrame) -> DataFrame:
    """One calendar row per day from silver's earliest start to its latest end; no rows when
    either bound is missing. The bounds stay inside the plan."""
    return calendar_attributes(date_spine(date_bounds(silver)))


def fact_rows(silver: DataFrame, calendar: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Silver rows with start and end date keys looked up in the calendar (NULL when the date
    is NULL or outside it) and the athlete's country as ``country_code``."""
    cal = calendar.select("full_date", "date_id")
    start = cal.select(F.col("full_date").alias("__sd"), F.col("date_id").alias("start_date_id"))
    end = cal.select(F.col("full_date").alias("__ed"), F.col("date_id").alias("end_date_id"))
    keyed = (silver.join(start, silver["start_date"] == start["__sd"], "left")
             .join(end, silver["end_date"] == end["__ed"], "left"))
    return keyed.select(
        "event_id", "athlete_id", F.col("athlete_country").alias("country_code"),
        "start_date_id", "end_date_id", "event_type", "performance_seconds",
        "performance_distance", "performance_unit", "age_at_event", "event_num_finishers",
        *(carry or []),
    )


# result_id order: event, athlete and start date key, then the remaining fact columns as
# tie-breakers, so rows that still tie are identical and the numbering is reproducible.
RESULT_ORDER = ["event_id", "athlete_id", "start_date_id", "end_date_id", "country_code",
                "event_type", "performance_seconds", "performance_distance", "performance_unit",
                "age_at_event", "event_num_finishers"]


def fct_results(silver: DataFrame, calendar: DataFrame,
                materialize: Callable[[DataFrame], DataFrame] = checkpointed,
                tiebreak: str | None = None) -> DataFrame:
    """The results fact: one row per silver row with result_id numbering rows 1..n by
    (event_id, athlete_id, start_date_id) and then the other columns, NULLs first; the
    numbering is distributed (range partitioning, no single-task window).

    ``tiebreak`` names a silver column unique per row; ordering by it last lets the range
    partitioning split even a huge run of identical rows, without changing the result."""
    rows = fact_rows(silver, calendar, [tiebreak] if tiebreak else None)
    order = RESULT_ORDER + ([tiebreak] if tiebreak else [])
    numbered = number_rows(rows, order, "result_id", materialize=materialize, leave_out=[tiebreak] if tiebreak else [])
    return numbered.select(*FACT_COLUMNS)


def updated_athletes(athletes: DataFrame, silver: DataFrame, changed: DataFrame) -> DataFrame:
    """The athlete dimension with the athletes in ``changed`` (athlete_id) worked out anew from silver."""
    anew = dim_athlete(silver.join(changed, "athlete_id", "left_semi"))
    return athletes.join(changed, "athlete_id", "left_anti").unionByName(anew)


def yearly_facts(silver: DataFrame, calendar: DataFrame, tiebreak: str,
                 materialize: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """The facts of some event years, with ``year_of_event`` to partition them by.

    Results are numbered within their year in the order of :func:`fct_results`, after the year times
    ``YEAR_IDS``, so that a year can be replaced without renumbering the others."""
    rows = fact_rows(silver, calendar, ["year_of_event", tiebreak])
    numbered = number_rows(rows, ["year_of_event", *RESULT_ORDER, tiebreak], "__n", materialize=materialize, leave_out=[tiebreak])
    # One row per year, so it is bounded by the calendar.
    firsts = numbered.groupBy(F.col("year_of_event").alias("__year")).agg(F.min("__n").alias("__first"))
    placed = numbered.join(F.broadcast(firsts), F.col("year_of_event").eqNullSafe(F.col("__year")))
    number = F.coalesce("year_of_event", F.lit(0)).cast("bigint") * YEAR_IDS + F.col("__n") - F.col("__first") + 1
    return placed.withColumn("result_id", number).select(*FACT_COLUMNS, "year_of_event")

"""Silver stage: parse, validate and normalise raw results, key them and add country names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.config import MAX_AGE, MIN_AGE, RAW_NAMES, SILVER_COLUMNS
from racestar.functions.codes import normalize_country
from racestar.functions.dates import parse_event_dates
from racestar.functions.measures import event_type, parse_measures
from racestar.operators.joins import lookup_join
from racestar.operators.keys import attach_ids, checkpointed, dense_ids

EVENT_KEY = ["event_name", "event_value", "event_unit"]
ATHLETE_KEY = ["athlete_id"]
EVENTS_IN_MEMORY = 1_000_000  # up to so many events, every task can hold the event keys
PARSED_TEXTS = ["event_dates", "event_distance_length", "athlete_performance", "athlete_country", "athlete_average_speed"]


def raw_age() -> Column:
    """Age at the event as a double: event year minus birth year (NULL if either is)."""
    return F.col("year_of_event") - F.col("athlete_year_of_birth")


def keep_condition() -> Column:
    """A row is kept when its unit pair is valid and its age is plausible."""
    return (F.col("is_valid") == F.lit(True)) & raw_age().between(MIN_AGE, MAX_AGE)


def parsed_results(raw: DataFrame) -> DataFrame:
    """Raw rows with parsed measures, units, type, validity flag and event dates."""
    return parse_event_dates(parse_measures(raw))


def kept_results(raw: DataFrame) -> DataFrame:
    """Rows that pass the validity and age filters, with normalised code, int birth year and
    int age (both truncated toward zero)."""
    kept = parsed_results(raw).where(keep_condition())
    kept = kept.withColumn("__upper_country", F.upper("athlete_country"))
    return kept.withColumns(
        {
            "athlete_country": normalize_country(F.col("__upper_country"), upper_first=False),
            "age_at_event": raw_age().try_cast("int"),
            "athlete_year_of_birth": F.col("athlete_year_of_birth").try_cast("int"),
        }
    ).drop("__upper_country")


def drop_reason() -> Column:
    """Why a parsed row is dropped: 'invalid_units' when the unit pair is not valid (false or
    undecidable), else 'age_out_of_range' when the age is missing or implausible; NULL for
    a kept row."""
    ok_units = F.coalesce(F.col("is_valid") == F.lit(True), F.lit(False))
    ok_age = F.coalesce(raw_age().between(MIN_AGE, MAX_AGE), F.lit(False))
    return (F.when(~ok_units, F.lit("invalid_units"))
            .when(~ok_age, F.lit("age_out_of_range")))


def classified_results(raw: DataFrame) -> DataFrame:
    """Every raw row, parsed, with its drop ``reason`` (NULL when kept) and the normalised
    code, int age and int birth year kept rows take, next to the raw values that the
    quarantine keeps. Staging this once serves both silver and the quarantine."""
    parsed = parsed_results(raw).withColumn("reason", drop_reason())
    parsed = parsed.withColumn("__upper_country", F.upper("athlete_country"))
    return parsed.withColumns({
        "__country": normalize_country(F.col("__upper_country"), upper_first=False),
        "__age": raw_age().try_cast("int"),
        "__birth_year": F.col("athlete_year_of_birth").try_cast("int"),
    }).drop("__upper_country")


def without_parsed_texts(classified: DataFrame) -> DataFrame:
    """The rows of :func:`classified_results` for storage: only dropped rows keep the raw texts that
    silver has in parsed form, since nothing but the quarantine reads them."""
    dropped = F.col("reason").isNotNull()
    return classified.withColumns({c: F.when(dropped, F.col(c)) for c in PARSED_TEXTS})


def kept_from_classified(classified: DataFrame) -> DataFrame:
    """The kept rows of :func:`classified_results`, shaped as :func:`kept_results`."""
    kept = classified.where(F.col("reason").isNull())
    return kept.withColumns({
        "athlete_country": F.col("__country"),
        "age_at_event": F.col("__age"),
        "athlete_year_of_birth": F.col("__birth_year"),
    }).drop("__country", "__age", "__birth_year", "reason")


def rejected_from_classified(classified: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The dropped rows of :func:`classified_results`: raw columns unchanged, the reason, and ``carry``."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_NAMES, "reason", *(carry or []))


def rejected_results(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Raw rows the silver build drops, with the first reason that drops them; ``carry``
    columns (e.g. delivery lineage) pass through after the reason."""
    parsed = parse_measures(raw)
    return (parsed.withColumn("reason", drop_reason()).where(F.col("reason").isNotNull())
            .select(*RAW_NAMES, "reason", *(carry or [])))


def event_keys(kept: DataFrame,
               materialize: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """Distinct (event_name, event_value, event_unit) with event_id 1..n in ascending order."""
    return dense_ids(kept, EVENT_KEY, "event_id", materialize=materialize)


def athlete_keys(kept: DataFrame,
                 materialize: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """Distinct source athlete ids (as ``source_athlete_id``) with athlete_id 1..n."""
    ids = dense_ids(kept, ATHLETE_KEY, "__aid", materialize=materialize)
    return ids.select(F.col("athlete_id").alias("source_athlete_id"), F.col("__aid").alias("athlete_id"))


def silver_from_keys(kept: DataFrame, events: DataFrame, athletes: DataFrame,
                     lookup: DataFrame) -> DataFrame:
    """Attach surrogate ids and country attributes and project the silver columns.

    Results meet their athletes in a shuffle, which is the only one. Unless there are very many events,
    it moves event ids in place of the events' own columns, which are added again afterwards. The
    athletes' side is hashed, so the results aren't sorted for it; adaptive execution splits skewed keys."""
    in_memory = events.count() <= EVENTS_IN_MEMORY
    results = attach_ids(kept, events, EVENT_KEY, "event_id", broadcast=in_memory).withColumnRenamed("athlete_id", "source_athlete_id")
    if in_memory:
        results = results.drop(*EVENT_KEY, "event_type")
    results = attach_ids(results, athletes.hint("shuffle_hash"), ["source_athlete_id"], "athlete_id")
    if in_memory:
        results = results.join(F.broadcast(events), "event_id").withColumn("event_type", event_type("event_unit"))
    return project_silver(lookup_join(results, lookup, "athlete_country", "country_code", ["country_name", "continent"], how="left"))


def project_silver(df: DataFrame) -> DataFrame:
    """Rename parsed columns to their silver names and keep the 21 silver columns."""
    renamed = df.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        "event_name", "year_of_event", "start_date", "end_date",
        F.col("event_value").alias("event_distance_value"),
        F.col("event_unit").alias("event_distance_unit"),
        "event_type",
        F.col("event_number_of_finishers").alias("event_num_finishers"),
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        "athlete_country", "athlete_year_of_birth", "age_at_event",
        "athlete_gender", "athlete_age_category", "athlete_club",
        F.col("perf_unit").alias("performance_unit"),
        F.col("perf_distance").alias("performance_distance"),
        F.col("perf_seconds").alias("performance_seconds"),
        "country_name", "continent",
    )
    return renamed.select(*SILVER_COLUMNS)


def clean_stream_rows(raw: DataFrame, lookup: DataFrame, carry: list[str]) -> DataFrame:
    """Silver rules without surrogate ids, for rows that arrive incrementally: the source
    athlete id is kept, the event id is absent, and ``carry`` columns pass through."""
    return delivered_from_kept(kept_results(raw), lookup, carry)


def delivered_from_kept(kept: DataFrame, lookup: DataFrame, carry: list[str]) -> DataFrame:
    """The rows of :func:`clean_stream_rows` from those of :func:`kept_results`."""
    enriched = lookup_join(kept, lookup, "athlete_country", "country_code",
                           ["country_name", "continent"], how="left")
    return enriched.select(
        "event_name", "year_of_event", "start_date", "end_date",
        F.col("event_value").alias("event_distance_value"),
        F.col("event_unit").alias("event_distance_unit"),
        "event_type",
        F.col("event_number_of_finishers").alias("event_num_finishers"),
        "athlete_id", "athlete_country", "athlete_year_of_birth", "age_at_event",
        "athlete_gender", "athlete_age_category", "athlete_club",
        F.col("perf_unit").alias("performance_unit"),
        F.col("perf_distance").alias("performance_distance"),
        F.col("perf_seconds").alias("performance_seconds"),
        "country_name", "continent", *carry,
    )

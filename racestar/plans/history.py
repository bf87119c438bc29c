"""Every version of every result with the time it was valid.

A result is known by its event, year and athlete. Each file that holds rows for it gives them anew; where
they differ from what was known, a new version begins and the old one ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racestar.plans.records import EVENT
from racestar.plans.silver import kept_results

RESULT_COLUMNS = [
    "event_name", "year_of_event", "start_date", "end_date", "event_distance_value", "event_distance_unit", "event_type",
    "event_num_finishers", "athlete_id", "athlete_country", "athlete_year_of_birth", "age_at_event", "athlete_gender",
    "athlete_age_category", "athlete_club", "performance_unit", "performance_distance", "performance_seconds"]


def result_history(raw: DataFrame) -> DataFrame:
    """The versions of all results in ``raw``: raw result rows with source_file and arrived_at, both NULL in
    rows that were there before any file. Files count in the order of their latest arrival, then by name.

    A version holds a result's distinct cleaned rows in one file, each a row here, and is valid from
    ``valid_from`` up to ``valid_to``, NULL where there is no bound. A result without an athlete is only
    the same as one that equals it in every column, so it has a single version."""
    files = raw.groupBy("source_file").agg(F.max("arrived_at").alias("valid_from"))
    cleaned = kept_results(raw).withColumnsRenamed({
        "event_value": "event_distance_value", "event_unit": "event_distance_unit", "event_number_of_finishers": "event_num_finishers",
        "perf_unit": "performance_unit", "perf_distance": "performance_distance", "perf_seconds": "performance_seconds"})
    # Only results without an athlete are told apart by all their columns.
    row = F.struct(*RESULT_COLUMNS)
    key = [*EVENT, "year_of_event", "athlete_id", "nobody"]
    keyed = cleaned.select(*key[:-1], F.when(F.col("athlete_id").isNull(), row).alias("nobody"), "source_file", row.alias("row"))
    sets = keyed.groupBy(*key, "source_file").agg(F.sort_array(F.collect_set("row")).alias("rows"))
    times = files.where("source_file IS NOT NULL")
    dated = sets.join(times, "source_file", "left")
    order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("source_file"))
    changed = dated.withColumn("before", F.lag("rows").over(order)).where("before IS NULL OR rows <> before")
    versions = changed.withColumn("valid_to", F.lead("valid_from").over(order))
    return versions.select(F.explode("rows").alias("row"), "source_file", "valid_from", "valid_to").select(
        "row.*", "source_file", "valid_from", "valid_to")

"""Query entry points: each takes a SparkSession and the folder holding the input tables
(``race_results.parquet``, ``country_codes.parquet``, ``result_feed.parquet``) and returns a
DataFrame.

Queries over warehouse tables share one :class:`RacePipeline` per input folder and Spark
application, so a table built by one query (say silver) is read, not rebuilt, by the next.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racestar.config import RAW_NAMES
from racestar.functions.dates import calendar_attributes, date_spine, parse_event_dates
from racestar.functions.measures import parse_measures as parse_measure_columns
from racestar.functions.codes import normalize_country
from racestar.operators import profiling
from racestar.operators.dedup import duplicate_rows
from racestar.plans import audits, clubs, history, pipeline as P, predictions, ratings, reports, views
from racestar.plans.bronze import read_raw_results
from racestar.plans.silver import raw_age
from racestar.plans.upsert import with_file_times
from racestar.session import file_marks, run_root

_LOCK = threading.Lock()
_PIPELINES: dict[tuple[str, str, str], tuple[tuple, P.RacePipeline]] = {}
INPUTS = ("race_results.parquet", "country_codes.parquet", "result_feed.parquet", "result_corrections.parquet")


def pipeline_for(spark: SparkSession, folder: str, variant: str = "main") -> P.RacePipeline:
    """The pipeline of this Spark application over ``folder``, created on first use, and again when
    an input file has changed, in a fresh warehouse folder. Variants (e.g. a silver merged with the feed) get their own."""
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), variant)
    with _LOCK:
        marks = tuple(file_marks(spark, os.path.join(folder, name)) for name in INPUTS)
        known, pipe = _PIPELINES.get(key, (None, None))
        if known != marks:
            label = f"{os.path.basename(folder.rstrip('/'))}-{variant}"
            pipe = P.RacePipeline.for_folder(spark, folder, run_root(spark, label))
            _PIPELINES[key] = marks, pipe
        return pipe


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw results as landed in bronze: the file's rows unchanged (the landing checks the
    row count), already spread over the cluster, so profiling does not re-shuffle them."""
    return pipeline_for(spark, folder).table(P.BRONZE)


def _source(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered results file itself."""
    return read_raw_results(spark, os.path.join(folder, "race_results.parquet"), spread_rows=True)


def _silver(spark, folder) -> DataFrame:
    return pipeline_for(spark, folder).table(P.SILVER)


def _star(spark, folder) -> views.Star:
    return pipeline_for(spark, folder).star()


def _view(spark, folder, name: str) -> DataFrame:
    pipe = pipeline_for(spark, folder)
    return pipe.warehouse.publish_view(pipe.star().view(f"vw_{name}"), f"vw_{name}")


# -- ingestion and stages ------------------------------------------------------------------
def bronze_ingest(spark, folder):
    """Land the bulk results unchanged as bronze.raw_results."""
    return pipeline_for(spark, folder).build_bronze()


def country_lookup_ingest(spark, folder):
    """Load the country lookup into silver without the duplicate code and code-less rows."""
    return pipeline_for(spark, folder).build_country_lookup()


def silver_results(spark, folder):
    """Build silver.results_obt: parsed, validated, normalised, keyed and enriched results."""
    pipe = pipeline_for(spark, folder)
    pipe.table(P.LOOKUP)
    return pipe.build_silver()


def rejected_results(spark, folder):
    """Quarantine the raw rows silver drops, with the reason."""
    return pipeline_for(spark, folder).build_rejected()


def dim_event(spark, folder):
    """The event dimension: one row per event id (name, distance, unit, type) over all years."""
    return pipeline_for(spark, folder).table(P.DIM_EVENT)


def dim_athlete(spark, folder):
    """The athlete dimension: birth year, gender and country per athlete id, conflicts resolved reproducibly."""
    return pipeline_for(spark, folder).table(P.DIM_ATHLETE)


def gold_dim_country(spark, folder):
    """The country dimension: the silver lookup promoted unchanged (repeated codes stay)."""
    return pipeline_for(spark, folder).table(P.DIM_COUNTRY)


def dim_date(spark, folder):
    """The calendar dimension over silver's span of event dates."""
    return pipeline_for(spark, folder).table(P.DIM_DATE)


def fct_results(spark, folder):
    """The results fact: one row per silver result with date keys and a gapless result id."""
    return pipeline_for(spark, folder).table(P.FACT)


def full_refresh(spark, folder):
    """Rebuild every batch table and view; returns the table sizes."""
    return pipeline_for(spark, folder).full_refresh()


def table_sizes(spark, folder):
    """Row and column counts of every table the refresh writes."""
    pipe = pipeline_for(spark, folder)
    return profiling.table_sizes({name: pipe.table(name) for name in P.REFRESH_TABLES})


# -- parsing projections -------------------------------------------------------------------
def parse_measures(spark, folder):
    """Every raw row's parsed distance, performance, event type and validity flag."""
    return parse_measure_columns(_raw(spark, folder)).select(
        "event_distance_length", "athlete_performance", "event_value", "event_unit", "perf_unit",
        "perf_distance", "perf_seconds", "event_type", "is_valid")


def parse_event_dates_query(spark, folder):
    """Every raw row's event date text with its derived start and end dates."""
    return parse_event_dates(_raw(spark, folder).select("event_dates")).select(
        "event_dates", "start_date", "end_date")


def timed_performances(spark, folder):
    """Distance and performance of raw rows whose performance is a clock time."""
    raw = _raw(spark, folder)
    return raw.where(F.col("athlete_performance").contains(":")).select(
        "event_distance_length", "athlete_performance")


def country_code_mapping(spark, folder):
    """Each raw country code, its normalised form, whether the lookup knows it, and its rows."""
    lookup_codes = (pipeline_for(spark, folder).table(P.LOOKUP).select("country_code")
                    .distinct().withColumn("__known", F.lit(True)))
    per_code = (_raw(spark, folder).groupBy("athlete_country").agg(F.count(F.lit(1)).alias("num_rows"))
                .withColumn("normalized_code", normalize_country("athlete_country")))
    joined = per_code.join(lookup_codes,
                           per_code["normalized_code"] == lookup_codes["country_code"], "left")
    return joined.select("athlete_country", "normalized_code",
                         F.coalesce("__known", F.lit(False)).alias("mapped"), "num_rows")


def calendar_range(spark, folder):
    """Calendar rows from January 1 of the first to December 31 of the last event year."""
    bounds = _raw(spark, folder).agg(F.min("year_of_event").alias("y0"), F.max("year_of_event").alias("y1"))
    bounds = bounds.select(F.make_date("y0", F.lit(1), F.lit(1)).alias("lo"),
                           F.make_date("y1", F.lit(12), F.lit(31)).alias("hi"))
    return calendar_attributes(date_spine(bounds))


# -- profiling -----------------------------------------------------------------------------
NUMERIC_RAW = ["year_of_event", "event_number_of_finishers", "athlete_year_of_birth", "athlete_id"]


def describe_columns(spark, folder):
    """Count, mean, sample standard deviation, min and max of the numeric raw columns."""
    return profiling.describe_columns(_raw(spark, folder), NUMERIC_RAW)


def age_profile(spark, folder):
    """Statistics of the unfiltered age at the event, outliers included."""
    ages = _raw(spark, folder).select(raw_age().cast("double").alias("age"))
    return profiling.describe_columns(ages, ["age"]).drop("column_name")


def null_counts(spark, folder):
    """NULLs per raw column, counted in one scan."""
    return profiling.null_counts(_raw(spark, folder), RAW_NAMES)


def distinct_count(spark, folder):
    """Exact distinct values per raw column, NULL counted as a value."""
    return profiling.distinct_counts(_raw(spark, folder), RAW_NAMES)


def approx_distinct_profile(spark, folder):
    """Approximate distinct non-NULL values per raw column from HLL sketches."""
    return profiling.approx_distinct(_raw(spark, folder), RAW_NAMES)


def value_counts(spark, folder):
    """Rows per silver event type and per gender, most frequent first."""
    return profiling.value_counts(_silver(spark, folder), ["event_type", "athlete_gender"])


def top_values(spark, folder):
    """The 15 most frequent raw country codes and the 30 most frequent distances, as typed."""
    return profiling.top_values(_raw(spark, folder), {"athlete_country": 15, "event_distance_length": 30})


def sorted_domain(spark, folder):
    """Distinct units left in silver, ascending, to confirm only expected units remain."""
    return profiling.sorted_domain(_silver(spark, folder), ["event_distance_unit", "performance_unit"])


def distinct_sample(spark, folder):
    """Up to 30 distinct (start, end) date pairs of silver, for eyeballing date parsing."""
    return profiling.distinct_sample(_silver(spark, folder), ["start_date", "end_date"], 30)


def duplicate_results(spark, folder):
    """Raw rows delivered more than once, with their number of copies."""
    return duplicate_rows(_raw(spark, folder), RAW_NAMES, "copies")


def athlete_conflicts(spark, folder):
    """Athletes whose silver rows disagree on birth year, gender or country."""
    return views.athlete_conflicts(_silver(spark, folder))


# -- audits --------------------------------------------------------------------------------
def audit_row_counts(spark, folder):
    """Row counts of source against bronze and of silver against the fact."""
    pipe = pipeline_for(spark, folder)
    return audits.audit_row_counts({
        "source_vs_bronze": (pipe.source(), pipe.table(P.BRONZE)),
        "silver_vs_fact": (pipe.table(P.SILVER), pipe.table(P.FACT)),
    })


def audit_columns(spark, folder):
    """Bronze columns against the 13 expected ones, with each column's filled rows."""
    return audits.audit_columns(spark, pipeline_for(spark, folder).table(P.BRONZE), RAW_NAMES)


def audit_validity(spark, folder):
    """Raw rows whose unit pair is valid, invalid or undecidable."""
    return audits.audit_validity(_raw(spark, folder))


def audit_attrition(spark, folder):
    """Rows surviving each cleaning stage, the rows each stage drops and the share kept."""
    return audits.audit_attrition(spark, _raw(spark, folder), _silver(spark, folder))


def audit_null_pattern(spark, folder):
    """Whether each silver row fills exactly the measure its event type calls for."""
    return audits.audit_null_pattern(_silver(spark, folder))


def audit_lookup_coverage(spark, folder):
    """Silver country codes that found no country name, with their row counts."""
    return audits.audit_lookup_coverage(_silver(spark, folder))


def audit_null_dates(spark, folder):
    """Share of silver rows without start or end date, against the 0.1% threshold."""
    return audits.audit_null_dates(_silver(spark, folder))


def audit_primary_keys(spark, folder):
    """Rows against distinct keys for each dimension."""
    star = _star(spark, folder)
    return audits.audit_primary_keys([
        ("dim_event", "event_id", star.dim_event),
        ("dim_athlete", "athlete_id", star.dim_athlete),
        ("dim_country", "country_code", star.dim_country),
        ("dim_date", "date_id", star.dim_date),
    ])


def audit_foreign_keys(spark, folder):
    """Fact rows whose keys match no dimension row, per key (NULL date keys excused)."""
    star = _star(spark, folder)
    return audits.audit_foreign_keys(star.fact, [
        ("event_id", star.dim_event, "event_id", True),
        ("athlete_id", star.dim_athlete, "athlete_id", True),
        ("country_code", star.dim_country, "country_code", True),
        ("start_date_id", star.dim_date, "date_id", False),
        ("end_date_id", star.dim_date, "date_id", False),
    ])


# -- views and analytics -------------------------------------------------------------------
def distance_fastest_ten_per_event(spark, folder):
    """View: the ten fastest results of every fixed-distance event."""
    return _view(spark, folder, "distance_fastest_ten_per_event")


def distance_avg_time_by_age_group(spark, folder):
    """View: mean finish time per age band over fixed-distance events."""
    return _view(spark, folder, "distance_avg_time_by_age_group")


def time_longest_ten_per_event(spark, folder):
    """View: the ten longest distances of every fixed-time event."""
    return _view(spark, folder, "time_longest_ten_per_event")


def time_avg_distance_by_age_group(spark, folder):
    """View: mean distance per age band over fixed-time events."""
    return _view(spark, folder, "time_avg_distance_by_age_group")


def multiday_longest_ten(spark, folder):
    """View: the ten longest multi-day distances."""
    return _view(spark, folder, "multiday_longest_ten")


def multiday_results_by_country(spark, folder):
    """View: multi-day results, mean and longest distance per country."""
    return _view(spark, folder, "multiday_results_by_country")


def results_per_year(spark, folder):
    """View: results per start year and event type."""
    return _view(spark, folder, "results_per_year")


def results_by_country(spark, folder):
    """View: results and distinct athletes per country."""
    return _view(spark, folder, "results_by_country")


def monthly_event_stats(spark, folder):
    """Months with events, mean distinct events per month and the busiest month."""
    return views.monthly_event_stats(_star(spark, folder))


def avg_time_by_gender(spark, folder):
    """Mean finish time in hours per gender over 100 km events."""
    return views.avg_time_by_gender(_star(spark, folder))


def top_countries_24h(spark, folder):
    """The five countries with the longest single 24-hour result."""
    return views.top_countries_24h(_star(spark, folder))


def results_wide(spark, folder):
    """The fact joined to its event, athlete and country dimensions, one wide row per result."""
    return views.results_wide(_star(spark, folder))


def orphan_results(spark, folder):
    """Fact rows whose country code matches no country."""
    return views.orphan_country_results(_star(spark, folder))


def event_year_summary(spark, folder):
    """Per event and year: results and the winning performance."""
    return views.event_year_summary(_silver(spark, folder))


def approx_unique_athletes(spark, folder):
    """Results and HLL-estimated distinct athletes per country."""
    return views.approx_unique_athletes(_star(spark, folder))


def finish_time_quantiles(spark, folder):
    """Approximate median and 90th percentile finish time per age band."""
    return views.finish_time_quantiles(_star(spark, folder))


def report_kpis(spark, folder):
    """Dashboard headline figures for 2000-2022 distance and time events."""
    return reports.report_kpis(_star(spark, folder))


def report_growth(spark, folder):
    """Dashboard yearly results and distinct events for 2000-2022."""
    return reports.report_growth(_star(spark, folder))


def report_demographics(spark, folder):
    """Dashboard results by gender and by age band for 2000-2022."""
    return reports.report_demographics(_star(spark, folder))


def report_geography(spark, folder):
    """Dashboard top fifteen countries and totals per continent for 2000-2022."""
    return reports.report_geography(_star(spark, folder))


# -- layer writes and the feed --------------------------------------------------------------
def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "result_feed.parquet"))


def table_write(spark, folder):
    """Save race_results under its source header names (spaces and slash included) as a
    bronze table in overwrite mode, append the feed's same 13 columns, and read the table
    back by name (columns listed under their snake_case names)."""
    from racestar.config import RAW_HEADERS

    wh = pipeline_for(spark, folder).warehouse
    name = "bronze.raw_results_by_header"
    wh.write(_source(spark, folder).toDF(*RAW_HEADERS), name, mode="overwrite")
    wh.write(_feed(spark, folder).select(*RAW_NAMES).toDF(*RAW_HEADERS), name, mode="append")
    return spark.table(name).toDF(*RAW_NAMES)


def silver_with_feed(spark, folder):
    """Silver rebuilt over the bulk results together with every delivered feed row (repeats
    and re-deliveries kept), ids recomputed over the union."""
    pipe = pipeline_for(spark, folder, variant="with-feed")
    union = _source(spark, folder).unionByName(_feed(spark, folder).select(*RAW_NAMES))
    return pipe.build_silver_from(union)


def predicted_finish_times(spark, folder):
    """Finish times of the latest season, predicted from earlier years, beside the actual ones."""
    return predictions.predicted_finish_times(_silver(spark, folder))


def club_directory(spark, folder):
    """One name for each club, however it is spelt in the raw results."""
    return clubs.club_directory(_raw(spark, folder))


# -- further reports -----------------------------------------------------------------------
def athlete_personal_bests(spark, folder):
    """Each athlete's results, active years and best performance per event distance."""
    return views.athlete_personal_bests(_silver(spark, folder))


def edition_completeness(spark, folder):
    """Kept results of each event edition against the finishers its organiser reported."""
    return views.edition_completeness(_silver(spark, folder))


def event_ids(spark, folder):
    """The event key table: each distinct (name, distance value, unit) of the kept results
    with its surrogate id, as assigned by the silver build."""
    return pipeline_for(spark, folder).table(P.EVENT_KEYS)


def athlete_ids(spark, folder):
    """The athlete key table: each source athlete id of the kept results with its surrogate id."""
    return pipeline_for(spark, folder).table(P.ATHLETE_KEYS)


def date_bounds(spark, folder):
    """The earliest event start and latest event end in silver, the calendar's span."""
    from racestar.plans.gold import date_bounds as bounds

    return bounds(_silver(spark, folder)).select(F.col("lo").alias("min_date"), F.col("hi").alias("max_date"))

"""Analytical views over the star schema: leaderboards, age-band averages, per-country and
per-year counts, the checked ad hoc questions and the edition report.

Miles and kilometres are compared and averaged as plain numbers, as the source data mixes
them without a conversion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.functions.bands import age_band
from racestar.functions.rounding import exact_sum_int, round_half_away, rounded_ratio
from racestar.operators.profiling import HLL_LG_K
from racestar.operators.ranking import top_n
from racestar.plans.stored_views import STORED_VIEWS


@dataclass
class Star:
    """The gold tables."""

    fact: DataFrame
    dim_event: DataFrame
    dim_athlete: DataFrame
    dim_country: DataFrame
    dim_date: DataFrame

    def view(self, name: str) -> DataFrame:
        """The published view of that name over these tables."""
        return self.fact.sparkSession.sql(STORED_VIEWS[name], **vars(self))


def _countries(star: Star) -> DataFrame:
    """The country dimension. No hint: the planner broadcasts it from its measured size
    (file statistics, then run-time statistics under adaptive execution) and falls back to
    a shuffle join if it were ever large."""
    return star.dim_country


def _measured(star: Star, event_type: str, measure: str) -> DataFrame:
    return star.fact.where((F.col("event_type") == event_type) & F.col(measure).isNotNull())


def distance_fastest_ten_per_event(star: Star) -> DataFrame:
    """Ten fastest results of every fixed-distance event, over all its years; equal times are
    numbered by result_id, then country name (a repeated lookup code repeats a result)."""
    return star.view("vw_distance_fastest_ten_per_event")


def time_longest_ten_per_event(star: Star) -> DataFrame:
    """Ten longest distances of every fixed-time event, over all its years."""
    return star.view("vw_time_longest_ten_per_event")


def multiday_longest_ten(star: Star) -> DataFrame:
    """The ten longest multi-day distances over all events."""
    return star.view("vw_multiday_longest_ten")


def distance_avg_time_by_age_group(star: Star) -> DataFrame:
    """Results, mean seconds (0 places) and mean hours (2 places) per age band of
    fixed-distance results; ordered by band label as text."""
    return star.view("vw_distance_avg_time_by_age_group")


def time_avg_distance_by_age_group(star: Star) -> DataFrame:
    """Results and mean distance (2 places) per age band of fixed-time results."""
    return star.view("vw_time_avg_distance_by_age_group")


def multiday_results_by_country(star: Star) -> DataFrame:
    """Count, mean and longest multi-day distance per country; most results first."""
    return star.view("vw_multiday_results_by_country")


def results_per_year(star: Star) -> DataFrame:
    """Results per calendar year of the start date and event type."""
    return star.view("vw_results_per_year")


def results_by_country(star: Star) -> DataFrame:
    """Results and exact distinct athletes per country; most results first."""
    return star.view("vw_results_by_country")


def approx_unique_athletes(star: Star, lg_k: int = HLL_LG_K) -> DataFrame:
    """As :func:`results_by_country`, with the athlete count estimated from mergeable HLL
    sketches instead of an exact distinct (no second shuffle of (country, athlete) pairs)."""
    rows = star.fact.select("country_code", "athlete_id").join(
        _countries(star).select("country_code", "country_name", "continent"), "country_code")
    return (rows.groupBy("country_name", "continent")
            .agg(F.count(F.lit(1)).alias("num_results"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("athlete_id", lg_k)).alias("unique_athletes"))
            .orderBy(F.desc("num_results"), "country_name", "continent"))


def finish_time_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile finish time per age band (fixed distance)."""
    rows = _measured(star, "distance", "performance_seconds").withColumn("age_group", age_band("age_at_event"))
    q = F.percentile_approx("performance_seconds", [0.5, 0.9], accuracy)
    return (rows.groupBy("age_group")
            .agg(F.count(F.lit(1)).alias("num_results"), q.alias("__q"))
            .select("age_group", "num_results",
                    F.col("__q")[0].cast("int").alias("p50_seconds"),
                    F.col("__q")[1].cast("int").alias("p90_seconds"))
            .orderBy("age_group"))


def monthly_event_stats(star: Star) -> DataFrame:
    """Number of (year, month) of event starts, mean distinct events per month (2 places),
    and the busiest month's count."""
    cal = star.dim_date.select(F.col("date_id").alias("start_date_id"), "year", "month")
    per_month = (star.fact.select("start_date_id", "event_id").join(cal, "start_date_id")
                 .groupBy("year", "month").agg(F.count_distinct("event_id").alias("n")))
    agg = per_month.agg(F.count(F.lit(1)).alias("num_months"), F.sum("n").alias("__s"),
                        F.max("n").alias("peak_events"))
    return agg.select(
        "num_months",
        rounded_ratio(F.col("__s"), F.col("num_months"), 2).alias("avg_events_per_month"),
        F.col("peak_events").cast("bigint"),
    )


def avg_time_by_gender(star: Star, distance: float = 100.0, unit: str = "km") -> DataFrame:
    """Results and mean hours (2 places) per athlete gender over one fixed distance."""
    ev = star.dim_event.where((F.col("event_distance_value") == distance)
                              & (F.col("event_distance_unit") == unit)
                              & (F.col("event_type") == "distance")).select("event_id")
    ath = star.dim_athlete.where(F.col("athlete_gender").isNotNull()).select("athlete_id", "athlete_gender")
    rows = (_measured(star, "distance", "performance_seconds")
            .join(ev, "event_id").join(ath, "athlete_id"))
    agg = rows.groupBy("athlete_gender").agg(F.count(F.lit(1)).alias("num_results"),
                                             exact_sum_int("performance_seconds").alias("__s"))
    return agg.select(
        "athlete_gender", "num_results",
        rounded_ratio(F.col("__s"), F.col("num_results") * F.lit(3600), 2).alias("avg_hours"),
    ).orderBy("athlete_gender")


def top_countries_24h(star: Star, hours: float = 24.0, n: int = 5) -> DataFrame:
    """Countries with the longest single result at one fixed-time duration, by the value
    rounded to one place; ties broken by country name."""
    ev = star.dim_event.where((F.col("event_distance_value") == hours)
                              & (F.col("event_distance_unit") == "h")).select("event_id")
    rows = (star.fact.where(F.col("performance_distance").isNotNull())
            .join(ev, "event_id")
            .join(_countries(star).select("country_code", "country_name"), "country_code"))
    best = rows.groupBy("country_name").agg(round_half_away(F.max("performance_distance"), 1)
                                            .alias("max_distance_km"))
    return top_n(best, [F.desc("max_distance_km"), F.asc_nulls_first("country_name")], n)


def results_wide(star: Star) -> DataFrame:
    """One wide row per fact row with its event, athlete and country attributes."""
    ev = star.dim_event.select("event_id", "event_name", "event_distance_value", "event_distance_unit")
    ath = star.dim_athlete.select("athlete_id", "athlete_gender", "athlete_year_of_birth")
    ctry = _countries(star).select("country_code", "country_name", "continent")
    rows = star.fact.join(ev, "event_id").join(ath, "athlete_id").join(ctry, "country_code")
    return rows.select(
        "result_id", "event_name", "event_distance_value", "event_distance_unit", "event_type",
        "athlete_id", "athlete_gender", "athlete_year_of_birth", "country_code", "country_name",
        "continent", "start_date_id", "performance_seconds", "performance_distance",
        "performance_unit", "age_at_event",
    )


def orphan_country_results(star: Star) -> DataFrame:
    """Fact rows whose country code matches no country (NULL included)."""
    from racestar.operators.joins import orphan_rows

    return orphan_rows(star.fact.select("result_id", "country_code"), star.dim_country,
                       "country_code", "country_code")


def event_year_summary(silver: DataFrame) -> DataFrame:
    """Per (event, year): results and the winning performance (lowest time for fixed-distance
    events, longest distance for the others)."""
    # The event fixes its type; as a key it costs nothing, while a minimum of text needs a sort.
    agg = silver.groupBy("event_id", "year_of_event", "event_type").agg(
        F.count(F.lit(1)).alias("num_results"),
        F.min("performance_seconds").alias("__min_s"),
        F.max("performance_distance").alias("__max_d"),
    )
    return agg.select(
        "event_id", "year_of_event", "event_type", "num_results",
        F.when(F.col("event_type") == "distance", F.col("__min_s")).alias("best_seconds"),
        F.when(F.col("event_type").isin("time", "multi_day"), F.col("__max_d")).alias("best_distance"),
    )


def athlete_conflicts(silver: DataFrame) -> DataFrame:
    """Athletes whose silver rows disagree on birth year, gender or country, with the number
    of distinct values of each (NULL counted as a value).

    Rows are first reduced to distinct (athlete, birth year, gender, country) combinations
    with their row counts, map-side combined, so the distinct counts run over a handful of
    combinations per athlete instead of expanding every silver row once per column."""
    attrs = ["athlete_year_of_birth", "athlete_gender", "athlete_country"]
    combos = silver.groupBy("athlete_id", *attrs).agg(F.count(F.lit(1)).alias("__n"))

    def distinct_with_null(c: str):
        return (F.count_distinct(F.col(c))
                + F.max(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)))).cast("bigint")

    agg = combos.groupBy("athlete_id").agg(
        F.sum("__n").cast("bigint").alias("num_results"),
        distinct_with_null("athlete_year_of_birth").alias("birth_years"),
        distinct_with_null("athlete_gender").alias("genders"),
        distinct_with_null("athlete_country").alias("countries"),
    )
    return agg.where((F.col("birth_years") > 1) | (F.col("genders") > 1) | (F.col("countries") > 1))


def athlete_personal_bests(silver: DataFrame) -> DataFrame:
    """Per athlete and event distance (type, value, unit): results, first and last event
    year, and the personal best (lowest time for fixed-distance events, longest distance
    otherwise). A prolific athlete's rows are combined map-side before the shuffle."""
    agg = silver.groupBy("athlete_id", "event_type", "event_distance_value", "event_distance_unit").agg(
        F.count(F.lit(1)).alias("num_results"),
        F.min("year_of_event").alias("first_year"),
        F.max("year_of_event").alias("last_year"),
        F.min("performance_seconds").alias("__min_s"),
        F.max("performance_distance").alias("__max_d"),
    )
    return agg.select(
        "athlete_id", "event_type", "event_distance_value", "event_distance_unit", "num_results",
        "first_year", "last_year",
        F.when(F.col("event_type") == "distance", F.col("__min_s")).alias("best_seconds"),
        F.when(F.col("event_type").isin("time", "multi_day"), F.col("__max_d")).alias("best_distance"),
    )


def edition_completeness(silver: DataFrame) -> DataFrame:
    """Per event edition (event id, event year): kept results against the finishers the
    organiser reported, to flag incomplete or inconsistent result lists. ``reported`` is the
    largest reported count, ``reports_differ`` whether the edition's rows disagree on it, and
    ``coverage_pct`` 100 * results / reported (2 places, half away from zero; NULL when
    nothing was reported)."""
    agg = silver.groupBy("event_id", "year_of_event").agg(
        F.count(F.lit(1)).alias("num_results"),
        F.max("event_num_finishers").alias("reported_finishers"),
        (F.min("event_num_finishers") != F.max("event_num_finishers")).alias("reports_differ"),
    )
    return agg.select(
        "event_id", "year_of_event", "num_results", "reported_finishers", "reports_differ",
        rounded_ratio(F.col("num_results") * F.lit(100), F.col("reported_finishers"), 2).alias("coverage_pct"),
    )

"""Dashboard datasets: headline figures, yearly growth, demographics and geography, each
over facts filtered to a range of start years and a set of event types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.config import REPORT_EVENT_TYPES, REPORT_YEARS
from racestar.functions.bands import age_band
from racestar.plans.views import Star

GEOGRAPHY_TOP = 15


def filtered_facts(star: Star, years: tuple[int, int] = REPORT_YEARS,
                   event_types: Sequence[str] = REPORT_EVENT_TYPES) -> DataFrame:
    """Facts whose start date falls in ``years`` (inclusive) and whose type is in
    ``event_types``; facts without a start date key drop. Adds the start ``year``."""
    cal = (star.dim_date.where(F.col("year").between(years[0], years[1]))
           .select(F.col("date_id").alias("start_date_id"), "year"))
    return star.fact.where(F.col("event_type").isin(*event_types)).join(cal, "start_date_id")


def report_kpis(star: Star, years=REPORT_YEARS, event_types=REPORT_EVENT_TYPES) -> DataFrame:
    """Results, distinct events, distinct athletes and distinct countries (non-NULL)."""
    rows = filtered_facts(star, years, event_types)
    return rows.agg(
        F.count(F.lit(1)).alias("num_results"),
        F.count_distinct("event_id").alias("num_events"),
        F.count_distinct("athlete_id").alias("num_athletes"),
        F.count_distinct("country_code").alias("num_countries"),
    )


def report_growth(star: Star, years=REPORT_YEARS, event_types=REPORT_EVENT_TYPES) -> DataFrame:
    """Results and distinct events per start year."""
    rows = filtered_facts(star, years, event_types)
    return (rows.groupBy("year").agg(F.count(F.lit(1)).alias("num_results"),
                                     F.count_distinct("event_id").alias("num_events"))
            .select(F.col("year").cast("int"), "num_results", "num_events").orderBy("year"))


def report_demographics(star: Star, years=REPORT_YEARS, event_types=REPORT_EVENT_TYPES) -> DataFrame:
    """Results per athlete gender (from the athlete dimension; a NULL gender is its own row)
    and per age band, as one long table of two breakdowns."""
    facts = filtered_facts(star, years, event_types)
    ath = star.dim_athlete.select("athlete_id", "athlete_gender")
    by_gender = (facts.join(ath, "athlete_id")
                 .groupBy("athlete_gender").agg(F.count(F.lit(1)).alias("num_results"))
                 .select(F.lit("gender").alias("breakdown"), F.col("athlete_gender").alias("label"),
                         "num_results"))
    by_age = (facts.withColumn("age_group", age_band("age_at_event"))
              .groupBy("age_group").agg(F.count(F.lit(1)).alias("num_results"))
              .select(F.lit("age_group").alias("breakdown"), F.col("age_group").alias("label"),
                      "num_results"))
    return by_gender.unionByName(by_age)


def report_geography(star: Star, years=REPORT_YEARS, event_types=REPORT_EVENT_TYPES,
                     top: int = GEOGRAPHY_TOP) -> DataFrame:
    """The ``top`` countries by results, then every continent's total."""
    ctry = star.dim_country.select("country_code", "country_name", "continent")
    rows = filtered_facts(star, years, event_types).join(ctry, "country_code")
    by_country = (rows.groupBy("country_name").agg(F.count(F.lit(1)).alias("num_results"))
                  .orderBy(F.desc("num_results"), F.asc_nulls_first("country_name")).limit(top)
                  .select(F.lit("country").alias("level"), F.col("country_name").alias("label"),
                          "num_results"))
    by_continent = (rows.groupBy("continent").agg(F.count(F.lit(1)).alias("num_results"))
                    .select(F.lit("continent").alias("level"), F.col("continent").alias("label"),
                            "num_results"))
    return by_country.unionByName(by_continent)

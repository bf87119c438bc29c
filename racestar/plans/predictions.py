"""Finish times of the latest season, predicted from the years before it.

The logarithm of a finish time is taken as a sum of effects: the length of the race, then what the very
distance, the event, the runners' gender and age, and the athlete add to it. Each effect is the mean of
what the ones before it leave unexplained in earlier years, held near 0 while few results speak for it.
A new event or athlete has none, so it is predicted from what else is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.functions.bands import age_band
from racestar.operators.staging import Staging
from racestar.plans.silver import EVENTS_IN_MEMORY

KM_PER_MILE = 1.609344
EFFECTS = (["event_distance_value", "event_distance_unit"], ["event_id"], ["athlete_gender", "age_group"], ["athlete_id"])
HELD = 1.0  # how many results without any effect each group starts with


def predicted_finish_times(silver: DataFrame) -> DataFrame:
    """One row per timed result of the latest year, with the seconds it took and the seconds predicted.

    Nothing is learned from the latest year itself. Without an earlier year there are no rows."""
    staging = Staging(silver.sparkSession)
    timed = silver.where("event_type = 'distance' AND performance_seconds > 0 AND year_of_event IS NOT NULL")
    latest = timed.agg(F.max("year_of_event")).first()[0]
    km = F.col("event_distance_value") * F.when(F.col("event_distance_unit") == "mi", KM_PER_MILE).otherwise(1.0)
    rows = timed.select(
        "event_id", "start_date", "athlete_id", "performance_seconds", "event_distance_value", "event_distance_unit", "athlete_gender",
        age_band("age_at_event").alias("age_group"), F.when(km > 0, F.ln(km)).alias("length"),
        # Times of the latest year are unknown to everything below.
        F.when(F.col("year_of_event") < F.lit(latest), F.ln("performance_seconds")).alias("time"),
        (F.col("year_of_event") == F.lit(latest)).alias("asked"))
    slope, start, mean = rows.agg(F.regr_slope("time", "length"), F.regr_intercept("time", "length"), F.avg("time")).first()
    if mean is None:
        return _result(rows.where("false").withColumn("predicted", F.lit(0.0)))
    by_length = F.lit(start) + F.lit(slope) * F.col("length")
    rows = rows.withColumn("predicted", F.coalesce(by_length, F.lit(mean)))
    # Effects are small tables beside the results, so the results needn't be written anew for each of them.
    earlier, asked = rows.where("time IS NOT NULL"), rows.where("asked")
    for keys in EFFECTS:
        effects = staging.keep(earlier.groupBy(*keys).agg(
            (F.sum(F.col("time") - F.col("predicted")) / (F.count(F.lit(1)) + HELD)).alias("effect")))
        if keys != EFFECTS[-1]:
            earlier = _with_effect(earlier, effects, keys)
        asked = _with_effect(asked, effects, keys)
    return _result(asked)


def _with_effect(rows: DataFrame, effects: DataFrame, keys: list[str]) -> DataFrame:
    if keys == ["event_id"] and effects.count() <= EVENTS_IN_MEMORY:
        effects = F.broadcast(effects)
    return rows.join(effects, keys, "left").withColumn("predicted", F.col("predicted") + F.coalesce("effect", F.lit(0.0))).drop("effect")


def _result(rows: DataFrame) -> DataFrame:
    return rows.select("event_id", "start_date", "athlete_id", "performance_seconds", F.exp("predicted").alias("predicted_seconds"))

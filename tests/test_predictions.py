"""Predicted finish times: what they may depend on, and how good they are beside a plain median."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from racestar.operators.staging import Staging
from racestar.plans import queries as q
from racestar.plans.predictions import predicted_finish_times
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def silver(spark):
    return q.silver_results(spark, data_dir("odd"))


def test_better_than_the_distance_median(silver):
    timed = silver.where("event_type = 'distance' AND performance_seconds > 0").toPandas()
    before, asked = (timed[timed.year_of_event.lt(timed.year_of_event.max()) == earlier] for earlier in (True, False))
    asked = asked[asked.year_of_event.notna()]
    distance = ["event_distance_value", "event_distance_unit"]
    medians = before.groupby(distance).performance_seconds.median().rename("median").reset_index()
    plain = asked.merge(medians, how="left", on=distance)
    plain["median"] = plain["median"].fillna(before.performance_seconds.median())

    found = predicted_finish_times(silver).toPandas()
    assert len(found) == len(asked) and (found.predicted_seconds > 0).all()
    assert sorted(found.performance_seconds) == sorted(asked.performance_seconds)
    error = np.log(found.predicted_seconds / found.performance_seconds).abs().median()
    assert error <= 0.85 * np.log(plain["median"] / plain.performance_seconds).abs().median()


def test_the_latest_season_teaches_nothing(silver):
    latest = silver.where("event_type = 'distance' AND performance_seconds > 0").agg(F.max("year_of_event")).first()[0]
    slower = silver.withColumn("performance_seconds", F.when(
        F.col("year_of_event") == latest, F.col("performance_seconds") * 3 + F.col("athlete_id") % 100).otherwise(F.col("performance_seconds")).cast("int"))
    keys = ["event_id", "athlete_id", "start_date", "predicted_seconds"]
    first, second = (predicted_finish_times(df).select(keys).toPandas().sort_values(keys) for df in (silver, slower))
    assert len(first) == len(second)
    np.testing.assert_allclose(first.predicted_seconds, second.predicted_seconds, rtol=1e-9)


def test_results_are_not_written_anew(silver, monkeypatch):
    """Only the effects are stored on the way, each with fewer rows than there are results."""
    kept, keep = [], Staging.keep
    monkeypatch.setattr(Staging, "keep", lambda self, df: kept.append(keep(self, df)) or kept[-1])
    predicted_finish_times(silver)
    assert len(kept) == 4 and all("effect" in df.columns and "performance_seconds" not in df.columns for df in kept)
    assert max(df.count() for df in kept) < silver.count()


def test_new_events_and_athletes(spark):
    """Made-up results: an athlete who is always 10% faster, a distance never run before, and unknown values."""
    columns = """year_of_event int, event_id bigint, start_date date, event_type string, event_distance_value double,
        event_distance_unit string, athlete_id bigint, athlete_gender string, age_at_event int, performance_seconds int"""
    def run(year, event, km, athlete, seconds):
        return year, event, None, "distance", km, "km", athlete, None, None, seconds
    earlier = [run(year, km, float(km), athlete, round(km * 360 * (0.9 if athlete == 1 else 1.0)))
               for year in range(2000, 2020) for km in (50, 100) for athlete in range(1, 11)]
    asked = [run(2020, 50, 50.0, 1, 1), run(2020, 50, 50.0, 2, 1), run(2020, 7, 200.0, 99, 1), run(2020, 8, None, None, 1)]
    found = {r.athlete_id: r.predicted_seconds for r in predicted_finish_times(spark.createDataFrame(earlier + asked, columns)).collect()}
    assert found[1] == pytest.approx(50 * 360 * 0.9, rel=0.01) and found[2] == pytest.approx(50 * 360, rel=0.01)
    assert found[99] == pytest.approx(200 * 360, rel=0.02) and 50 * 360 < found[None] < 100 * 360
    assert predicted_finish_times(spark.createDataFrame(asked, columns)).count() == 0
    assert predicted_finish_times(spark.createDataFrame([], columns)).count() == 0

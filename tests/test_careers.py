"""Reports that follow athletes and results through editions, years and deliveries, against plain loops
over the tables with nulls, repeated rows and repeated keys."""

import datetime as dt
import math

import pytest
from racestar.operators.staging import Staging
from racestar.plans import queries as q, ratings
from tests.conftest import data_dir

__all__ = []


@pytest.fixture(scope="module")
def named(spark):
    """Cleaned results whose athlete is known."""
    rows = q.silver_results(spark, data_dir("odd")).toPandas()
    keys = {r.athlete_id for r in q.athlete_ids(spark, data_dir("odd")).where("source_athlete_id IS NULL").collect()}
    return rows[~rows.athlete_id.isin(keys)]


def test_course_ratings_group_starts_by_athlete_once(spark, monkeypatch):
    """Made-up results. No step moves them by athlete again, and with too many editions for memory the ratings are the same."""
    rows = [(event, 2000 + event % 3, None, "distance", athlete, 20000 + 500 * event + 37 * athlete * event % 911)
            for athlete in range(1, 41) for event in range(1, 13) if (athlete + event) % 4]
    results = spark.createDataFrame(rows, "event_id long, year_of_event int, start_date date, event_type string, athlete_id long, performance_seconds int")
    plans, keep = [], Staging.keep
    monkeypatch.setattr(Staging, "keep", lambda self, df: plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())) or keep(self, df))
    found = {(r.event_id, r.athlete_id): r.rating for r in ratings.course_ratings(results).collect()}
    steps = [plan for columns, plan in plans if "way" in columns and "left" in columns]
    assert steps and not any("hashpartitioning(athlete_id" in plan.split("InMemoryTableScan")[0] for plan in steps)
    monkeypatch.setattr(ratings, "EDITIONS_IN_MEMORY", 0)
    assert {(r.event_id, r.athlete_id): r.rating for r in ratings.course_ratings(results).collect()} == pytest.approx(found)
    assert len(found) == 12 + 40

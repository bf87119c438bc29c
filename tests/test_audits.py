"""Each audit passes on the built tables and reports faults planted on purpose."""

import pytest
from pyspark.sql import functions as F

from racestar.config import RAW_NAMES
from racestar.plans import audits
from racestar.plans import pipeline as P
from racestar.plans import queries as q
from racestar.plans.views import Star, distance_fastest_ten_per_event
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def pipe(spark):
    return q.pipeline_for(spark, data_dir("sf0.001"))


def _first(df):
    return {r[0]: r for r in df.collect()}


def test_row_counts_report_a_lost_row(spark, pipe):
    bronze = pipe.table(P.BRONZE)
    fewer = bronze.limit(bronze.count() - 1)
    out = _first(audits.audit_row_counts({"source_vs_bronze": (pipe.source(), fewer)}))
    r = out["source_vs_bronze"]
    assert r.left_rows - r.right_rows == 1 and r.matches is False
    ok = _first(q.audit_row_counts(spark, data_dir("sf0.001")))
    assert all(r.matches for r in ok.values())


def test_columns_report_missing_and_extra(spark, pipe):
    broken = pipe.table(P.BRONZE).drop("athlete_club").withColumn("surprise", F.lit(1))
    rows = audits.audit_columns(spark, broken, RAW_NAMES).collect()
    status = {r.column_name: (r.status, r.filled_rows) for r in rows}
    assert status["athlete_club"] == ("missing", None)
    assert status["surprise"][0] == "extra"
    assert sum(1 for s, _ in status.values() if s == "present") == 12


def test_null_pattern_finds_swapped_measures(spark, pipe):
    silver = pipe.table(P.SILVER)
    clean = _first(audits.audit_null_pattern(silver))
    # Unparseable measures (e.g. a time without seconds) leave both measures NULL, so the
    # totals need not match on real data; wrong-measure rows cannot occur after cleaning.
    assert all(r.violations == 0 for r in clean.values())
    d = silver.where("event_type = 'distance'").limit(1)
    t = silver.where("event_type = 'time'").limit(1)
    swapped_d = d.withColumn("performance_distance", F.lit(42.0)).withColumn("performance_seconds", F.lit(None).cast("int"))
    swapped_t = t.withColumn("performance_seconds", F.lit(3600)).withColumn("performance_distance", F.lit(None).cast("double"))
    rest = silver.exceptAll(d).exceptAll(t)
    out = _first(audits.audit_null_pattern(rest.unionByName(swapped_d).unionByName(swapped_t)))
    for check in ("distance", "time_multi_day"):
        assert out[check].expected_rows - out[check].null_rows == clean[check].expected_rows - clean[check].null_rows
    assert out["distance"].violations == 1 and out["time_multi_day"].violations == 1


def test_null_dates_threshold(spark, pipe):
    silver = pipe.table(P.SILVER)
    broken = silver.withColumn("start_date", F.when(F.rand(3) < 0.01, None).otherwise(F.col("start_date")))
    r = audits.audit_null_dates(broken).first()
    assert r.pct_null_start > 0.1 and r.within_threshold is False


def test_primary_keys_report_repeated_row(spark, pipe):
    ev = pipe.table(P.DIM_EVENT)
    out = audits.audit_primary_keys([("dim_event", "event_id", ev.unionByName(ev.limit(1)))]).first()
    assert out.total_rows == out.unique_keys + 1 and out.matches is False


def test_foreign_keys_count_orphans(spark, pipe):
    star = pipe.star()
    victim = star.fact.groupBy("event_id").count().orderBy(F.desc("count")).first()
    events = star.dim_event.where(F.col("event_id") != victim.event_id)
    fact = star.fact
    first_id = fact.agg(F.min("result_id")).first()[0]
    fact = (fact.withColumn("start_date_id", F.when(F.col("result_id") == first_id, None).otherwise(F.col("start_date_id")))
            .withColumn("country_code", F.when(F.col("result_id") == first_id + 1, None).otherwise(F.col("country_code"))))
    base = _first(q.audit_foreign_keys(spark, data_dir("sf0.001")))
    out = _first(audits.audit_foreign_keys(fact, [
        ("event_id", events, "event_id", True),
        ("country_code", star.dim_country, "country_code", True),
        ("start_date_id", star.dim_date, "date_id", False),
    ]))
    assert out["event_id"].orphan_rows == victim["count"]
    assert out["start_date_id"].orphan_rows == 0
    assert out["country_code"].orphan_rows in (base["country_code"].orphan_rows, base["country_code"].orphan_rows + 1)


def test_leaderboard_ties_keep_lowest_result_ids(spark, pipe):
    star = pipe.star()
    event = star.fact.where("event_type = 'distance'").groupBy("event_id").count().orderBy(F.desc("count")).first().event_id
    countries = star.dim_country.select("country_code").distinct().limit(1).first()[0]
    tied_ids = [r.result_id for r in star.fact.where(F.col("event_id") == event).orderBy("result_id").limit(12).collect()]
    fact = star.fact.withColumn(
        "performance_seconds",
        F.when(F.col("result_id").isin(tied_ids), F.lit(1)).otherwise(F.col("performance_seconds")))
    fact = fact.withColumn("country_code", F.when(F.col("result_id").isin(tied_ids), F.lit(countries))
                           .otherwise(F.col("country_code")))
    dim_country = star.dim_country.dropDuplicates(["country_code"])
    board = distance_fastest_ten_per_event(Star(fact, star.dim_event, star.dim_athlete, dim_country, star.dim_date))
    name = star.dim_event.where(F.col("event_id") == event).first().event_name
    top = board.where(F.col("event_name") == name).orderBy("rank_in_event").collect()
    assert [r.performance_seconds for r in top] == [1] * 10
    assert [r.rank_in_event for r in top] == list(range(1, 11))

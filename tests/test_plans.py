"""Plan properties of the pipeline: no Python UDFs, no single-task exchange of the data, and
results that do not depend on the partition count."""

import os

from racestar.plans import pipeline as P
from racestar.plans import queries as q
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_single_partition_in_refresh_plans(spark):
    pipe = q.pipeline_for(spark, data_dir("sf0.001"))
    for name in [P.SILVER, P.FACT]:
        pipe.table(name)
    from racestar.plans import silver as S, gold as G

    kept = S.kept_results(pipe.table(P.BRONZE))
    plans = [
        _plan(S.silver_from_keys(kept, pipe.table(P.EVENT_KEYS), pipe.table(P.ATHLETE_KEYS), pipe.table(P.LOOKUP))),
        _plan(G.fact_rows(pipe.table(P.SILVER), pipe.table(P.DIM_DATE))),
        _plan(G.dim_athlete(pipe.table(P.SILVER))),
    ]
    for text in plans:
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "SinglePartition" not in text


def test_views_push_type_filter_to_partitions(spark):
    star = q.pipeline_for(spark, data_dir("sf0.001")).star()
    from racestar.plans.views import distance_avg_time_by_age_group

    text = distance_avg_time_by_age_group(star)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_type" in text


def test_results_do_not_depend_on_shuffle_partitions(spark, tmp_path):
    from racestar.plans.pipeline import RacePipeline

    folder = data_dir("sf0.001")
    outs = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            pipe = RacePipeline.for_folder(spark, folder, str(tmp_path / f"p{parts}"))
            outs.append(sorted(map(tuple, pipe.table(P.FACT).collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[1]


def test_second_refresh_changes_nothing(spark, tmp_path):
    from racestar.plans.pipeline import RacePipeline

    pipe = RacePipeline.for_folder(spark, data_dir("sf0.001"), str(tmp_path / "wh"))
    first = sorted(map(tuple, pipe.full_refresh().collect()))
    fact1 = sorted(map(tuple, pipe.table(P.FACT).collect()), key=str)
    second = sorted(map(tuple, pipe.full_refresh().collect()))
    fact2 = sorted(map(tuple, pipe.table(P.FACT).collect()), key=str)
    assert first == second and fact1 == fact2
    assert spark.table("gold.fct_results").count() == len(fact1)


def test_event_dimension_from_keys_equals_distinct_silver_events(spark):
    from racestar.plans import gold as G

    pipe = q.pipeline_for(spark, data_dir("odd"))
    a = sorted(map(tuple, G.dim_event(pipe.table(P.SILVER)).collect()), key=repr)
    b = sorted(map(tuple, G.dim_event_from_keys(pipe.table(P.EVENT_KEYS)).collect()), key=repr)
    assert a == b


def test_spread_only_when_the_scan_is_narrow(spark, tmp_path):
    from racestar.operators.partitioning import file_row_key, spread

    path = str(tmp_path / "wide")
    spark.range(0, 20000, numPartitions=16).write.parquet(path)
    wide = spark.read.parquet(path)
    assert spread(wide, min_partitions=8, key=file_row_key()) is wide
    narrow = spark.read.parquet(path).coalesce(1)
    spread_out = spread(narrow, min_partitions=8)
    assert spread_out.rdd.getNumPartitions() == 8
    assert sorted(r.id for r in spread_out.collect()) == list(range(20000))


def test_leaderboards_limit_each_event_before_the_shuffle(spark):
    star = q.pipeline_for(spark, data_dir("sf0.001")).star()
    from racestar.plans.views import distance_fastest_ten_per_event

    text = _plan(distance_fastest_ten_per_event(star))
    final = text.index("row_number(), 10, Final")
    exchange = text.index("Exchange hashpartitioning(event_id")
    partial = text.index("row_number(), 10, Partial")
    assert final < exchange < partial


def _some_results(spark):
    """Raw results made up for the test: known and unknown athletes, a repeated row, two dropped rows."""
    from racestar.config import RAW_SCHEMA

    row = (2019, "05.05.2019", "Lake Run", "50km", 9, "4:07:32 h", "Lake Club", "GER", 1980.0, "F", "W35", "12.1", 7)
    changed = [{}, {}, {12: None}, {12: 8, 3: "24h", 5: "127.5 km"}, {2: None, 12: 9}, {3: None}, {8: 1800.0, 12: 7}]
    rows = [tuple(c.get(n, v) for n, v in enumerate(row)) for c in changed]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _built_from(spark, tmp_path, raw):
    from racestar.config import COUNTRY_SCHEMA
    from racestar.plans.pipeline import RacePipeline

    raw.write.parquet(str(tmp_path / "in" / "race_results.parquet"))
    lookup = [("GER", "Germany", "Europe"), ("FRA", "France", "Europe")]
    spark.createDataFrame(lookup, "country_code string, country_name string, continent string").select(
        *COUNTRY_SCHEMA.names).write.parquet(str(tmp_path / "in" / "country_codes.parquet"))
    pipe = RacePipeline.for_folder(spark, str(tmp_path / "in"), str(tmp_path / "wh"))
    pipe.table(P.SILVER)
    return pipe


def test_silver_results_are_shuffled_by_athlete_alone(spark, monkeypatch, tmp_path):
    from racestar.plans import silver as S

    pipe = _built_from(spark, tmp_path, _some_results(spark))
    kept = S.kept_results(pipe.table(P.BRONZE))
    keys = pipe.table(P.EVENT_KEYS), pipe.table(P.ATHLETE_KEYS), pipe.table(P.LOOKUP)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = S.silver_from_keys(kept, *keys)
        assert "hashpartitioning(coalesce(event_name" not in _plan(few)
        monkeypatch.setattr(S, "EVENTS_IN_MEMORY", 0)
        many = S.silver_from_keys(kept, *keys)
        assert "hashpartitioning(coalesce(event_name" in _plan(many)
        assert few.count() == 5
        assert sorted(map(tuple, few.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_results_keep_raw_texts_only_when_dropped(spark):
    from racestar.config import RAW_NAMES
    from racestar.plans import silver as S

    raw = _some_results(spark)
    stored = S.without_parsed_texts(S.classified_results(raw))
    assert stored.where("reason IS NULL AND coalesce(athlete_performance, event_dates, athlete_average_speed) IS NOT NULL").count() == 0
    dropped = S.rejected_from_classified(stored)
    assert dropped.count() == 2
    assert dropped.columns == [*RAW_NAMES, "reason"]
    assert sorted(map(tuple, dropped.collect()), key=repr) == sorted(map(tuple, S.rejected_results(raw).collect()), key=repr)


def test_only_rows_with_repeated_hashes_are_compared_in_full(spark):
    from racestar.operators.dedup import duplicate_rows

    rows = [(1, None), (1, None), (None, 1), (2, 3), (None, None), (None, None), (None, None), (4, 5)]
    found = duplicate_rows(spark.createDataFrame(rows, "a int, b int"), ["a", "b"])
    assert "LeftSemi" in _plan(found)
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, None, 2), (None, None, 3)]

"""Merging delivered results into silver, checked against a plain Python merge."""

import datetime as dt

from pyspark.sql import functions as F

from racestar.config import RAW_SCHEMA, SILVER_COLUMNS
from racestar.operators.staging import Staging
from racestar.plans import pipeline as P
from racestar.plans.silver import clean_stream_rows
from racestar.plans.upsert import upsert_silver

SILVER_SCHEMA = ("event_id bigint, event_name string, year_of_event int, start_date date, end_date date, "
                 "event_distance_value double, event_distance_unit string, event_type string, "
                 "event_num_finishers int, athlete_id bigint, athlete_country string, "
                 "athlete_year_of_birth int, age_at_event int, athlete_gender string, "
                 "athlete_age_category string, athlete_club string, performance_unit string, "
                 "performance_distance double, performance_seconds int, country_name string, continent string")
DELIVERED_SCHEMA = (SILVER_SCHEMA.replace("event_id bigint, ", "")
                    + ", source_file string, arrived_at timestamp_ntz")


def silver_row(event_id, name, year, athlete_id, seconds):
    d = dt.date(year, 6, 1)
    return (event_id, name, year, d, d, 50.0 if name != "B" else 100.0, "km", "distance", 10, athlete_id,
            "SWE", 1980, year - 1980, "F", "W40", "Club", "h", None, seconds, "Sweden", "Europe")


def delivered_row(name, year, source_athlete, seconds, source_file, hour):
    row = list(silver_row(0, name, year, source_athlete, seconds))[1:]
    return tuple(row) + (source_file, dt.datetime(2023, 1, 1, hour))


def test_upsert_replaces_matches_and_inserts_new(spark):
    silver = spark.createDataFrame([
        silver_row(1, "A", 2020, 1, 3600),
        silver_row(1, "A", 2020, 2, 3700),
        silver_row(2, "B", 2021, 1, 9000),
        silver_row(2, "B", 2021, 1, 9001),
    ], SILVER_SCHEMA)
    events = spark.createDataFrame([("A", 50.0, "km", 1), ("B", 100.0, "km", 2)],
                                   "event_name string, event_value double, event_unit string, event_id bigint")
    athletes = spark.createDataFrame([(10, 1), (20, 2)], "source_athlete_id bigint, athlete_id bigint")
    delivered = spark.createDataFrame([
        delivered_row("A", 2020, 10, 3500, "f1.csv", 1),
        delivered_row("A", 2020, 10, 3400, "f2.csv", 5),
        delivered_row("B", 2021, 10, 8000, "f1.csv", 1),
        delivered_row("C", 2022, 30, 4000, "f1.csv", 1),
        delivered_row("B", 2022, 20, 8500, "f1.csv", 1),
    ], DELIVERED_SCHEMA)
    merged, ev, ath = upsert_silver(silver, events, athletes, delivered)
    got = sorted((r.event_id, r.year_of_event, r.athlete_id, r.performance_seconds)
                 for r in merged.select(*SILVER_COLUMNS).collect())
    assert got == sorted([
        (1, 2020, 1, 3400),   # replaced by the latest delivery
        (1, 2020, 2, 3700),   # untouched
        (2, 2021, 1, 8000),   # both old rows of the key replaced by one
        (3, 2022, 3, 4000),   # new event and athlete get the next ids
        (2, 2022, 2, 8500),   # new edition of a known event
    ])
    assert sorted((r.event_name, r.event_id) for r in ev.collect()) == [("A", 1), ("B", 2), ("C", 3)]
    assert sorted((r.source_athlete_id, r.athlete_id) for r in ath.collect()) == [(10, 1), (20, 2), (30, 3)]


def test_feed_upsert_rewrites_only_touched_years(spark, tmp_path):
    import os

    from racestar.config import RAW_NAMES
    from racestar.plans import pipeline as P
    from racestar.plans.pipeline import RacePipeline
    from racestar.plans.silver import clean_stream_rows
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    pipe = RacePipeline.for_folder(spark, folder, str(tmp_path / "wh"))
    feed = spark.read.parquet(os.path.join(folder, "result_feed.parquet"))
    delivered = clean_stream_rows(feed.select(*RAW_NAMES, "source_file", "arrived_at"),
                                  pipe.table(P.LOOKUP), ["source_file", "arrived_at"])
    expected, _, _ = upsert_silver(pipe.table(P.SILVER), pipe.table(P.EVENT_KEYS),
                                   pipe.table(P.ATHLETE_KEYS), delivered)

    pipe.star()
    pipe.partition_silver()
    root = pipe.warehouse.path(P.SILVER).replace("file:", "")
    fed_years = {r[0] for r in delivered.select("year_of_event").distinct().collect()}

    def files():
        out = {}
        for d in os.listdir(root):
            if d.startswith("year_of_event="):
                out[d] = sorted(os.listdir(os.path.join(root, d)))
        return out

    before = files()
    merged = pipe.upsert(delivered)
    after = files()
    untouched = [d for d in before if d.split("=")[1] not in {str(y) for y in fed_years}]
    assert untouched and all(before[d] == after[d] for d in untouched)
    got = sorted(map(tuple, merged.select(*SILVER_COLUMNS).collect()), key=repr)
    want = sorted(map(tuple, expected.select(*SILVER_COLUMNS).collect()), key=repr)
    assert got == want
    assert pipe.table(P.SILVER).count() == pipe.table(P.FACT).count() == len(want)
    events = {r.event_id for r in merged.select("event_id").distinct().collect()}
    assert {r.event_id for r in pipe.table(P.DIM_EVENT).collect()} == events


def test_merged_results_are_written_once(spark, tmp_path, monkeypatch):
    """Merging writes the results of a touched year straight into silver, without a copy in between."""
    def raw(athlete, hours):  # made-up result
        return (2021, "05.06.2021", "Race", "50km", 10, f"{hours}:00:00 h", "Club", "SWE", 1980.0, "F", "W40", "10.0", athlete)

    spark.createDataFrame([raw(i, 5) for i in range(20)], RAW_SCHEMA).write.parquet(str(tmp_path / "race_results.parquet"))
    spark.createDataFrame([("SWE", "Sweden", "Europe")], "country_code string, country_name string, continent string").write.parquet(
        str(tmp_path / "country_codes.parquet"))
    pipe = P.RacePipeline.for_folder(spark, str(tmp_path), str(tmp_path / "wh"))
    pipe.table(P.SILVER)
    lineage = {"source_file": F.lit("f.csv"), "arrived_at": F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")}
    delivered = spark.createDataFrame([raw(3, 4), raw(99, 6)], RAW_SCHEMA).withColumns(lineage)
    copied, keep = [], Staging.keep

    def counted(staging, df):
        kept = keep(staging, df)
        copied.append(kept.count())
        return kept

    monkeypatch.setattr(Staging, "keep", counted)
    merged = pipe.upsert(clean_stream_rows(delivered, pipe.table(P.LOOKUP), list(lineage)))
    assert copied and max(copied) == 2
    assert merged.count() == 21 and merged.agg(F.min("performance_seconds")).first()[0] == 4 * 3600

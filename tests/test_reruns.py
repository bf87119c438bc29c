"""What a second run finds: tables of an earlier process, changed inputs, and results of unknown athletes."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from racestar.config import RAW_HEADERS, RAW_NAMES, SILVER_COLUMNS
from racestar.operators.profiling import approx_distinct
from racestar.plans import pipeline as P
from racestar.plans import queries
from racestar.plans.bronze import read_countries, read_raw_results
from racestar.plans.silver import clean_stream_rows
from racestar.plans.upsert import upsert_silver
from racestar.sources.csv import write_csv
from racestar.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_tables_outlast_the_object_that_wrote_them(spark, tmp_path):
    first = Warehouse(spark, str(tmp_path), register=False)
    first.write(spark.range(3), "bronze.t")
    first.write(spark.range(4).withColumn("part", F.lit("a")), "gold.p", partition_by=["part"])
    second = Warehouse(spark, str(tmp_path), register=False)
    assert second.read("bronze.t").count() == 3 and second.read("gold.p").columns == ["id", "part"]
    assert second.write(spark.range(5), "bronze.t").count() == 5
    assert Warehouse(spark, str(tmp_path), register=False).read("bronze.t").count() == 5


def test_save_modes(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path), register=False)
    assert house.write(spark.range(3), "a.t", mode="error").count() == 3
    with pytest.raises(FileExistsError):
        house.write(spark.range(4), "a.t", mode="error")
    assert house.write(spark.range(4), "a.t", mode="ignore").count() == 3
    assert house.write(spark.range(4), "a.t", mode="append").count() == 7
    with pytest.raises(ValueError):
        house.write(spark.range(4), "a.t", mode="replace")


def test_queries_follow_a_changed_input(spark, tmp_path):
    for name in ("race_results", "country_codes"):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    before = queries.timed_performances(spark, str(tmp_path)).count()
    fewer = spark.read.parquet(os.path.join(data_dir("sf0.001"), "race_results.parquet")).limit(1000).toPandas()
    fewer.to_parquet(tmp_path / "race_results.parquet")
    assert queries.timed_performances(spark, str(tmp_path)).count() < before


def test_unknown_athletes_never_replace_one_another(spark, tmp_path):
    pipe = P.RacePipeline.for_folder(spark, data_dir("odd"), str(tmp_path))
    silver, athletes = pipe.table(P.SILVER), pipe.table(P.ATHLETE_KEYS)
    nobody = athletes.where("source_athlete_id is null").first().athlete_id
    raw = pipe.table(P.BRONZE).where("athlete_id is null").select(*RAW_NAMES)
    lineage = {"source_file": F.lit("late.csv"), "arrived_at": F.lit("2023-05-01").cast("timestamp_ntz")}
    same = clean_stream_rows(raw.withColumns(lineage), pipe.table(P.LOOKUP), list(lineage))
    other = same.limit(1).withColumn("age_at_event", F.lit(99))
    merged, _, _ = upsert_silver(silver, pipe.table(P.EVENT_KEYS), athletes, same.unionByName(other))
    unknown = F.col("athlete_id") == nobody
    assert merged.where(unknown).count() == silver.where(unknown).count() + 1
    assert merged.select(*SILVER_COLUMNS).count() == silver.count() + 1


def test_empty_text_is_a_value(spark):
    frame = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert approx_distinct(frame).first().approx_distinct == 3


def test_refresh_from_csv_equals_one_from_parquet(spark, tmp_path):
    folder = data_dir("odd")
    odd_name = F.when(F.col("athlete_id") % 7 == 0, F.lit('made up,\nwith a "break"')).otherwise(F.col("event_name"))
    results = read_raw_results(spark, f"{folder}/race_results.parquet").withColumn("event_name", odd_name)
    results.write.parquet(f"{tmp_path}/results.parquet")
    write_csv(results.toDF(*RAW_HEADERS), f"{tmp_path}/results.csv")
    write_csv(read_countries(spark, f"{folder}/country_codes.parquet"), f"{tmp_path}/countries.csv")
    from_csv = P.RacePipeline(spark, f"{tmp_path}/results.csv", f"{tmp_path}/countries.csv", f"{tmp_path}/a")
    plain = P.RacePipeline(spark, f"{tmp_path}/results.parquet", f"{folder}/country_codes.parquet", f"{tmp_path}/b")
    for name in (P.BRONZE, P.SILVER, P.DIM_COUNTRY):
        one, other = from_csv.table(name), plain.table(name)
        assert one.count() == other.count() > 0
        assert one.exceptAll(other).isEmpty()

"""The warehouse from delivered files: what a second run, a new session and a changed file find."""

import os

from pyspark.sql import functions as F
from racestar.plans.bronze import read_countries, read_raw_results
from racestar.sources.csv import has_line_breaks, read_csv, write_csv
from tests.conftest import data_dir


def test_csv_without_line_breaks_is_split(spark, tmp_path):
    plain, broken = str(tmp_path / "plain.csv"), str(tmp_path / "broken.csv")
    rows = spark.range(5000).select("id", F.lit('said "yes", twice').alias("text")).coalesce(1)
    write_csv(rows, plain)
    write_csv(rows.union(spark.createDataFrame([(9, "a\nb"), (10, "c\rd")], "id long, text string")), broken)
    assert not has_line_breaks(spark, plain) and has_line_breaks(spark, broken)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert read_csv(spark, plain, rows.schema).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_csv(spark, broken, rows.schema).where("id IN (9, 10)").count() == 4
    assert {r.text for r in read_csv(spark, broken, rows.schema).collect()} == {'said "yes", twice', "a\nb", "c\rd"}


def test_refresh_leaves_only_current_versions(spark, tmp_path):
    from racestar.plans.pipeline import REFRESH_TABLES, RacePipeline

    pipe = RacePipeline.for_folder(spark, data_dir("sf0.001"), str(tmp_path))
    pipe.full_refresh()
    pipe.full_refresh()
    assert [len(os.listdir(tmp_path / name.replace(".", "/"))) for name in REFRESH_TABLES] == [1] * len(REFRESH_TABLES)

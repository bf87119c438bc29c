"""CSV and layer-table round trips keep every value, including awkward ones."""

import os

from pyspark.sql import functions as F

from racestar.config import HEADER_TO_NAME, RAW_HEADER_SCHEMA, RAW_HEADERS, RAW_NAMES, RAW_SCHEMA
from racestar.sources.csv import read_csv, write_csv
from racestar.sources.warehouse import Warehouse

# Made-up rows for the test: commas, quotes, accents, padded and empty text, NULLs.
ODD_ROWS = [
    (2019, "05.-06.09.2015", 'Ultra, "the" race', "100km", 50, "9:00:00 h", "  Club  Ä ", "swe",
     1980.5, "M", "M40", "11.1", 1),
    (None, "", "", "", None, "", "", "", None, "", "", "", None),
    (None, None, None, None, None, None, None, None, None, None, None, None, None),
    (1798, " 1.3.1798", "Étoile\tnuit", "6d", 7, "700.000 km", None, " GER", 1760.0, "X", "MU23", "5.5",
     9_000_000_000),
]


def test_csv_round_trip_with_declared_schema(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, RAW_SCHEMA).toDF(*RAW_HEADERS)
    path = str(tmp_path / "csv")
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, schema=RAW_HEADER_SCHEMA, header=True, rename=HEADER_TO_NAME)
    assert back.columns == RAW_NAMES
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_ROWS, key=str)


def test_csv_header_and_inference_switches(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS[:1], RAW_SCHEMA).toDF(*RAW_HEADERS)
    path = str(tmp_path / "csv")
    write_csv(df.coalesce(1), path)
    inferred = read_csv(spark, path, header=True, infer_schema=True)
    assert dict(inferred.dtypes)["Year of event"] == "int"
    strings = read_csv(spark, path, header=True, infer_schema=False)
    assert set(dict(strings.dtypes).values()) == {"string"}
    no_header = read_csv(spark, path, header=False)
    assert no_header.count() == 2


def test_layer_table_keeps_header_names_and_replaces_schema(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame(ODD_ROWS, RAW_SCHEMA).toDF(*RAW_HEADERS)
    wh.write(df, "bronze.header_names_test")
    wh.write(df.limit(1), "bronze.header_names_test", mode="append")
    table = spark.table("bronze.header_names_test")
    assert table.columns == RAW_HEADERS and table.count() == len(ODD_ROWS) + 1
    wh.write(spark.range(3).withColumn("x", F.lit("a")), "bronze.header_names_test")
    assert spark.table("bronze.header_names_test").columns == ["id", "x"]
    assert os.path.isdir(wh.path("bronze.header_names_test"))

"""Bronze stage: land raw inputs unchanged, and load the country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racestar.config import (COUNTRY_SCHEMA, HEADER_TO_NAME, LOOKUP_DROPPED_CODE, RAW_HEADER_SCHEMA, RAW_NAMES,
                             RAW_SCHEMA)
from racestar.operators.partitioning import file_row_key, spread
from racestar.sources.csv import is_csv, read_csv


def read_raw_results(spark: SparkSession, path: str, spread_rows: bool = False) -> DataFrame:
    """The delivered results, Parquet or headed CSV (a path ending in .csv), bound to the declared
    13-column schema. With ``spread_rows`` an input with fewer splits than the cluster's parallelism
    is spread evenly over it first."""
    if is_csv(path):
        df = read_csv(spark, path, schema=RAW_HEADER_SCHEMA, rename=HEADER_TO_NAME)
        return spread(df) if spread_rows else df
    df = spark.read.schema(RAW_SCHEMA).parquet(path)
    if spread_rows:
        return spread(df, key=file_row_key()).select(*RAW_NAMES)
    return df.select(*RAW_NAMES)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """The delivered country lookup, Parquet or headed CSV, with its declared schema."""
    if is_csv(path):
        return read_csv(spark, path, schema=COUNTRY_SCHEMA)
    return spark.read.schema(COUNTRY_SCHEMA).parquet(path)


def country_lookup(countries: DataFrame, dropped_code: str = LOOKUP_DROPPED_CODE) -> DataFrame:
    """Lookup rows without a code or with the duplicate code; everything else unchanged."""
    return countries.where(F.col("country_code").isNotNull() & (F.col("country_code") != dropped_code))


def check_same_count(source: DataFrame, landed: DataFrame, what: str) -> int:
    """Raise when the landed table lost or gained rows; returns the row count."""
    n_source, n_landed = source.count(), landed.count()
    if n_source != n_landed:
        raise RuntimeError(f"{what}: {n_landed} rows landed for {n_source} source rows")
    return n_landed

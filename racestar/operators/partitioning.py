"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPREAD_KEY = "__spread_key"


def file_row_key() -> Column:
    """A deterministic, unique hash per row of a Parquet file scan (file path and row index),
    used to spread rows evenly without the local sort that round-robin needs."""
    return F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def spread(df: DataFrame, min_partitions: int | None = None, key: Column | None = None) -> DataFrame:
    """Spread ``df`` over ``min_partitions`` tasks (default: the cluster's parallelism) when
    its scan yields fewer, so CPU-heavy parsing of a small or single-row-group input is not
    confined to one task. Rows are hash-partitioned on ``key`` when given (it must be unique
    per row, e.g. :func:`file_row_key`, so repeated rows do not pile up in one task) and
    round-robin otherwise. A large input already has enough splits and is left as is,
    without a shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    if key is None:
        return df.repartition(target)
    cols = df.columns
    return df.withColumn(_SPREAD_KEY, key).repartition(target, _SPREAD_KEY).select(*cols)

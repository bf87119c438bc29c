"""Duplicate detection over whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.operators.keys import checkpointed


def duplicate_rows(df: DataFrame, columns: Sequence[str], copies_col: str = "copies") -> DataFrame:
    """Distinct rows (over ``columns``, NULL equal to NULL) that occur more than once, with
    their number of copies.

    Hashes of the rows are counted first, which takes a few bytes a row. Only rows whose hash occurs
    again are then compared in full. Both counts combine map-side, so a row repeated many times costs
    one partial count per task."""
    hashed = df.withColumn("__row_hash", F.xxhash64(*columns))
    again = hashed.groupBy("__row_hash").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select("__row_hash")
    # Stored first, so that its size is known: few repeated hashes go to the rows, not the rows to them.
    counts = hashed.join(checkpointed(again), "__row_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias(copies_col))
    return counts.where(F.col(copies_col) > 1)

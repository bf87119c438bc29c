"""Join operators: lookup enrichment and orphan detection.

None of them fixes the kind of join: adaptive execution broadcasts a side by its measured size and
splits hot keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                keep: Sequence[str], how: str = "left") -> DataFrame:
    """Add the ``keep`` columns of ``lookup`` matched on ``left_key = right_key``.

    With ``how='left'`` unmatched rows stay with NULLs; a key repeated in the lookup repeats
    the row, as an equality join does. The lookup's key column is not carried over.
    """
    right = lookup.select(F.col(right_key).alias("__lookup_key"), *keep)
    joined = df.join(right, df[left_key] == right["__lookup_key"], how)
    return joined.drop("__lookup_key")


def orphan_rows(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                null_is_orphan: bool = True) -> DataFrame:
    """Fact rows whose key equals no key of the dimension (an anti join).

    A NULL fact key never equals anything; ``null_is_orphan=False`` excuses it instead.
    """
    keys = dim.select(F.col(dim_key).alias("__dim_key")).where(F.col("__dim_key").isNotNull())
    rows = fact if null_is_orphan else fact.where(F.col(fact_key).isNotNull())
    return rows.join(keys, rows[fact_key] == keys["__dim_key"], "left_anti")

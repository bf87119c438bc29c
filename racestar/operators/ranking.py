"""Top-N operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1..n within each group by ``order``.

    With a literal bound, Spark plans a partial group limit before the shuffle, so a group
    holding a large share of the rows sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= F.lit(n))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` over the whole frame (a take-ordered plan)."""
    return df.orderBy(*order).limit(n)

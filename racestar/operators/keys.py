"""Gapless, ordered surrogate keys computed without a single-partition window.

A global ``row_number()`` or ``dense_rank()`` with no ``PARTITION BY`` moves every row into one
task. Here rows are range-partitioned on the sort key instead; each row's position inside its
(sorted) partition is captured by ``monotonically_increasing_id`` and the frame is materialised,
because range boundaries are sampled and could differ between two evaluations. Per-partition
row counts (one row per partition, so their size is bounded by the partition count) become
running offsets, and id = offset + position + 1. The only shuffle of the data is the range
partitioning itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racestar.operators.staging import Staging

_ROW_TAG = "__row_tag"
_PART = "__part"
_POS_MASK = (1 << 33) - 1


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a frame on shared storage for as long as the application runs, and return it read
    back, which cuts its lineage. Unlike ``DataFrame.checkpoint`` this computes the frame once."""
    return Staging(df.sparkSession).keep(df)


def number_rows(df: DataFrame, order: Sequence[str | Column], id_col: str,
                num_partitions: int | None = None,
                materialize: Callable[[DataFrame], DataFrame] = checkpointed,
                leave_out: Sequence[str] = ()) -> DataFrame:
    """Add ``id_col`` numbering all rows 1..n in ``order`` (ascending columns NULLs first by
    default); equal sort keys get distinct, consecutive numbers in arbitrary order.

    Same values as ``row_number().over(Window.orderBy(order))``, but distributed. Columns in
    ``leave_out`` only serve the order and aren't in the result.
    """
    exprs = _order_exprs(order)
    ranged = (df.repartitionByRange(num_partitions, *exprs) if num_partitions
              else df.repartitionByRange(*exprs))
    tagged = ranged.sortWithinPartitions(*exprs).withColumn(_ROW_TAG, F.monotonically_increasing_id()).drop(*leave_out)
    staged = materialize(tagged)
    part = F.shiftright(F.col(_ROW_TAG), 33)
    sizes = staged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: a running total over it is tiny and safe to broadcast.
    offsets = sizes.select(
        _PART,
        (F.sum("__rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, subset=["__offset"])
    out = staged.join(F.broadcast(offsets), part == F.col(_PART), "inner")
    new_id = F.col("__offset") + F.col(_ROW_TAG).bitwiseAND(F.lit(_POS_MASK)) + F.lit(1)
    return out.select(*[F.col(c) for c in df.columns if c not in leave_out], new_id.cast("bigint").alias(id_col))


def dense_ids(df: DataFrame, key_cols: Sequence[str], id_col: str,
              num_partitions: int | None = None,
              materialize: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """Distinct key rows of ``df`` with ``id_col`` 1..n in ascending key order, NULLs first.

    Same values as ``dense_rank().over(Window.orderBy(keys))`` restricted to one row per key.
    The distinct step aggregates map-side first, so a key holding a large share of the rows
    collapses before any shuffle.
    """
    keys = df.select(*key_cols).distinct()
    return number_rows(keys, list(key_cols), id_col, num_partitions, materialize)


def attach_ids(df: DataFrame, keyed: DataFrame, key_cols: Sequence[str], id_col: str,
               broadcast: bool = False) -> DataFrame:
    """Join ``keyed`` (key columns plus ``id_col``) onto ``df`` with NULL-safe key equality,
    since a NULL key also carries an id. ``broadcast`` is for a ``keyed`` whose size the
    caller has checked; otherwise the planner picks the join from measured sizes and
    adaptive execution splits skewed partitions."""
    renamed = keyed.select(*[F.col(c).alias(f"__k_{c}") for c in key_cols], F.col(id_col))
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = [df[c].eqNullSafe(renamed[f"__k_{c}"]) for c in key_cols]
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"__k_{c}" for c in key_cols])

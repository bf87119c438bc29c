"""Profiling operators. Each computes its figures for many columns in one scan and returns
a long-format DataFrame (one row per column or value)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HLL_LG_K = 14  # about 0.8% relative standard error; exact below a few hundred values


def table_size(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, num_rows, num_columns."""
    return df.agg(F.count(F.lit(1)).alias("num_rows")).select(
        F.lit(name).alias("table_name"), F.col("num_rows"),
        F.lit(len(df.columns)).cast("int").alias("num_columns"),
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of several tables, one row each."""
    frames = [table_size(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot_row(df: DataFrame, names: Sequence[str], per_column: Mapping[str, Sequence[Column]],
                 fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Aggregate ``per_column`` expressions in one pass, then turn the single wide row into one
    row per column name. ``fields`` gives (field name, SQL type) of each expression."""
    aggs = []
    for i, name in enumerate(names):
        for j, expr in enumerate(per_column[name]):
            aggs.append(expr.alias(f"__c{i}_{j}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(f"__c{i}_{j}").cast(t).alias(fname) for j, (fname, t) in enumerate(fields)],
        )
        for i, name in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, null_rows for every column, in one scan."""
    cols = list(columns or df.columns)
    per = {c: [F.count_if(F.col(c).isNull())] for c in cols}
    return _unpivot_row(df, cols, per, [("null_rows", "bigint")])


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max (as doubles) per numeric column, in one scan."""
    per = {}
    for c in columns:
        x = F.col(c).cast("double")
        per[c] = [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]
    return _unpivot_row(df, list(columns), per, [("count", "bigint"), ("mean", "double"),
                                                ("stddev", "double"), ("min", "double"),
                                                ("max", "double")])


def _hll_input(df: DataFrame, c: str) -> Column:
    """A value the HLL sketch accepts that keeps distinct values distinct."""
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, (T.IntegerType, T.LongType)):
        return col
    if isinstance(dt, (T.ShortType, T.ByteType)):
        return col.cast("int")
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        # -0.0 equals 0.0; every other double has its own bit pattern.
        normalized = F.when(col == 0, F.lit(0.0)).otherwise(col.cast("double"))
        return F.when(col.isNotNull(), F.xxhash64(normalized))
    # The sketch itself would pass over empty text.
    return F.when(col.isNotNull(), F.xxhash64(col))


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None,
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct non-NULL values per column from HLL sketches, in one scan.

    Sketches merge map-side, so each task ships a few kilobytes per column regardless of the
    data size. Small cardinalities are held as exact coupon lists."""
    cols = list(columns or df.columns)
    per = {c: [F.hll_sketch_estimate(F.hll_sketch_agg(_hll_input(df, c), lg_k))] for c in cols}
    return _unpivot_row(df, cols, per, [("approx_distinct", "bigint")])


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per column, a NULL counting as one value when present.

    Every column is deduplicated by itself and on its own type, so each scan reads one column and
    combines repeated values before the shuffle."""
    frames = [df.select(c).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))
              .select(F.lit(c).alias("column_name"), "distinct_values") for c in columns or df.columns]
    return reduce(DataFrame.unionByName, frames)


def _value_count_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ])).alias("t")
    ).select("t.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("num_rows"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value (as text, NULL kept), num_rows for each value of each column,
    most frequent first within a column; one scan for all columns."""
    return _value_count_rows(df, columns).orderBy("column_name", F.desc("num_rows"), F.asc_nulls_first("value"))


def top_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """The ``k`` most frequent values of each column (ties broken by value), NULL included.

    All columns are counted in one scan and ranked in one window whose literal bound (the
    largest ``k``) lets Spark keep only that many rows per column in each task before the
    shuffle; each column's own ``k`` is applied after."""
    from racestar.operators.ranking import top_n_per_group

    counts = _value_count_rows(df, list(limits))
    ranked = top_n_per_group(counts, ["column_name"], [F.desc("num_rows"), F.asc_nulls_first("value")],
                             max(limits.values()), "__r")
    bound = None
    for c, k in limits.items():
        bound = F.when(F.col("column_name") == c, k) if bound is None else bound.when(F.col("column_name") == c, k)
    return ranked.where(F.col("__r") <= bound).orderBy("column_name", "__r").drop("__r")


def sorted_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All distinct non-NULL values of each column, ascending by code point."""
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ])).alias("t")
    ).select("t.*").where(F.col("value").isNotNull()).distinct()
    return stacked.orderBy("column_name", "value")


def distinct_sample(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Up to ``n`` distinct combinations of ``columns`` (NULL equal to NULL), the first by
    sort order so the sample is reproducible."""
    return df.select(*columns).distinct().orderBy(*[F.asc_nulls_first(c) for c in columns]).limit(n)

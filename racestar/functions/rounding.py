"""Exact decimal rounding of means and extremes, half away from zero.

A mean computed in floating point and then rounded can land on the wrong side of a .5 boundary.
These helpers keep the sum exact (integer, or decimal for measured distances) and do the final
division and rounding in integer arithmetic, so the result depends only on the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal scale at which distances are summed exactly (micro-units).
DISTANCE_SCALE = 6


def exact_sum_int(c: str | Column) -> Column:
    """Sum of an integer column as decimal(38,0), never overflowing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,0)"))


def exact_sum_distance(c: str | Column) -> Column:
    """Sum of a double column at DISTANCE_SCALE decimals, exact for values with that many."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.try_cast(f"decimal(38,{DISTANCE_SCALE})"))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """round(numerator / denominator, places) half away from zero, for a non-negative exact
    numerator (integer, or decimal with at most six places) and a positive integer denominator;
    NULL when the denominator is 0 or NULL. Returned as a double.

    With N the numerator in millionths and D the denominator, the result is
    floor((2*N*10^p + 10^6*D) / (2*10^6*D)) / 10^p, where the floor is taken exactly as
    (a - a mod b) / b on integral decimals.
    """
    scale = 10 ** places
    n_micro = (numerator.cast("decimal(38,6)") * F.lit(1000000)).cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    a = n_micro * F.lit(2 * scale) + d * F.lit(1000000)
    b = d * F.lit(2000000)
    q = ((a - a % b) / b).cast("bigint")
    return F.when(denominator > 0, q.cast("double") / F.lit(float(scale)))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round one double at ``places`` decimals, half away from zero, via its decimal text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.try_cast(f"decimal(38,{DISTANCE_SCALE})"), places).cast("double")

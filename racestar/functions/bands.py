"""Age bands used by the demographic views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racestar.config import AGE_BAND_ABOVE, AGE_BAND_BELOW, AGE_BANDS


def age_band(age: str | Column, bands=AGE_BANDS, below: str = AGE_BAND_BELOW,
             above: str = AGE_BAND_ABOVE) -> Column:
    """Label an age: ``below`` under the first band, the inner band's label inside it,
    ``above`` past the last band. A NULL age stays NULL."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull(), F.lit(None).cast("string")).when(a < bands[0][1], below)
    for label, lo, hi in bands:
        expr = expr.when(a.between(lo, hi), label)
    return expr.otherwise(above)

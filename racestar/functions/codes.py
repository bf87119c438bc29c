"""Country code normalisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from racestar.config import COUNTRY_ALIASES


def normalize_country(code: str | Column, aliases: Mapping[str, str] = COUNTRY_ALIASES,
                      upper_first: bool = True) -> Column:
    """Upper-case a code without trimming it, then map historic aliases to the lookup's code.
    With ``upper_first=False`` the input is taken as already upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    up = F.upper(c) if upper_first else c
    expr = None
    for old, new in aliases.items():
        expr = F.when(up == old, new) if expr is None else expr.when(up == old, new)
    return expr.otherwise(up) if expr is not None else up

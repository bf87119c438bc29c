"""Merging late-delivered results into an existing silver table without a rebuild.

A delivered result replaces the silver rows of the same athlete in the same edition of the
same event (event id, athlete id, event year) and is inserted when there are none. Events
and athletes first seen in the delivery get new ids after the current largest, so existing
ids stay stable. When a result was delivered more than once, the latest delivery wins. A result
without a source athlete id is only the same as one that equals it in every column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.config import SILVER_COLUMNS
from racestar.operators.keys import attach_ids, checkpointed, dense_ids

MERGE_KEY = ["event_id", "athlete_id", "year_of_event"]
OWN_COLUMNS = [c for c in SILVER_COLUMNS if c not in ("country_name", "continent")]  # not looked up


def with_file_times(delivered: DataFrame) -> DataFrame:
    """Give all rows of a delivered file one ``arrived_at``, the latest of its rows: a file counts as a whole."""
    times = delivered.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at"))
    return delivered.drop("arrived_at").join(times, "source_file").select(delivered.columns)


def extend_keys(existing: DataFrame, candidates: DataFrame, key_cols: list[str], id_col: str,
                materialize: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """Existing key rows plus the candidates' new keys numbered after the largest id."""
    renamed = existing.select(*[F.col(c).alias(f"__e_{c}") for c in key_cols])
    cand = candidates.select(*key_cols).distinct()
    cond = [cand[c].eqNullSafe(renamed[f"__e_{c}"]) for c in key_cols]
    new = cand.join(renamed, cond, "left_anti")
    # One scalar (the largest id in use) comes back to the driver.
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = dense_ids(new, key_cols, "__new_id", materialize=materialize)
    shifted = numbered.select(*key_cols, (F.col("__new_id") + F.lit(top)).cast("bigint").alias(id_col))
    return existing.select(*key_cols, id_col).unionByName(shifted)


def upsert_silver(silver: DataFrame, event_keys: DataFrame, athlete_keys: DataFrame,
                  delivered: DataFrame,
                  materialize: Callable[[DataFrame], DataFrame] = checkpointed
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge cleaned delivered rows (silver columns without event_id, the source athlete id
    as athlete_id, plus source_file and arrived_at) into ``silver``.

    ``event_keys`` holds (event_name, event_value, event_unit, event_id) and ``athlete_keys``
    (source_athlete_id, athlete_id). Returns the merged silver rows and both key tables."""
    latest, events, athletes = latest_results(event_keys, athlete_keys, delivered, materialize)
    return merge_results(silver, latest), events, athletes


def latest_results(event_keys: DataFrame, athlete_keys: DataFrame, delivered: DataFrame,
                   materialize: Callable[[DataFrame], DataFrame] = checkpointed
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a delivery says last about each result, with ids and ``source_athlete_id``; and both key
    tables with the delivery's new events and athletes."""
    rows = delivered.withColumnsRenamed({"event_distance_value": "event_value",
                                         "event_distance_unit": "event_unit",
                                         "athlete_id": "source_athlete_id"})
    events = extend_keys(event_keys, rows, ["event_name", "event_value", "event_unit"], "event_id",
                         materialize)
    athletes = extend_keys(athlete_keys, rows, ["source_athlete_id"], "athlete_id", materialize)
    keyed = attach_ids(attach_ids(rows, events, ["event_name", "event_value", "event_unit"], "event_id"),
                       athletes, ["source_athlete_id"], "athlete_id")
    keyed = keyed.withColumnsRenamed({"event_value": "event_distance_value",
                                      "event_unit": "event_distance_unit"})
    unknown = keyed.where(F.col("source_athlete_id").isNull())
    latest = _latest_delivery(keyed.where(F.col("source_athlete_id").isNotNull())).unionByName(unknown)
    return latest.select(*SILVER_COLUMNS, "source_athlete_id"), events, athletes


def merge_results(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver with the results of :func:`latest_results` in place of its own ones of the same key."""
    winners = latest.where(F.col("source_athlete_id").isNotNull())
    kept = _without_matches(silver, winners)
    # Unknown athletes share one id, so their results never replace one another.
    unknown = latest.where(F.col("source_athlete_id").isNull()).select(*SILVER_COLUMNS).distinct()
    unknown = _null_safe_join(unknown, silver.select(*SILVER_COLUMNS), SILVER_COLUMNS, "left_anti")
    return (kept.select(*SILVER_COLUMNS).unionByName(winners.select(*SILVER_COLUMNS))
            .unionByName(unknown.select(*SILVER_COLUMNS)))


def count_changes(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """One row: how many of the results in ``latest`` are new to silver, changed, and unchanged.

    A result has changed if the set of its rows differs, columns of the country lookup aside. A result
    without a known athlete is a row of its own, so it is new or unchanged."""
    same_keys = _null_safe_join(silver, latest.select(*MERGE_KEY).distinct(), MERGE_KEY, "left_semi")
    before = same_keys.select(*OWN_COLUMNS, F.lit(True).alias("was"), F.lit(False).alias("now"), F.lit(False).alias("alone"))
    after = latest.select(*OWN_COLUMNS, F.lit(False).alias("was"), F.lit(True).alias("now"),
                          F.col("source_athlete_id").isNull().alias("alone"))
    rows = before.unionByName(after).groupBy(*OWN_COLUMNS).agg(*[F.bool_or(c).alias(c) for c in ("was", "now", "alone")])
    results = rows.groupBy(*MERGE_KEY, F.when(F.col("alone"), F.struct(*OWN_COLUMNS)).alias("row")).agg(
        F.bool_or("was").alias("known"), F.bool_and(F.col("was") == F.col("now")).alias("same"), F.bool_or("now").alias("delivered"))
    return results.where("delivered").agg(
        F.count_if(~F.col("known")).alias("new_results"), F.count_if(F.col("known") & ~F.col("same")).alias("changed_results"),
        F.count_if(F.col("known") & F.col("same")).alias("unchanged_results"))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    out = left.join(renamed, cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop(*[f"__r_{c}" for c in cols])


def _latest_delivery(keyed: DataFrame) -> DataFrame:
    """Rows of the latest delivered file (by arrival, then file name) of each merge key."""
    latest = keyed.groupBy(*MERGE_KEY).agg(F.max(F.struct("arrived_at", "source_file")).alias("__last"))
    latest = latest.select(*MERGE_KEY, F.col("__last.arrived_at").alias("arrived_at"),
                           F.col("__last.source_file").alias("source_file"))
    return _null_safe_join(keyed, latest, MERGE_KEY + ["arrived_at", "source_file"], "left_semi")


def _without_matches(silver: DataFrame, winners: DataFrame) -> DataFrame:
    """Silver rows whose merge key no delivered row carries."""
    return _null_safe_join(silver, winners.select(*MERGE_KEY).distinct(), MERGE_KEY, "left_anti")


def touched_years(delivered: DataFrame) -> tuple[list[int], bool]:
    """The event years a delivery carries (one row per year reaches the driver, bounded by
    the calendar), and whether it has rows without a year."""
    years = [r[0] for r in delivered.select("year_of_event").distinct().collect()]
    return sorted(y for y in years if y is not None), any(y is None for y in years)


def rows_of_years(df: DataFrame, years: list[int], with_null: bool) -> DataFrame:
    """Rows of the given event years (a partition filter on a year-partitioned table)."""
    cond = F.col("year_of_event").isin(*years) if years else F.lit(False)
    if with_null:
        cond = cond | F.col("year_of_event").isNull()
    return df.where(cond)

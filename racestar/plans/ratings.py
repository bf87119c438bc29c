"""Race editions and athletes on one scale.

The logarithm of a finish time is taken as the edition's rating plus the athlete's. The ratings are those
with the least squared errors, with athletes held near the average the more strongly the fewer results
they have. Athletes' best ratings follow from the editions', which leaves a linear system in the editions
alone. It is solved by conjugate gradients. The results are shuffled by athlete once and held that way;
each step brings the editions' values to them, and everything else has one row per edition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racestar.operators.keys import attach_ids, dense_ids
from racestar.operators.staging import Staging
from racestar.plans.careers import EDITION, distinct_results

HELD = 2.0  # how many average results each athlete starts with
PRECISION = 1e-6  # how far the mean error of any edition may be from 0
MOST_STEPS = 200
EDITIONS_IN_MEMORY = 4_000_000  # up to so many editions, every task can hold a value for each


def course_ratings(results: DataFrame) -> DataFrame:
    """Ratings of fixed-distance editions (an average athlete's seconds) and of athletes (below 1 is
    faster than average), with the number of results behind each."""
    staging = Staging(results.sparkSession)
    timed = results.where("event_type = 'distance' AND performance_seconds > 0")
    editions = staging.keep(dense_ids(timed, EDITION, "edition", materialize=staging.keep))
    in_memory = editions.count() <= EDITIONS_IN_MEMORY
    times = distinct_results(timed).select(*EDITION, "athlete_id", F.ln("performance_seconds").alias("time"))
    # Grouped and sorted by athlete once, so that no step has to move them again.
    starts = attach_ids(times, editions, EDITION, "edition", broadcast=in_memory).repartition("athlete_id").groupBy(
        "edition", "athlete_id").agg(F.count(F.lit(1)).alias("n"), F.sum("time").alias("time")).sortWithinPartitions(
        "athlete_id").persist(StorageLevel.MEMORY_AND_DISK)

    def with_value(state: DataFrame, column: str) -> DataFrame:
        """The starts with a column of their edition."""
        values = state.select("edition", column)
        return starts.join(F.broadcast(values) if in_memory else values, "edition")

    def by_edition(values: DataFrame) -> DataFrame:
        """For rows (edition, athlete_id, n, value) with a value per start: each edition's sum of what is
        left when every athlete's own part is taken off."""
        own = F.sum("value").over(Window.partitionBy("athlete_id")) / (F.sum("n").over(Window.partitionBy("athlete_id")) + HELD)
        return values.withColumn("left", F.col("value") - F.col("n") * own).groupBy("edition").agg(F.sum("left").alias("left"))

    base = starts.groupBy("edition").agg(F.sum("n").alias("size"), (F.sum("time") / F.sum("n")).alias("mean"))
    base = staging.keep(base)
    off = by_edition(with_value(base, "mean").select("edition", "athlete_id", "n", (F.col("time") - F.col("n") * F.col("mean")).alias("value")))
    # The edition's rating, the error left in it, and the direction to go in.
    state = staging.keep(base.join(off, "edition").select(
        "edition", "size", F.col("mean").alias("rating"), F.col("left").alias("error"), (F.col("left") / F.col("size")).alias("way")))
    for _ in range(MOST_STEPS):
        strength, worst = state.agg(F.sum(F.col("error") ** 2 / F.col("size")), F.max(F.abs(F.col("error") / F.col("size")))).first()
        if not worst or worst < PRECISION:
            break
        moved = by_edition(with_value(state, "way").select(
            "edition", "athlete_id", "n", (F.col("n") * F.col("way")).alias("value")))
        stepped = staging.keep(state.join(moved, "edition"))
        staging.drop(state)
        length = strength / stepped.agg(F.sum(F.col("way") * F.col("left"))).first()[0]
        error = F.col("error") - length * F.col("left")
        turn = stepped.agg(F.sum(error**2 / F.col("size"))).first()[0] / strength
        state = stepped.select("edition", "size", (F.col("rating") + length * F.col("way")).alias("rating"), error.alias("error"),
                               (error / F.col("size") + turn * F.col("way")).alias("way"))

    athletes = staging.keep(with_value(state, "rating").groupBy("athlete_id").agg(
        F.sum("n").alias("num_results"),
        F.exp(F.sum(F.col("time") - F.col("n") * F.col("rating")) / (F.sum("n") + HELD)).alias("rating")))
    starts.unpersist()
    rated = editions.join(state, "edition").select(
        F.lit("edition").alias("rating_type"), *EDITION, F.lit(None).cast("bigint").alias("athlete_id"),
        F.col("size").alias("num_results"), F.exp("rating").alias("rating"))
    nothing = [F.lit(None).cast(editions.schema[c].dataType).alias(c) for c in EDITION]
    return rated.unionByName(athletes.select(F.lit("athlete").alias("rating_type"), *nothing, "athlete_id", "num_results", "rating"))

"""One name for each club, however organisers spell it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racestar.operators.components import smallest_reachable
from racestar.operators.staging import Staging

SHORTEST = 8  # shorter names that differ in a letter are more often different clubs


def plain_form(club: Column) -> Column:
    """The club in lower case, without white space at its ends and with single blanks inside."""
    return F.lower(F.regexp_replace(F.regexp_replace(club, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def club_directory(results: DataFrame) -> DataFrame:
    """Every spelling in ``athlete_club`` with its results, and the most frequent spelling, the number of
    spellings and the results of the club it belongs to.

    Spellings belong together when their plain forms are equal, or have at least ``SHORTEST`` characters
    and differ in one letter, directly or through others. Forms that differ in one letter are found
    without comparing all pairs: each form is filed under itself with every letter blotted out in turn,
    which brings replaced letters together, and with every letter left out, which is how the form without
    it reads."""
    staging = Staging(results.sparkSession)
    spellings = staging.keep(results.where("athlete_club IS NOT NULL").groupBy(F.col("athlete_club").alias("club_spelling"))
                             .agg(F.count(F.lit(1)).alias("num_results")).withColumn("form", plain_form(F.col("club_spelling"))))
    forms = staging.keep(spellings.select("form").distinct())
    long = forms.where(F.length("form") >= SHORTEST)
    cut = long.select("form", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("at")).where(
        F.substr("form", "at", F.lit(1)).rlike(r"^\p{L}$"))
    before, after = F.substr("form", F.lit(1), F.col("at") - 1), F.substr("form", F.col("at") + 1)
    # All forms under one key differ in that letter alone, so linking them to one of them is enough.
    blotted = cut.select("form", F.concat(before, F.lit("\0"), after).alias("key"))
    replaced = blotted.join(blotted.groupBy("key").agg(F.min("form").alias("first")), "key").where("form <> first").select(
        F.col("form").alias("a"), F.col("first").alias("b"))
    added = cut.select(F.col("form").alias("a"), F.concat(before, after).alias("b")).join(
        long.select(F.col("form").alias("b")), "b", "left_semi").select("a", "b")
    clubs = smallest_reachable(replaced.union(added), staging)
    filed = spellings.join(clubs, F.col("form") == F.col("id"), "left").select(
        "club_spelling", "num_results", F.coalesce("component", "form").alias("club"))
    names = filed.groupBy("club").agg(
        F.max(F.struct("num_results", "club_spelling")).alias("most"), F.count(F.lit(1)).alias("club_spellings"),
        F.sum("num_results").alias("club_results"))
    return filed.join(names, "club").select(
        "club_spelling", "num_results", F.col("most.club_spelling").alias("club_name"), "club_spellings", "club_results")

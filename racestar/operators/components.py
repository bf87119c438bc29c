"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racestar.operators.staging import Staging


def smallest_reachable(links: DataFrame, staging: Staging) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b): the smallest id it can reach.

    Every round links each id's larger neighbours to its smallest one, then each id's smaller
    neighbours likewise. That turns every component into a star around its smallest id within
    about the logarithm of its size in rounds, and never makes more links than there were."""
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b")
        if larger:
            both = both.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        # The minimum is combined before the shuffle, so an id with very many links is no burden.
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = staging.keep(links.select("a", "b").where("a <> b").distinct())
    seen = mark(edges)
    while seen[0]:
        spread = staging.keep(hang(hang(edges, larger=True), larger=False))
        staging.drop(edges)
        edges, before, seen = spread, seen, mark(spread)
        if seen == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

"""Distributed ids equal the single-task window's values, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from racestar.operators.keys import attach_ids, dense_ids, number_rows


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    names = [None, "", "A", "a", "Ärger", "B", "Zed", "zed "]
    return [(rnd.choice(names), rnd.choice([None, 1.0, 2.5, 10.0]), rnd.choice([None, "km", "mi", "h"]),
             rnd.randint(0, 50)) for _ in range(n)]


@pytest.mark.parametrize("parts", [1, 3, 7, 16])
def test_dense_ids_match_dense_rank(spark, parts):
    df = spark.createDataFrame(_rows(), "name string, value double, unit string, other int")
    keys = ["name", "value", "unit"]
    got = dense_ids(df, keys, "id", num_partitions=parts)
    order = [F.asc_nulls_first(c) for c in keys]
    want = (df.select(*keys).distinct()
            .withColumn("id", F.dense_rank().over(Window.orderBy(*order)).cast("bigint")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    ids = [r.id for r in got.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("parts", [1, 5, 12])
def test_number_rows_is_gapless_and_ordered(spark, parts):
    df = spark.createDataFrame(_rows(2000, 3), "name string, value double, unit string, other int")
    order = ["other", "name", "value"]
    got = number_rows(df, order, "rid", num_partitions=parts).collect()
    assert sorted(r.rid for r in got) == list(range(1, len(got) + 1))
    ranked = sorted(got, key=lambda r: r.rid)

    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r.other, r.name, r.value))
    assert all(key(a) <= key(b) for a, b in zip(ranked, ranked[1:]))


def test_attach_ids_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 1), ("x", 2), (None, 3)], "k string, v int")
    keyed = dense_ids(df, ["k"], "id")
    out = attach_ids(df, keyed, ["k"], "id").orderBy("v").collect()
    assert [(r.k, r.v, r.id) for r in out] == [(None, 1, 1), ("x", 2, 2), (None, 3, 1)]


def test_identical_rows_spread_with_a_unique_tiebreak(spark):
    # A third of the rows are exact copies; a unique last sort column lets the range
    # partitioning split them while the numbering stays 1..n.
    copies = [(1, "same")] * 3000
    others = [(i, f"v{i}") for i in range(6000)]
    df = spark.createDataFrame(copies + others, "k int, v string").withColumn(
        "tb", F.xxhash64(F.monotonically_increasing_id()))
    staged = {}

    def keep(frame):
        from racestar.operators.keys import checkpointed

        staged["df"] = checkpointed(frame)
        return staged["df"]

    out = number_rows(df, ["k", "v", "tb"], "rid", num_partitions=6, materialize=keep)
    assert sorted(r.rid for r in out.collect()) == list(range(1, 9001))
    parts = staged["df"].groupBy(F.shiftright("__row_tag", 33).alias("p")).count().collect()
    assert max(r["count"] for r in parts) < 3000


def test_columns_that_only_order_rows_are_not_stored(spark):
    stored = []

    def keep(df):
        stored.append(df.columns)
        return df.localCheckpoint()

    df = spark.createDataFrame([("b", 1), ("a", 2), ("a", 1)], "k string, tb int")
    out = number_rows(df, ["k", "tb"], "rid", materialize=keep, leave_out=["tb"])
    assert "tb" not in stored[0]
    assert sorted(map(tuple, out.collect())) == [("a", 1), ("a", 2), ("b", 3)]

"""Approximate queries stay within their stated error of the exact answer."""

import math

import pytest
from pyspark.sql import functions as F

from racestar.plans import queries as q
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_unique_athletes(spark, folder):
    path = data_dir(folder)
    exact = {(r.country_name, r.continent): r for r in q.results_by_country(spark, path).collect()}
    approx = {(r.country_name, r.continent): r for r in q.approx_unique_athletes(spark, path).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.num_results == e.num_results
        if e.unique_athletes <= 100:
            assert abs(a.unique_athletes - e.unique_athletes) <= 1
        else:
            assert abs(a.unique_athletes - e.unique_athletes) <= 0.05 * e.unique_athletes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_profile(spark, duck_cache, folder):
    path = data_dir(folder)
    con = duck_for(path, duck_cache)
    got = {r.column_name: r.approx_distinct for r in q.approx_distinct_profile(spark, path).collect()}
    assert len(got) == 13
    for c, a in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM race_results").fetchone()[0]
        if exact <= 100:
            assert a == exact, c
        else:
            assert abs(a - exact) <= 0.05 * exact, c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_finish_time_quantiles(spark, folder):
    path = data_dir(folder)
    fact = q.fct_results(spark, path).where("event_type = 'distance' AND performance_seconds IS NOT NULL")
    from racestar.functions.bands import age_band

    groups = {}
    for r in fact.select(age_band("age_at_event").alias("g"), "performance_seconds").collect():
        groups.setdefault(r.g, []).append(r.performance_seconds)
    out = {r.age_group: r for r in q.finish_time_quantiles(spark, path).collect()}
    assert out.keys() == groups.keys()
    for g, values in groups.items():
        values.sort()
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        assert out[g].num_results == n
        for p, got in ((0.5, out[g].p50_seconds), (0.9, out[g].p90_seconds)):
            target = math.ceil(p * n)
            lo, hi = values[max(0, target - 1 - tol)], values[min(n - 1, target - 1 + tol)]
            assert lo <= got <= hi

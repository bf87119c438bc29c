"""Parsing, date, code and band rules on small rows built here, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from racestar.functions.bands import age_band
from racestar.functions.codes import normalize_country
from racestar.functions.dates import calendar, parse_event_dates
from racestar.functions.measures import duration_seconds, parse_measures
from racestar.plans.silver import kept_results
from racestar.config import RAW_SCHEMA


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_event_distance_examples(spark):
    rows = parse_measures(spark.createDataFrame(
        [("50km", None), ("32.4mi", None), ("24h", None), ("6d", None)],
        "event_distance_length string, athlete_performance string")).collect()
    assert [(r.event_value, r.event_unit) for r in rows] == [
        (50.0, "km"), (32.4, "mi"), (24.0, "h"), (6.0, "d")]


def test_performance_examples(spark):
    df = spark.createDataFrame(
        [("50km", p) for p in ["50.000 km", "127.5 km", "6:43:49 h", "0:30:00 h"]],
        "event_distance_length string, athlete_performance string")
    rows = parse_measures(df).collect()
    assert [(r.perf_unit, r.perf_distance, r.perf_seconds) for r in rows] == [
        ("km", 50.0, None), ("km", 127.5, None), ("h", None, 24229), ("h", None, 1800)]


def test_multi_day_durations(spark):
    df = _one_col(spark, ["2d 02:17:00 h", "9d 23:51:20 h", "12:30 h", None,
                          "99999999999999999999d 1:00:00 h", "1:2:3 h"])
    got = [r[0] for r in df.select(duration_seconds("v")).collect()]
    assert got == [181020, 863480, None, None, None, 3723]


def test_largest_duration(spark):
    """Totals up to the largest int are exact, and the clock's fields are cut out without an array."""
    df = _one_col(spark, ["24855d 03:14:07 h", "24855d 03:14:08 h", "9223372036854775807:00:01 h", "106751991167301d 0:0:1 h"])
    parsed = df.select(duration_seconds("v"))
    assert [r[0] for r in parsed.collect()] == [2147483647, None, None, None]
    assert "split(" not in parsed._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("dist,perf,etype,valid", [
    ("100mi", "1d 02:00:00 h", "distance", True),
    ("90km/3stages", "9:00:00 h", "distance", True),
    ("24h", "120.5 mi", "time", True),
    ("6d", "700.000 km", "multi_day", True),
    ("50km", "50.000 km", "distance", False),
    ("50Km", "5:00:00 h", "unknown", False),
    ("50Km", None, "unknown", False),
    ("50km", None, "distance", None),
    (None, "5:00:00 h", "unknown", None),
])
def test_units_and_validity(spark, dist, perf, etype, valid):
    r = parse_measures(spark.createDataFrame([(dist, perf)],
                                             "event_distance_length string, athlete_performance string")).first()
    assert (r.event_type, r.is_valid) == (etype, valid)


def test_malformed_numbers_give_null(spark):
    df = spark.createDataFrame([("km", "12:30 h"), ("1.2.3km", "5:00:00 h  "), ("", "abc")],
                               "event_distance_length string, athlete_performance string")
    rows = parse_measures(df).collect()
    assert [r.event_value for r in rows] == [None, None, None]
    assert [r.event_unit for r in rows] == ["km", "km", ""]
    assert rows[0].perf_seconds is None
    assert rows[1].perf_unit == "h" and rows[1].perf_seconds == 18000


@pytest.mark.parametrize("text,start,end", [
    ("28.04.2018", dt.date(2018, 4, 28), dt.date(2018, 4, 28)),
    ("05.-06.09.2015", dt.date(2015, 9, 5), dt.date(2015, 9, 6)),
    ("28.02.-03.03.2019", dt.date(2019, 2, 28), dt.date(2019, 3, 3)),
    ("00.03.1998", None, None),
    ("30.12.2018-02.01.2019", dt.date(2018, 12, 30), dt.date(2019, 1, 2)),
    ("30.12.-02.01.2019", dt.date(2019, 12, 30), dt.date(2019, 12, 30)),
    ("31.-01.09.2015", None, dt.date(2015, 9, 1)),
    ("28.-30.02.2019", dt.date(2019, 2, 28), None),
    ("1.3.1998", None, None),
    (" 05.06.2015", None, None),
    ("05.06.20155", None, None),
    ("", None, None),
    (None, None, None),
])
def test_date_ranges(spark, text, start, end):
    r = parse_event_dates(_one_col(spark, [text], "event_dates")).first()
    assert (r.start_date, r.end_date) == (start, end)


def test_country_codes(spark):
    df = _one_col(spark, ["swe", "sve", "MDG", "XXX", None, "dan", " ire", "Ire"])
    got = [r[0] for r in df.select(normalize_country("v")).collect()]
    assert got == ["SWE", "SWE", "MAD", "XXX", None, "DEN", " IRE", "IRL"]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [5, 19, 20, 29, 69, 70, 100, None]], "a int")
    got = [r[0] for r in df.select(age_band("a")).collect()]
    assert got == ["Under 20", "Under 20", "20-29", "20-29", "60-69", "70+", "70+", None]


def test_age_limits_and_truncation(spark):
    base = [2000, "01.01.2000", "R", "50km", 10, "5:00:00 h", None, "swe", None, "M", "M", "1", 1]
    rows = []
    for yob in [1995.0, 1994.5, 1900.0, 1899.5, 1996.0, None]:
        r = list(base)
        r[8] = yob
        rows.append(tuple(r))
    kept = kept_results(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert sorted((r.athlete_year_of_birth, r.age_at_event) for r in kept) == [
        (1900, 100), (1994, 5), (1995, 5)]
    assert all(r.athlete_country == "SWE" for r in kept)


def test_calendar_attributes(spark):
    r = calendar(spark, "2024-01-07", "2024-01-07").first()
    assert (r.date_id, r.month_name, r.day_of_week, r.day_name, r.quarter, r.is_weekend) == (
        20240107, "January", 1, "Sunday", 1, True)


def test_calendar_span_and_uniqueness(spark):
    cal = calendar(spark, "1807-10-12", "2023-01-07")
    agg = cal.agg(F.count("*"), F.count_distinct("date_id"), F.min("full_date"), F.max("full_date")).first()
    assert tuple(agg) == (78616, 78616, dt.date(1807, 10, 12), dt.date(2023, 1, 7))
    assert calendar(spark, "2023-01-08", "2023-01-07").count() == 0

"""Randomised texts parse the same in Spark and in the independent DuckDB statements."""

import random

import duckdb
import pandas as pd

from racestar.functions.dates import parse_event_dates
from racestar.functions.measures import parse_measures
from racestar.plans import reference_sql as ref
from tests.conftest import normalize

PIECES = ["0", "1", "2", "9", "00", "05", "12", "28", "29", "30", "31", "02", "13", "1998", "2019",
          "2020", "0000", "20155", ".", "..", "-", " ", "d", "h", "km", "mi", "Km", "KM", ":", "/",
          "stages", "x", "é"]


def _text(rnd, parts):
    return "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 8)))


def _dates(rnd):
    d, m, y = rnd.choice(["01", "05", "28", "29", "30", "31", "00", "1"]), rnd.choice(["01", "02", "09", "12", "13"]), rnd.choice(["1998", "2019", "2020", "2021"])
    forms = [f"{d}.{m}.{y}", f"{d}.-{d}.{m}.{y}", f"{d}.{m}.-{d}.{m}.{y}", f"{d}.{m}.{y}-{d}.{m}.{y}",
             f" {d}.{m}.{y}", f"{d}.{m}.{y} ", _text(rnd, PIECES), ""]
    return rnd.choice(forms)


def _distance(rnd):
    return rnd.choice([f"{rnd.randint(1, 200)}{rnd.choice(['km', 'mi', 'h', 'd', 'Km'])}", "90km/3stages",
                       "1.2.3km", "km", f"{rnd.random() * 100:.3f}mi", _text(rnd, PIECES), None])


def _performance(rnd):
    h, m, s = rnd.randint(0, 99), rnd.randint(0, 99), rnd.randint(0, 99)
    return rnd.choice([f"{h}:{m:02d}:{s:02d} h", f"{rnd.randint(1, 9)}d {h:02d}:{m:02d}:{s:02d} h",
                       f"{h}:{m:02d} h", f"{rnd.random() * 300:.3f} km", f"{rnd.random() * 300:.3f} mi  ",
                       f"{h}:{m}:{s}", _text(rnd, PIECES), None])


def test_random_texts_parse_like_duckdb(spark):
    rnd = random.Random(20240107)
    rows = [(_dates(rnd), _distance(rnd), _performance(rnd)) for _ in range(3000)]
    pdf = pd.DataFrame(rows, columns=["event_dates", "event_distance_length", "athlete_performance"])
    con = duckdb.connect()
    con.register("race_results", pdf)
    df = spark.createDataFrame(rows, "event_dates string, event_distance_length string, athlete_performance string")

    measures = parse_measures(df).select(
        "event_distance_length", "athlete_performance", "event_value", "event_unit", "perf_unit",
        "perf_distance", "perf_seconds", "event_type", "is_valid")
    assert normalize(map(tuple, measures.collect())) == normalize(con.execute(ref.PARSE_MEASURES).fetchall())

    dates = parse_event_dates(df).select("event_dates", "start_date", "end_date")
    assert normalize(map(tuple, dates.collect())) == normalize(con.execute(ref.PARSE_EVENT_DATES).fetchall())

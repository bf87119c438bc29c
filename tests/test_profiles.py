"""Club names and stream profiles against brute force on the tables with nulls and odd values."""

import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from racestar.config import RAW_NAMES, RAW_SCHEMA
from racestar.plans import queries as q
from racestar.plans.clubs import club_directory
from tests.conftest import data_dir

NUMBERS = [f.name for f in RAW_SCHEMA if f.dataType.typeName() != "string"]
COLUMNS = [*RAW_NAMES, "event_country"]


def one_letter_apart(a, b):
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((n for n in range(len(a)) if a[n] != b[n]), len(a))
    letter = unicodedata.category(b[at])[0] == "L"
    if len(a) < len(b):
        return any(a == b[:n] + b[n + 1:] and unicodedata.category(b[n])[0] == "L" for n in range(len(b)))
    return a[at + 1:] == b[at + 1:] and letter and unicodedata.category(a[at])[0] == "L"


def expected_clubs(counts):
    form = {club: re.sub(r"\s+", " ", club.strip()).lower() for club in counts}
    group = {f: f for f in form.values()}
    near = [(a, b) for a in group for b in group if a < b and one_letter_apart(a, b)]
    for _ in range(len(group)):
        before = dict(group)
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    return {club: group[f] for club, f in form.items()}


def test_club_directory(spark):
    # Made-up clubs: case, blanks, one letter more, less or other, digits that differ, and short names.
    names = ["Trail Club Norre", " trail  club norre", "Trail Club Nørre", "Trail Club Norr", "Trail Club Nor", "Run 2001 Team", "Run 2002 Team",
             "Abcdefg", "Abcdefh", "TRAIL CLUB NORRE", "", "  ", "Trail Club oNrre", "Trail Clubb Norre"]
    rows = spark.createDataFrame([(n,) for n in names for _ in range(len(n) % 3 + 1)] + [(None,)], "athlete_club string")
    for frame in (rows, q.bronze_ingest(spark, data_dir("odd")).where("athlete_id % 10 = 3")):
        counts = Counter(r.athlete_club for r in frame.select("athlete_club").collect() if r.athlete_club is not None)
        clubs, found = expected_clubs(counts), club_directory(frame).collect()
        assert {r.club_spelling: r.num_results for r in found} == counts and len(found) == len(counts)
        for r in found:
            members = [c for c in clubs if clubs[c] == clubs[r.club_spelling]]
            assert (r.club_spellings, r.club_results) == (len(members), sum(counts[c] for c in members)), r
            assert r.club_name in members and counts[r.club_name] == max(counts[c] for c in members)
        assert len({r.club_name for r in found}) == len(set(clubs.values()))
    assert club_directory(rows.where("false")).count() == 0


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.parquet(f"{data_dir('odd')}/result_feed.parquet").select(*COLUMNS, "arrived_at").cache()


def merged(feed, summarise):
    """Summaries of three made-up runs of unequal size."""
    part = F.pmod(F.xxhash64("arrived_at"), F.lit(9))
    runs = [summarise(feed.where(part < 1)), summarise(feed.where((part >= 1) & (part < 3))), summarise(feed.where(part >= 3))]
    return runs[0].union(runs[1]).union(runs[2])

"""Domain constants of the race-results pipeline: schemas, units, code aliases and limits.

Generic operators take these as arguments; only the race plans bind them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw results columns in source order: (snake_case name, header text in the delivered CSV, type).
RAW_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("year_of_event", "Year of event", T.IntegerType()),
    ("event_dates", "Event dates", T.StringType()),
    ("event_name", "Event name", T.StringType()),
    ("event_distance_length", "Event distance/length", T.StringType()),
    ("event_number_of_finishers", "Event number of finishers", T.IntegerType()),
    ("athlete_performance", "Athlete performance", T.StringType()),
    ("athlete_club", "Athlete club", T.StringType()),
    ("athlete_country", "Athlete country", T.StringType()),
    ("athlete_year_of_birth", "Athlete year of birth", T.DoubleType()),
    ("athlete_gender", "Athlete gender", T.StringType()),
    ("athlete_age_category", "Athlete age category", T.StringType()),
    ("athlete_average_speed", "Athlete average speed", T.StringType()),
    ("athlete_id", "Athlete ID", T.LongType()),
]

RAW_NAMES: list[str] = [c[0] for c in RAW_COLUMNS]
RAW_HEADERS: list[str] = [c[1] for c in RAW_COLUMNS]
HEADER_TO_NAME: dict[str, str] = {c[1]: c[0] for c in RAW_COLUMNS}

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, _, t in RAW_COLUMNS])
RAW_HEADER_SCHEMA = T.StructType([T.StructField(h, t, True) for _, h, t in RAW_COLUMNS])

# Extra columns a later version of the feed's header carries.
FEED_EXTRA_COLUMNS: list[tuple[str, T.DataType]] = [("event_country", T.StringType())]

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType(), True),
        T.StructField("country_name", T.StringType(), True),
        T.StructField("continent", T.StringType(), True),
    ]
)

# Event unit -> event type; any other unit (or none) is 'unknown'.
EVENT_TYPE_BY_UNIT: dict[str, str] = {
    "km": "distance",
    "mi": "distance",
    "h": "time",
    "d": "multi_day",
}
UNKNOWN_EVENT_TYPE = "unknown"

DISTANCE_UNITS = ("km", "mi")
TIME_UNITS = ("h",)
# A result is valid when the event fixes one quantity and the performance measures the other:
# (event units, performance units) pairs.
VALID_UNIT_PAIRS: list[tuple[tuple[str, ...], tuple[str, ...]]] = [
    (("km", "mi"), ("h",)),
    (("h", "d"), ("km", "mi")),
]

# Historic or duplicate country codes and the code the lookup uses for them.
COUNTRY_ALIASES: dict[str, str] = {"DAN": "DEN", "IRE": "IRL", "SVE": "SWE", "MDG": "MAD"}
# The lookup carries MDG next to MAD for the same country; the lookup load drops it.
LOOKUP_DROPPED_CODE = "MDG"

# Plausible age at the event, inclusive.
MIN_AGE = 5
MAX_AGE = 100

# Age band edges: (label, lowest age, highest age) for the inner bands;
# below the first edge is 'Under 20', above the last is '70+'.
AGE_BANDS: list[tuple[str, int, int]] = [
    ("20-29", 20, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60-69", 60, 69),
]
AGE_BAND_BELOW = "Under 20"
AGE_BAND_ABOVE = "70+"

# Default dashboard filters: a year range of the event start and a set of event types.
REPORT_YEARS = (2000, 2022)
REPORT_EVENT_TYPES = ("distance", "time")

# Silver results columns, in order.
SILVER_COLUMNS: list[str] = [
    "event_id", "event_name", "year_of_event", "start_date", "end_date",
    "event_distance_value", "event_distance_unit", "event_type", "event_num_finishers",
    "athlete_id", "athlete_country", "athlete_year_of_birth", "age_at_event",
    "athlete_gender", "athlete_age_category", "athlete_club", "performance_unit",
    "performance_distance", "performance_seconds", "country_name", "continent",
]

FACT_COLUMNS: list[str] = [
    "result_id", "event_id", "athlete_id", "country_code", "start_date_id", "end_date_id",
    "event_type", "performance_seconds", "performance_distance", "performance_unit",
    "age_at_event", "event_num_finishers",
]

DIM_DATE_COLUMNS: list[str] = [
    "date_id", "full_date", "year", "month", "day", "month_name",
    "day_of_week", "day_name", "quarter", "is_weekend",
]

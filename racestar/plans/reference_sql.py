"""DuckDB SQL stating what the race-results queries return, written independently of the
Spark plans, over views ``race_results``, ``country_codes`` and ``result_feed``.

Tests run each statement in DuckDB and compare it with the Spark job. Shared steps (parsing,
cleaning, keys, the star schema) are common table expressions; each query constant below is
one complete statement. Engine differences are spelled out: NULLs are ordered first
explicitly, double-to-int casts truncate, concatenation uses ``||`` (NULL-propagating), the
weekday is shifted to Sunday = 1, and rounded means use exact integer arithmetic.
"""

from __future__ import annotations

# --- shared common table expressions --------------------------------------------------------

_PARSE = r"""
parsed AS (
  SELECT r.*,
    TRY_CAST(regexp_extract(event_distance_length, '([0-9.]+)', 1) AS DOUBLE) AS event_value,
    regexp_extract(event_distance_length, '([a-zA-Z]+)', 1) AS event_unit,
    regexp_extract(athlete_performance, '([a-zA-Z]+)\s*$', 1) AS perf_unit
  FROM {src} r
),
measured AS (
  SELECT p.*,
    CASE WHEN perf_unit IN ('km', 'mi')
         THEN TRY_CAST(regexp_extract(athlete_performance, '([0-9.]+)', 1) AS DOUBLE) END AS perf_distance,
    CASE WHEN perf_unit = 'h' AND regexp_matches(athlete_performance, '[0-9]+:[0-9]+:[0-9]+') THEN
      TRY_CAST(
        (CASE WHEN regexp_extract(athlete_performance, '([0-9]+)d', 1) = '' THEN CAST(0 AS HUGEINT)
              ELSE CAST(TRY_CAST(regexp_extract(athlete_performance, '([0-9]+)d', 1) AS BIGINT) AS HUGEINT) END) * 86400
        + CAST(TRY_CAST(regexp_extract(athlete_performance, '([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT) AS HUGEINT) * 3600
        + CAST(TRY_CAST(regexp_extract(athlete_performance, '([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT) AS HUGEINT) * 60
        + CAST(TRY_CAST(regexp_extract(athlete_performance, '([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT) AS HUGEINT)
      AS INTEGER) END AS perf_seconds,
    CASE WHEN event_unit IN ('km', 'mi') THEN 'distance' WHEN event_unit = 'h' THEN 'time'
         WHEN event_unit = 'd' THEN 'multi_day' ELSE 'unknown' END AS event_type,
    ((event_unit IN ('km', 'mi') AND perf_unit = 'h')
      OR (event_unit IN ('h', 'd') AND perf_unit IN ('km', 'mi'))) AS is_valid
  FROM parsed p
),
pieces AS (
  SELECT m.*,
    regexp_replace(string_split(event_dates, '-')[1], '\.+$', '') AS lft,
    CASE WHEN len(string_split(event_dates, '-')) > 1 THEN string_split(event_dates, '-')[2] END AS rgt,
    len(string_split(event_dates, '-')) > 1 AS has_dash
  FROM measured m
),
texts AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(lft, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}') THEN lft
         WHEN regexp_full_match(lft, '[0-9]{{2}}\.[0-9]{{2}}') THEN lft || '.' || regexp_extract(rgt, '([0-9]{{4}})$', 1)
         ELSE lft || '.' || regexp_extract(rgt, '([0-9]{{2}}\.[0-9]{{4}})$', 1) END AS start_text
  FROM pieces p
),
dated0 AS (
  SELECT t.*,
    CASE WHEN regexp_full_match(start_text, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}')
         THEN CAST(try_strptime(start_text, '%d.%m.%Y') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(CASE WHEN has_dash THEN rgt ELSE start_text END, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}')
         THEN CAST(try_strptime(CASE WHEN has_dash THEN rgt ELSE start_text END, '%d.%m.%Y') AS DATE) END AS end_raw
  FROM texts t
),
dated AS (
  SELECT d.*, CASE WHEN end_raw < start_date THEN start_date ELSE end_raw END AS end_date
  FROM dated0 d
)"""

_LOOKUP = r"""
lookup AS (
  SELECT country_code, country_name, continent FROM country_codes
  WHERE country_code IS NOT NULL AND country_code <> 'MDG'
)"""

_KEPT = r"""
kept AS (
  SELECT d.*,
    CASE upper(athlete_country) WHEN 'DAN' THEN 'DEN' WHEN 'IRE' THEN 'IRL' WHEN 'SVE' THEN 'SWE'
         WHEN 'MDG' THEN 'MAD' ELSE upper(athlete_country) END AS country_norm,
    CAST(trunc(year_of_event - athlete_year_of_birth) AS INTEGER) AS age_int,
    CAST(trunc(athlete_year_of_birth) AS INTEGER) AS yob_int
  FROM dated d
  WHERE is_valid AND (year_of_event - athlete_year_of_birth) BETWEEN 5 AND 100
)"""

_SILVER = r"""
silver AS (
  SELECT
    CAST(dense_rank() OVER (ORDER BY k.event_name NULLS FIRST, k.event_value NULLS FIRST, k.event_unit NULLS FIRST) AS BIGINT) AS event_id,
    k.event_name, k.year_of_event, k.start_date, k.end_date,
    k.event_value AS event_distance_value, k.event_unit AS event_distance_unit, k.event_type,
    k.event_number_of_finishers AS event_num_finishers,
    CAST(dense_rank() OVER (ORDER BY k.athlete_id NULLS FIRST) AS BIGINT) AS athlete_id,
    k.country_norm AS athlete_country, k.yob_int AS athlete_year_of_birth, k.age_int AS age_at_event,
    k.athlete_gender, k.athlete_age_category, k.athlete_club,
    k.perf_unit AS performance_unit, k.perf_distance AS performance_distance, k.perf_seconds AS performance_seconds,
    l.country_name, l.continent
  FROM kept k LEFT JOIN lookup l ON k.country_norm = l.country_code
)"""

_STAR = r"""
dim_event AS (
  SELECT DISTINCT event_id, event_name, event_distance_value, event_distance_unit, event_type FROM silver
),
dim_athlete AS (
  SELECT athlete_id, athlete_year_of_birth, athlete_gender, athlete_country AS country_code FROM (
    SELECT s.*, row_number() OVER (PARTITION BY athlete_id ORDER BY start_date NULLS FIRST, event_id,
      athlete_year_of_birth NULLS FIRST, athlete_gender NULLS FIRST, athlete_country NULLS FIRST) AS rn
    FROM silver s) WHERE rn = 1
),
bounds AS (SELECT min(start_date) AS lo, max(end_date) AS hi FROM silver),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM bounds WHERE lo IS NOT NULL AND hi IS NOT NULL AND hi >= lo
),
dim_date AS (
  SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id,
    full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
    CAST(day(full_date) AS INTEGER) AS day, monthname(full_date) AS month_name,
    CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
    CAST(quarter(full_date) AS INTEGER) AS quarter, dayofweek(full_date) IN (0, 6) AS is_weekend
  FROM days
),
fact_rows AS (
  SELECT s.event_id, s.athlete_id, s.athlete_country AS country_code, ds.date_id AS start_date_id,
    de.date_id AS end_date_id, s.event_type, s.performance_seconds, s.performance_distance,
    s.performance_unit, s.age_at_event, s.event_num_finishers
  FROM silver s LEFT JOIN dim_date ds ON s.start_date = ds.full_date
  LEFT JOIN dim_date de ON s.end_date = de.full_date
),
fct AS (
  SELECT CAST(row_number() OVER (ORDER BY event_id, athlete_id, start_date_id NULLS FIRST,
      end_date_id NULLS FIRST, country_code NULLS FIRST, event_type NULLS FIRST,
      performance_seconds NULLS FIRST, performance_distance NULLS FIRST, performance_unit NULLS FIRST,
      age_at_event NULLS FIRST, event_num_finishers NULLS FIRST) AS BIGINT) AS result_id, *
  FROM fact_rows
),
dim_country AS (SELECT * FROM lookup)"""


def _with(*ctes: str, src: str = "race_results") -> str:
    body = ",".join(ctes)
    return "WITH " + body.replace("{src}", src).strip().replace("{{", "{").replace("}}", "}")


_BASE = _with(_PARSE, _LOOKUP, _KEPT, _SILVER)
_BASE_STAR = _with(_PARSE, _LOOKUP, _KEPT, _SILVER, _STAR)

_AGE_BAND = """CASE WHEN age_at_event IS NULL THEN NULL WHEN age_at_event < 20 THEN 'Under 20'
  WHEN age_at_event BETWEEN 20 AND 29 THEN '20-29' WHEN age_at_event BETWEEN 30 AND 39 THEN '30-39'
  WHEN age_at_event BETWEEN 40 AND 49 THEN '40-49' WHEN age_at_event BETWEEN 50 AND 59 THEN '50-59'
  WHEN age_at_event BETWEEN 60 AND 69 THEN '60-69' ELSE '70+' END"""

_RAW_COLS = """year_of_event, event_dates, event_name, event_distance_length, event_number_of_finishers,
  athlete_performance, athlete_club, athlete_country, athlete_year_of_birth, athlete_gender,
  athlete_age_category, athlete_average_speed, athlete_id"""

_SILVER_COLS = """event_id, event_name, year_of_event, start_date, end_date, event_distance_value,
  event_distance_unit, event_type, event_num_finishers, athlete_id, athlete_country,
  athlete_year_of_birth, age_at_event, athlete_gender, athlete_age_category, athlete_club,
  performance_unit, performance_distance, performance_seconds, country_name, continent"""


def _mean(sum_expr: str, count_expr: str, places: int) -> str:
    """round(sum / count, places) half away from zero, exactly, for non-negative sums that
    have at most six decimals."""
    scale = 10 ** places
    micro = f"CAST(CAST({sum_expr} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    return (f"CAST(({micro} * {2 * scale} + CAST({count_expr} AS HUGEINT) * 1000000) "
            f"// (CAST({count_expr} AS HUGEINT) * 2000000) AS DOUBLE) / {scale}")


def _round_value(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,6)), {places}) AS DOUBLE)"


# --- parsing ------------------------------------------------------------------------------

PARSE_MEASURES = _with(_PARSE) + """
SELECT event_distance_length, athlete_performance, event_value, event_unit, perf_unit,
  perf_distance, perf_seconds, event_type, is_valid FROM measured"""

PARSE_EVENT_DATES = _with(_PARSE) + """
SELECT event_dates, start_date, end_date FROM dated"""

TIMED_PERFORMANCES = """
SELECT event_distance_length, athlete_performance FROM race_results
WHERE contains(athlete_performance, ':')"""

CALENDAR_RANGE = """
WITH b AS (SELECT make_date(min(year_of_event), 1, 1) AS lo, make_date(max(year_of_event), 12, 31) AS hi
           FROM race_results),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS full_date
         FROM b WHERE lo IS NOT NULL AND hi IS NOT NULL)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id,
  full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
  CAST(day(full_date) AS INTEGER) AS day, monthname(full_date) AS month_name,
  CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
  CAST(quarter(full_date) AS INTEGER) AS quarter, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM days"""

COUNTRY_CODE_MAPPING = _with(_LOOKUP) + """,
codes AS (
  SELECT athlete_country, count(*) AS num_rows,
    CASE upper(athlete_country) WHEN 'DAN' THEN 'DEN' WHEN 'IRE' THEN 'IRL' WHEN 'SVE' THEN 'SWE'
         WHEN 'MDG' THEN 'MAD' ELSE upper(athlete_country) END AS normalized_code
  FROM race_results GROUP BY athlete_country
)
SELECT athlete_country, normalized_code,
  coalesce(normalized_code IN (SELECT country_code FROM lookup), false) AS mapped, num_rows
FROM codes"""

# --- ingestion and layers -------------------------------------------------------------------

BRONZE_INGEST = f"SELECT {_RAW_COLS} FROM race_results"
CSV_SCAN = BRONZE_INGEST
COUNTRY_LOOKUP_INGEST = _with(_LOOKUP) + "\nSELECT * FROM lookup"
GOLD_DIM_COUNTRY = COUNTRY_LOOKUP_INGEST
TABLE_WRITE = f"SELECT {_RAW_COLS} FROM race_results UNION ALL SELECT {_RAW_COLS} FROM result_feed"

SILVER_RESULTS = _BASE + f"\nSELECT {_SILVER_COLS} FROM silver"

SILVER_WITH_FEED = _with(_PARSE, _LOOKUP, _KEPT, _SILVER, src="bulk_and_feed").replace(
    "WITH ", f"WITH bulk_and_feed AS (SELECT {_RAW_COLS} FROM race_results UNION ALL "
             f"SELECT {_RAW_COLS} FROM result_feed),", 1) + f"\nSELECT {_SILVER_COLS} FROM silver"

REJECTED_RESULTS = _with(_PARSE) + f"""
SELECT {_RAW_COLS},
  CASE WHEN NOT coalesce(is_valid, false) THEN 'invalid_units' ELSE 'age_out_of_range' END AS reason
FROM measured
WHERE NOT coalesce(is_valid, false)
   OR NOT coalesce((year_of_event - athlete_year_of_birth) BETWEEN 5 AND 100, false)"""

DIM_EVENT = _BASE_STAR + "\nSELECT * FROM dim_event"
DIM_ATHLETE = _BASE_STAR + "\nSELECT * FROM dim_athlete"
DIM_DATE = _BASE_STAR + "\nSELECT * FROM dim_date"
FCT_RESULTS = _BASE_STAR + """
SELECT result_id, event_id, athlete_id, country_code, start_date_id, end_date_id, event_type,
  performance_seconds, performance_distance, performance_unit, age_at_event, event_num_finishers
FROM fct"""

TABLE_SIZES = _BASE_STAR + """
SELECT 'bronze.raw_results' AS table_name, (SELECT count(*) FROM race_results) AS num_rows, 13 AS num_columns
UNION ALL SELECT 'silver.dim_country', (SELECT count(*) FROM lookup), 3
UNION ALL SELECT 'silver.results_obt', (SELECT count(*) FROM silver), 21
UNION ALL SELECT 'gold.dim_event', (SELECT count(*) FROM dim_event), 5
UNION ALL SELECT 'gold.dim_athlete', (SELECT count(*) FROM dim_athlete), 4
UNION ALL SELECT 'gold.dim_country', (SELECT count(*) FROM dim_country), 3
UNION ALL SELECT 'gold.dim_date', (SELECT count(*) FROM dim_date), 10
UNION ALL SELECT 'gold.fct_results', (SELECT count(*) FROM fct), 12"""
FULL_REFRESH = TABLE_SIZES

# --- views --------------------------------------------------------------------------------

_LEADER_ROWS = """
  FROM fct f JOIN dim_event e ON f.event_id = e.event_id
  JOIN dim_athlete a ON f.athlete_id = a.athlete_id
  JOIN dim_country c ON f.country_code = c.country_code"""

DISTANCE_FASTEST_TEN_PER_EVENT = _BASE_STAR + f"""
SELECT event_name, event_distance_value, event_distance_unit, athlete_id, athlete_gender, country_name,
  performance_seconds, age_at_event, rank_in_event FROM (
  SELECT e.event_name, e.event_distance_value, e.event_distance_unit, f.athlete_id, a.athlete_gender,
    c.country_name, f.performance_seconds, f.age_at_event,
    CAST(row_number() OVER (PARTITION BY f.event_id ORDER BY f.performance_seconds, f.result_id, c.country_name NULLS FIRST) AS INTEGER) AS rank_in_event
  {_LEADER_ROWS}
  WHERE f.event_type = 'distance' AND f.performance_seconds IS NOT NULL)
WHERE rank_in_event <= 10"""

TIME_LONGEST_TEN_PER_EVENT = _BASE_STAR + f"""
SELECT event_name, event_hours, athlete_id, athlete_gender, country_name, performance_distance,
  performance_unit, age_at_event, rank_in_event FROM (
  SELECT e.event_name, e.event_distance_value AS event_hours, f.athlete_id, a.athlete_gender,
    c.country_name, f.performance_distance, f.performance_unit, f.age_at_event,
    CAST(row_number() OVER (PARTITION BY f.event_id ORDER BY f.performance_distance DESC, f.result_id, c.country_name NULLS FIRST) AS INTEGER) AS rank_in_event
  {_LEADER_ROWS}
  WHERE f.event_type = 'time' AND f.performance_distance IS NOT NULL)
WHERE rank_in_event <= 10"""

MULTIDAY_LONGEST_TEN = _BASE_STAR + f"""
SELECT e.event_name, e.event_distance_value AS event_days, f.athlete_id, a.athlete_gender, c.country_name,
  f.performance_distance, f.age_at_event
  {_LEADER_ROWS}
WHERE f.event_type = 'multi_day' AND f.performance_distance IS NOT NULL
ORDER BY f.performance_distance DESC, f.result_id, c.country_name NULLS FIRST LIMIT 10"""

DISTANCE_AVG_TIME_BY_AGE_GROUP = _BASE_STAR + f"""
SELECT age_group, count(*) AS num_results,
  {_mean('sum(performance_seconds)', 'count(*)', 0)} AS avg_seconds,
  {_mean('sum(performance_seconds)', 'count(*) * 3600', 2)} AS avg_hours
FROM (SELECT *, {_AGE_BAND} AS age_group FROM fct
      WHERE event_type = 'distance' AND performance_seconds IS NOT NULL)
GROUP BY age_group ORDER BY age_group"""

TIME_AVG_DISTANCE_BY_AGE_GROUP = _BASE_STAR + f"""
SELECT age_group, count(*) AS num_results,
  {_mean('sum(CAST(performance_distance AS DECIMAL(38,6)))', 'count(*)', 2)} AS avg_distance
FROM (SELECT *, {_AGE_BAND} AS age_group FROM fct
      WHERE event_type = 'time' AND performance_distance IS NOT NULL)
GROUP BY age_group ORDER BY age_group"""

MULTIDAY_RESULTS_BY_COUNTRY = _BASE_STAR + f"""
SELECT c.country_name, c.continent, count(*) AS num_results,
  {_mean('sum(CAST(f.performance_distance AS DECIMAL(38,6)))', 'count(*)', 2)} AS avg_distance,
  {_round_value('max(f.performance_distance)', 2)} AS max_distance
FROM fct f JOIN dim_country c ON f.country_code = c.country_code
WHERE f.event_type = 'multi_day' AND f.performance_distance IS NOT NULL
GROUP BY c.country_name, c.continent
ORDER BY num_results DESC"""

RESULTS_PER_YEAR = _BASE_STAR + """
SELECT d.year, f.event_type, count(*) AS num_results
FROM fct f JOIN dim_date d ON f.start_date_id = d.date_id
GROUP BY d.year, f.event_type ORDER BY d.year, f.event_type"""

RESULTS_BY_COUNTRY = _BASE_STAR + """
SELECT c.country_name, c.continent, count(*) AS num_results, count(DISTINCT f.athlete_id) AS unique_athletes
FROM fct f JOIN dim_country c ON f.country_code = c.country_code
GROUP BY c.country_name, c.continent ORDER BY num_results DESC"""

MONTHLY_EVENT_STATS = _BASE_STAR + f"""
SELECT count(*) AS num_months, {_mean('sum(n)', 'count(*)', 2)} AS avg_events_per_month,
  max(n) AS peak_events
FROM (SELECT d.year, d.month, count(DISTINCT f.event_id) AS n
      FROM fct f JOIN dim_date d ON f.start_date_id = d.date_id GROUP BY d.year, d.month)"""

AVG_TIME_BY_GENDER = _BASE_STAR + f"""
SELECT a.athlete_gender, count(*) AS num_results,
  {_mean('sum(f.performance_seconds)', 'count(*) * 3600', 2)} AS avg_hours
FROM fct f JOIN dim_event e ON f.event_id = e.event_id JOIN dim_athlete a ON f.athlete_id = a.athlete_id
WHERE e.event_distance_value = 100 AND e.event_distance_unit = 'km' AND e.event_type = 'distance'
  AND f.event_type = 'distance' AND f.performance_seconds IS NOT NULL AND a.athlete_gender IS NOT NULL
GROUP BY a.athlete_gender ORDER BY a.athlete_gender"""

TOP_COUNTRIES_24H = _BASE_STAR + f"""
SELECT c.country_name, {_round_value('max(f.performance_distance)', 1)} AS max_distance_km
FROM fct f JOIN dim_event e ON f.event_id = e.event_id JOIN dim_country c ON f.country_code = c.country_code
WHERE e.event_distance_value = 24 AND e.event_distance_unit = 'h' AND f.performance_distance IS NOT NULL
GROUP BY c.country_name
ORDER BY max_distance_km DESC, c.country_name NULLS FIRST LIMIT 5"""

RESULTS_WIDE = _BASE_STAR + """
SELECT f.result_id, e.event_name, e.event_distance_value, e.event_distance_unit, f.event_type,
  f.athlete_id, a.athlete_gender, a.athlete_year_of_birth, f.country_code, c.country_name, c.continent,
  f.start_date_id, f.performance_seconds, f.performance_distance, f.performance_unit, f.age_at_event
FROM fct f JOIN dim_event e ON f.event_id = e.event_id
JOIN dim_athlete a ON f.athlete_id = a.athlete_id
JOIN dim_country c ON f.country_code = c.country_code"""

ORPHAN_RESULTS = _BASE_STAR + """
SELECT result_id, country_code FROM fct f
WHERE NOT EXISTS (SELECT 1 FROM dim_country c WHERE c.country_code = f.country_code)"""

EVENT_YEAR_SUMMARY = _BASE + """
SELECT event_id, year_of_event, min(event_type) AS event_type, count(*) AS num_results,
  CASE WHEN min(event_type) = 'distance' THEN min(performance_seconds) END AS best_seconds,
  CASE WHEN min(event_type) IN ('time', 'multi_day') THEN max(performance_distance) END AS best_distance
FROM silver GROUP BY event_id, year_of_event"""

ATHLETE_CONFLICTS = _BASE + """
SELECT * FROM (
  SELECT athlete_id, count(*) AS num_results,
    count(DISTINCT athlete_year_of_birth) + max(CASE WHEN athlete_year_of_birth IS NULL THEN 1 ELSE 0 END) AS birth_years,
    count(DISTINCT athlete_gender) + max(CASE WHEN athlete_gender IS NULL THEN 1 ELSE 0 END) AS genders,
    count(DISTINCT athlete_country) + max(CASE WHEN athlete_country IS NULL THEN 1 ELSE 0 END) AS countries
  FROM silver GROUP BY athlete_id)
WHERE birth_years > 1 OR genders > 1 OR countries > 1"""

DUPLICATE_RESULTS = f"""
SELECT {_RAW_COLS}, count(*) AS copies FROM race_results
GROUP BY ALL HAVING count(*) > 1"""

ATHLETE_PERSONAL_BESTS = _BASE + """
SELECT athlete_id, event_type, event_distance_value, event_distance_unit, count(*) AS num_results,
  min(year_of_event) AS first_year, max(year_of_event) AS last_year,
  CASE WHEN event_type = 'distance' THEN min(performance_seconds) END AS best_seconds,
  CASE WHEN event_type IN ('time', 'multi_day') THEN max(performance_distance) END AS best_distance
FROM silver GROUP BY athlete_id, event_type, event_distance_value, event_distance_unit"""

EDITION_COMPLETENESS = _BASE + f"""
SELECT event_id, year_of_event, count(*) AS num_results, max(event_num_finishers) AS reported_finishers,
  min(event_num_finishers) <> max(event_num_finishers) AS reports_differ,
  CASE WHEN max(event_num_finishers) > 0 THEN
    {_mean('count(*) * 100', 'max(event_num_finishers)', 2)} END AS coverage_pct
FROM silver GROUP BY event_id, year_of_event"""

EVENT_IDS = _with(_PARSE, _KEPT) + """
SELECT event_name, event_value, event_unit,
  CAST(dense_rank() OVER (ORDER BY event_name NULLS FIRST, event_value NULLS FIRST, event_unit NULLS FIRST) AS BIGINT) AS event_id
FROM (SELECT DISTINCT event_name, event_value, event_unit FROM kept)"""

ATHLETE_IDS = _with(_PARSE, _KEPT) + """
SELECT athlete_id AS source_athlete_id,
  CAST(dense_rank() OVER (ORDER BY athlete_id NULLS FIRST) AS BIGINT) AS athlete_id
FROM (SELECT DISTINCT athlete_id FROM kept)"""

DATE_BOUNDS = _BASE + """
SELECT min(start_date) AS min_date, max(end_date) AS max_date FROM silver"""

# --- editions and careers -------------------------------------------------------------------

EDITION_RANKINGS = _BASE + """,
results AS (
  SELECT DISTINCT * EXCLUDE (country_name, continent),
    CASE WHEN event_type = 'distance' THEN performance_seconds ELSE -performance_distance END AS score
  FROM silver
)
SELECT event_id, year_of_event, start_date, athlete_id, athlete_gender, athlete_age_category,
  performance_seconds, performance_distance,
  CAST(rank() OVER (PARTITION BY event_id, year_of_event, start_date ORDER BY score) AS INTEGER) AS place,
  CASE WHEN athlete_gender IS NOT NULL THEN CAST(rank() OVER (
    PARTITION BY event_id, year_of_event, start_date, athlete_gender ORDER BY score) AS INTEGER) END AS gender_place,
  CASE WHEN athlete_age_category IS NOT NULL THEN CAST(rank() OVER (
    PARTITION BY event_id, year_of_event, start_date, athlete_age_category ORDER BY score) AS INTEGER) END AS category_place,
  CAST(score - min(score) OVER (PARTITION BY event_id, year_of_event, start_date) AS DOUBLE) AS gap
FROM results WHERE score IS NOT NULL"""

_NAMED = """,
nobody AS (SELECT CASE WHEN bool_or(athlete_id IS NULL) THEN 1 ELSE 0 END AS id FROM kept),
named AS (SELECT * FROM silver WHERE athlete_id <> (SELECT id FROM nobody))"""

DOUBLE_STARTS = _BASE + _NAMED + """,
starts AS (SELECT DISTINCT athlete_id, event_id, start_date, end_date FROM named)
SELECT a.athlete_id, a.event_id, a.start_date, a.end_date,
  b.event_id AS other_event_id, b.start_date AS other_start_date, b.end_date AS other_end_date
FROM starts a JOIN starts b ON a.athlete_id = b.athlete_id AND a.event_id < b.event_id
  AND a.start_date <= b.end_date AND b.start_date <= a.end_date"""

ATHLETE_RETENTION = _BASE + _NAMED + """,
firsts AS (SELECT athlete_id, min(year_of_event) AS cohort_year FROM named GROUP BY athlete_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM firsts GROUP BY cohort_year)
SELECT cohort_year, year_of_event - cohort_year AS years_since, cohort_size,
  count(DISTINCT athlete_id) AS active_athletes, count(DISTINCT athlete_id) / cohort_size AS retention
FROM named JOIN firsts USING (athlete_id) JOIN sizes USING (cohort_year)
GROUP BY cohort_year, year_of_event, cohort_size"""

# --- dashboard reports ----------------------------------------------------------------------

_REPORT_FACTS = """,
rf AS (
  SELECT f.*, d.year FROM fct f JOIN dim_date d ON f.start_date_id = d.date_id
  WHERE d.year BETWEEN 2000 AND 2022 AND f.event_type IN ('distance', 'time')
)"""

REPORT_KPIS = _BASE_STAR + _REPORT_FACTS + """
SELECT count(*) AS num_results, count(DISTINCT event_id) AS num_events,
  count(DISTINCT athlete_id) AS num_athletes, count(DISTINCT country_code) AS num_countries FROM rf"""

REPORT_GROWTH = _BASE_STAR + _REPORT_FACTS + """
SELECT CAST(year AS INTEGER) AS year, count(*) AS num_results, count(DISTINCT event_id) AS num_events
FROM rf GROUP BY year ORDER BY year"""

REPORT_DEMOGRAPHICS = _BASE_STAR + _REPORT_FACTS + f"""
SELECT 'gender' AS breakdown, a.athlete_gender AS label, count(*) AS num_results
FROM rf JOIN dim_athlete a ON rf.athlete_id = a.athlete_id GROUP BY a.athlete_gender
UNION ALL
SELECT 'age_group', age_group, count(*) FROM (SELECT {_AGE_BAND} AS age_group FROM rf) GROUP BY age_group"""

REPORT_GEOGRAPHY = _BASE_STAR + _REPORT_FACTS + """,
geo AS (SELECT rf.*, c.country_name, c.continent FROM rf JOIN dim_country c ON rf.country_code = c.country_code)
SELECT * FROM (SELECT 'country' AS level, country_name AS label, count(*) AS num_results FROM geo
               GROUP BY country_name ORDER BY num_results DESC, country_name NULLS FIRST LIMIT 15)
UNION ALL
SELECT 'continent', continent, count(*) FROM geo GROUP BY continent"""

# --- profiling ------------------------------------------------------------------------------

DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM race_results"
    for c in ["year_of_event", "event_number_of_finishers", "athlete_year_of_birth", "athlete_id"])

AGE_PROFILE = """
SELECT count(age) AS count, avg(age) AS mean, stddev_samp(age) AS stddev, min(age) AS min, max(age) AS max
FROM (SELECT CAST(year_of_event - athlete_year_of_birth AS DOUBLE) AS age FROM race_results)"""

_RAW_NAMES = [c.strip() for c in _RAW_COLS.replace("\n", " ").split(",")]

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM race_results"
    for c in _RAW_NAMES)

DISTINCT_COUNT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_values FROM race_results" for c in _RAW_NAMES)

VALUE_COUNTS = _BASE + """
SELECT 'event_type' AS column_name, event_type AS value, count(*) AS num_rows FROM silver GROUP BY event_type
UNION ALL
SELECT 'athlete_gender', athlete_gender, count(*) FROM silver GROUP BY athlete_gender"""

TOP_VALUES = """
SELECT column_name, value, num_rows FROM (
  SELECT 'athlete_country' AS column_name, athlete_country AS value, count(*) AS num_rows,
    row_number() OVER (ORDER BY count(*) DESC, athlete_country NULLS FIRST) AS r
  FROM race_results GROUP BY athlete_country) WHERE r <= 15
UNION ALL
SELECT column_name, value, num_rows FROM (
  SELECT 'event_distance_length' AS column_name, event_distance_length AS value, count(*) AS num_rows,
    row_number() OVER (ORDER BY count(*) DESC, event_distance_length NULLS FIRST) AS r
  FROM race_results GROUP BY event_distance_length) WHERE r <= 30"""

SORTED_DOMAIN = _BASE + """
SELECT DISTINCT 'event_distance_unit' AS column_name, event_distance_unit AS value FROM silver
WHERE event_distance_unit IS NOT NULL
UNION
SELECT DISTINCT 'performance_unit', performance_unit FROM silver WHERE performance_unit IS NOT NULL
ORDER BY column_name, value"""

DISTINCT_SAMPLE = _BASE + """
SELECT DISTINCT start_date, end_date FROM silver
ORDER BY start_date NULLS FIRST, end_date NULLS FIRST LIMIT 30"""

# --- audits ---------------------------------------------------------------------------------

AUDIT_ROW_COUNTS = _BASE_STAR + """
SELECT 'source_vs_bronze' AS "check", (SELECT count(*) FROM race_results) AS left_rows,
  (SELECT count(*) FROM race_results) AS right_rows, true AS matches
UNION ALL
SELECT 'silver_vs_fact', (SELECT count(*) FROM silver), (SELECT count(*) FROM fct),
  (SELECT count(*) FROM silver) = (SELECT count(*) FROM fct)"""

AUDIT_COLUMNS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'present' AS status, count({c}) AS filled_rows FROM race_results"
    for c in _RAW_NAMES)

AUDIT_VALIDITY = _with(_PARSE) + """
SELECT is_valid, count(*) AS num_rows FROM measured GROUP BY is_valid"""

AUDIT_ATTRITION = _BASE + """,
counts AS (
  SELECT count(*) AS bronze, count(*) FILTER (WHERE coalesce(is_valid, false)) AS valid_units,
    count(*) FILTER (WHERE coalesce(is_valid AND (year_of_event - athlete_year_of_birth) BETWEEN 5 AND 100, false)) AS valid_age,
    (SELECT count(*) FROM silver) AS silver
  FROM measured
),
stages AS (
  SELECT 'bronze' AS stage, 1 AS stage_order, bronze AS num_rows, bronze AS total FROM counts
  UNION ALL SELECT 'valid_units', 2, valid_units, bronze FROM counts
  UNION ALL SELECT 'valid_age', 3, valid_age, bronze FROM counts
  UNION ALL SELECT 'silver', 4, silver, bronze FROM counts
)
SELECT stage, stage_order, num_rows,
  lag(num_rows) OVER (ORDER BY stage_order) - num_rows AS lost,
  CASE WHEN total > 0 THEN num_rows * 100.0 / total END AS pct_of_bronze
FROM stages"""

AUDIT_NULL_PATTERN = _BASE + """,
c AS (
  SELECT count(*) FILTER (WHERE event_type = 'distance') AS d_exp,
    count(*) FILTER (WHERE performance_distance IS NULL) AS d_null,
    count(*) FILTER (WHERE event_type = 'distance' AND performance_distance IS NOT NULL) AS d_bad,
    count(*) FILTER (WHERE event_type IN ('time', 'multi_day')) AS t_exp,
    count(*) FILTER (WHERE performance_seconds IS NULL) AS t_null,
    count(*) FILTER (WHERE event_type IN ('time', 'multi_day') AND performance_seconds IS NOT NULL) AS t_bad
  FROM silver
)
SELECT 'distance' AS "check", d_exp AS expected_rows, d_null AS null_rows, d_exp = d_null AS matches, d_bad AS violations FROM c
UNION ALL
SELECT 'time_multi_day', t_exp, t_null, t_exp = t_null, t_bad FROM c"""

AUDIT_LOOKUP_COVERAGE = _BASE + """
SELECT athlete_country, count(*) AS num_rows FROM silver WHERE country_name IS NULL
GROUP BY athlete_country ORDER BY num_rows DESC"""

AUDIT_NULL_DATES = _BASE + """
SELECT total_rows, null_start, null_end, pct_null_start, pct_null_end,
  pct_null_start < 0.1 AND pct_null_end < 0.1 AS within_threshold
FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE start_date IS NULL) AS null_start,
        count(*) FILTER (WHERE end_date IS NULL) AS null_end,
        CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE start_date IS NULL) * 100.0 / count(*) END AS pct_null_start,
        CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE end_date IS NULL) * 100.0 / count(*) END AS pct_null_end
      FROM silver)"""

AUDIT_PRIMARY_KEYS = _BASE_STAR + """
SELECT *, total_rows = unique_keys AS matches FROM (
SELECT 'dim_event' AS table_name, 'event_id' AS key_column, count(*) AS total_rows,
  count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS unique_keys FROM dim_event
UNION ALL SELECT 'dim_athlete', 'athlete_id', count(*),
  count(DISTINCT athlete_id) + max(CASE WHEN athlete_id IS NULL THEN 1 ELSE 0 END) FROM dim_athlete
UNION ALL SELECT 'dim_country', 'country_code', count(*),
  count(DISTINCT country_code) + max(CASE WHEN country_code IS NULL THEN 1 ELSE 0 END) FROM dim_country
UNION ALL SELECT 'dim_date', 'date_id', count(*),
  count(DISTINCT date_id) + max(CASE WHEN date_id IS NULL THEN 1 ELSE 0 END) FROM dim_date)"""

AUDIT_FOREIGN_KEYS = _BASE_STAR + """
SELECT 'event_id' AS key_name, count(*) AS orphan_rows FROM fct f
  WHERE NOT EXISTS (SELECT 1 FROM dim_event d WHERE d.event_id = f.event_id)
UNION ALL SELECT 'athlete_id', count(*) FROM fct f
  WHERE NOT EXISTS (SELECT 1 FROM dim_athlete d WHERE d.athlete_id = f.athlete_id)
UNION ALL SELECT 'country_code', count(*) FROM fct f
  WHERE NOT EXISTS (SELECT 1 FROM dim_country d WHERE d.country_code = f.country_code)
UNION ALL SELECT 'start_date_id', count(*) FROM fct f
  WHERE f.start_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.start_date_id)
UNION ALL SELECT 'end_date_id', count(*) FROM fct f
  WHERE f.end_date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.end_date_id)"""

# --- the result feed ------------------------------------------------------------------------

_FEED_COLS = _RAW_COLS + ", event_country"

STREAM_INGEST = f"SELECT {_FEED_COLS} FROM result_feed"
STREAM_RESUME = STREAM_INGEST

STREAM_DEDUP_RESULTS = f"""
SELECT {_RAW_COLS}, source_file, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {_RAW_COLS} ORDER BY arrived_at, source_file) AS rn
  FROM result_feed) WHERE rn = 1"""

STREAM_CLEAN_RESULTS = _with(_PARSE, _LOOKUP, _KEPT, src="result_feed") + """
SELECT k.event_name, k.year_of_event, k.start_date, k.end_date, k.event_value AS event_distance_value,
  k.event_unit AS event_distance_unit, k.event_type, k.event_number_of_finishers AS event_num_finishers,
  k.athlete_id, k.country_norm AS athlete_country, k.yob_int AS athlete_year_of_birth,
  k.age_int AS age_at_event, k.athlete_gender, k.athlete_age_category, k.athlete_club,
  k.perf_unit AS performance_unit, k.perf_distance AS performance_distance,
  k.perf_seconds AS performance_seconds, l.country_name, l.continent, k.source_file, k.arrived_at
FROM kept k LEFT JOIN lookup l ON k.country_norm = l.country_code"""

STREAM_RESULTS_BY_YEAR_TYPE = _with(_PARSE, _LOOKUP, _KEPT, src="result_feed") + """
SELECT k.year_of_event, k.event_type, count(*) AS num_results
FROM kept k LEFT JOIN lookup l ON k.country_norm = l.country_code
GROUP BY k.year_of_event, k.event_type"""

STREAM_ARRIVALS_BY_DAY = """
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS num_rows,
  count(DISTINCT source_file) AS num_files,
  count(*) FILTER (WHERE year(arrived_at) - year_of_event >= 2) AS late_rows
FROM result_feed GROUP BY CAST(arrived_at AS DATE) ORDER BY arrival_date"""


def all_queries() -> dict[str, str]:
    """Query name -> DuckDB statement, for every query these statements state exactly."""
    return {
        "parse_measures": PARSE_MEASURES,
        "parse_event_dates": PARSE_EVENT_DATES,
        "timed_performances": TIMED_PERFORMANCES,
        "calendar_range": CALENDAR_RANGE,
        "country_code_mapping": COUNTRY_CODE_MAPPING,
        "bronze_ingest": BRONZE_INGEST,
        "csv_scan": CSV_SCAN,
        "country_lookup_ingest": COUNTRY_LOOKUP_INGEST,
        "gold_dim_country": GOLD_DIM_COUNTRY,
        "table_write": TABLE_WRITE,
        "silver_results": SILVER_RESULTS,
        "silver_with_feed": SILVER_WITH_FEED,
        "rejected_results": REJECTED_RESULTS,
        "dim_event": DIM_EVENT,
        "dim_athlete": DIM_ATHLETE,
        "dim_date": DIM_DATE,
        "fct_results": FCT_RESULTS,
        "table_sizes": TABLE_SIZES,
        "full_refresh": FULL_REFRESH,
        "distance_fastest_ten_per_event": DISTANCE_FASTEST_TEN_PER_EVENT,
        "time_longest_ten_per_event": TIME_LONGEST_TEN_PER_EVENT,
        "multiday_longest_ten": MULTIDAY_LONGEST_TEN,
        "distance_avg_time_by_age_group": DISTANCE_AVG_TIME_BY_AGE_GROUP,
        "time_avg_distance_by_age_group": TIME_AVG_DISTANCE_BY_AGE_GROUP,
        "multiday_results_by_country": MULTIDAY_RESULTS_BY_COUNTRY,
        "results_per_year": RESULTS_PER_YEAR,
        "results_by_country": RESULTS_BY_COUNTRY,
        "monthly_event_stats": MONTHLY_EVENT_STATS,
        "avg_time_by_gender": AVG_TIME_BY_GENDER,
        "top_countries_24h": TOP_COUNTRIES_24H,
        "results_wide": RESULTS_WIDE,
        "orphan_results": ORPHAN_RESULTS,
        "event_year_summary": EVENT_YEAR_SUMMARY,
        "athlete_conflicts": ATHLETE_CONFLICTS,
        "duplicate_results": DUPLICATE_RESULTS,
        "athlete_personal_bests": ATHLETE_PERSONAL_BESTS,
        "event_ids": EVENT_IDS,
        "athlete_ids": ATHLETE_IDS,
        "date_bounds": DATE_BOUNDS,
        "edition_completeness": EDITION_COMPLETENESS,
        "edition_rankings": EDITION_RANKINGS,
        "double_starts": DOUBLE_STARTS,
        "athlete_retention": ATHLETE_RETENTION,
        "report_kpis": REPORT_KPIS,
        "report_growth": REPORT_GROWTH,
        "report_demographics": REPORT_DEMOGRAPHICS,
        "report_geography": REPORT_GEOGRAPHY,
        "describe_columns": DESCRIBE_COLUMNS,
        "age_profile": AGE_PROFILE,
        "null_counts": NULL_COUNTS,
        "distinct_count": DISTINCT_COUNT,
        "value_counts": VALUE_COUNTS,
        "top_values": TOP_VALUES,
        "sorted_domain": SORTED_DOMAIN,
        "distinct_sample": DISTINCT_SAMPLE,
        "audit_row_counts": AUDIT_ROW_COUNTS,
        "audit_columns": AUDIT_COLUMNS,
        "audit_validity": AUDIT_VALIDITY,
        "audit_attrition": AUDIT_ATTRITION,
        "audit_null_pattern": AUDIT_NULL_PATTERN,
        "audit_lookup_coverage": AUDIT_LOOKUP_COVERAGE,
        "audit_null_dates": AUDIT_NULL_DATES,
        "audit_primary_keys": AUDIT_PRIMARY_KEYS,
        "audit_foreign_keys": AUDIT_FOREIGN_KEYS,
        "stream_ingest": STREAM_INGEST,
        "stream_resume": STREAM_RESUME,
        "stream_dedup_results": STREAM_DEDUP_RESULTS,
        "stream_clean_results": STREAM_CLEAN_RESULTS,
        "stream_results_by_year_type": STREAM_RESULTS_BY_YEAR_TYPE,
        "stream_arrivals_by_day": STREAM_ARRIVALS_BY_DAY,
    }

"""The published views as SQL over the gold tables, one text for session frames and catalog views alike.

``{fact}``, ``{dim_event}``, ``{dim_athlete}``, ``{dim_country}`` and ``{dim_date}`` stand for the tables.
Leaderboards rank with the fact and the country lookup alone, and join event and athlete to the few rows
that are left. Means are rounded half away from zero, in whole numbers."""

from __future__ import annotations

from racestar.config import AGE_BAND_ABOVE, AGE_BAND_BELOW, AGE_BANDS

LEADERBOARD_SIZE = 10
MICRO = 10**6  # sums are held in millionths

AGE_GROUP = (f"CASE WHEN age_at_event IS NULL THEN NULL WHEN age_at_event < {AGE_BANDS[0][1]} THEN '{AGE_BAND_BELOW}' "
             + " ".join(f"WHEN age_at_event BETWEEN {lowest} AND {highest} THEN '{label}'" for label, lowest, highest in AGE_BANDS)
             + f" ELSE '{AGE_BAND_ABOVE}' END")
DISTANCE_SUM = "sum(try_cast(performance_distance AS DECIMAL(38,6)))"


def rounded(total: str, count: str, places: int) -> str:
    """SQL for total / count at so many decimal places, half away from zero, as a double."""
    scale = 10**places
    return (f"CAST((CAST({total} * {MICRO} AS DECIMAL(38,0)) * {2 * scale} + {count} * {MICRO}BD) "
            f"DIV ({count} * {2 * MICRO}BD) AS DOUBLE) / {scale}D")


def leaderboard(event_type: str, order: str, columns: str) -> str:
    """SQL for the best results of every event; equal ones are numbered by result and country name."""
    return f"""
SELECT {columns}, rank_in_event
FROM (SELECT * FROM (
        SELECT f.*, c.country_name, row_number() OVER (
            PARTITION BY f.event_id ORDER BY {order}, f.result_id, c.country_name NULLS FIRST) AS rank_in_event
        FROM {{fact}} f JOIN {{dim_country}} c ON f.country_code = c.country_code
        WHERE f.event_type = '{event_type}' AND {order.split()[0]} IS NOT NULL)
      WHERE rank_in_event <= {LEADERBOARD_SIZE}) r
JOIN {{dim_event}} e ON r.event_id = e.event_id
JOIN {{dim_athlete}} a ON r.athlete_id = a.athlete_id"""


STORED_VIEWS = {
    "vw_distance_fastest_ten_per_event": leaderboard(
        "distance", "f.performance_seconds",
        "e.event_name, e.event_distance_value, e.event_distance_unit, r.athlete_id, a.athlete_gender, r.country_name, "
        "r.performance_seconds, r.age_at_event"),
    "vw_time_longest_ten_per_event": leaderboard(
        "time", "f.performance_distance DESC",
        "e.event_name, e.event_distance_value AS event_hours, r.athlete_id, a.athlete_gender, r.country_name, "
        "r.performance_distance, r.performance_unit, r.age_at_event"),
    "vw_multiday_longest_ten": f"""
SELECT e.event_name, e.event_distance_value AS event_days, r.athlete_id, a.athlete_gender, r.country_name,
       r.performance_distance, r.age_at_event
FROM (SELECT f.*, c.country_name FROM {{fact}} f JOIN {{dim_country}} c ON f.country_code = c.country_code
      WHERE f.event_type = 'multi_day' AND f.performance_distance IS NOT NULL
      ORDER BY f.performance_distance DESC, f.result_id, c.country_name NULLS FIRST LIMIT {LEADERBOARD_SIZE}) r
JOIN {{dim_event}} e ON r.event_id = e.event_id
JOIN {{dim_athlete}} a ON r.athlete_id = a.athlete_id""",
    "vw_distance_avg_time_by_age_group": f"""
SELECT age_group, num_results, {rounded('total', 'num_results', 0)} AS avg_seconds,
       {rounded('total', '(num_results * 3600)', 2)} AS avg_hours
FROM (SELECT {AGE_GROUP} AS age_group, count(*) AS num_results, sum(CAST(performance_seconds AS DECIMAL(38,0))) AS total
      FROM {{fact}} WHERE event_type = 'distance' AND performance_seconds IS NOT NULL GROUP BY 1)
ORDER BY age_group""",
    "vw_time_avg_distance_by_age_group": f"""
SELECT age_group, num_results, {rounded('total', 'num_results', 2)} AS avg_distance
FROM (SELECT {AGE_GROUP} AS age_group, count(*) AS num_results, {DISTANCE_SUM} AS total
      FROM {{fact}} WHERE event_type = 'time' AND performance_distance IS NOT NULL GROUP BY 1)
ORDER BY age_group""",
    "vw_multiday_results_by_country": f"""
SELECT country_name, continent, num_results, {rounded('total', 'num_results', 2)} AS avg_distance,
       CAST(round(try_cast(longest AS DECIMAL(38,6)), 2) AS DOUBLE) AS max_distance
FROM (SELECT c.country_name, c.continent, count(*) AS num_results, {DISTANCE_SUM} AS total, max(performance_distance) AS longest
      FROM {{fact}} f JOIN {{dim_country}} c ON f.country_code = c.country_code
      WHERE f.event_type = 'multi_day' AND performance_distance IS NOT NULL GROUP BY ALL)
ORDER BY num_results DESC, country_name, continent""",
    "vw_results_per_year": """
SELECT d.year, f.event_type, count(*) AS num_results
FROM {fact} f JOIN {dim_date} d ON f.start_date_id = d.date_id
GROUP BY ALL ORDER BY year, event_type""",
    "vw_results_by_country": """
SELECT c.country_name, c.continent, count(*) AS num_results, count(DISTINCT f.athlete_id) AS unique_athletes
FROM {fact} f JOIN {dim_country} c ON f.country_code = c.country_code
GROUP BY ALL ORDER BY num_results DESC, country_name, continent""",
}

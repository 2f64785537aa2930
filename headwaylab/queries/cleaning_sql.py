"""Check SQL for the cleaning jobs of :mod:`headwaylab.queries.cleaning`."""

from headwaylab.queries import sqlparts as q

BRANCH_CODE_EXTRACT_SQL = f"""
SELECT stage, {q.branch_code('stage')} AS branch_code
FROM (SELECT DISTINCT stage FROM headway_stats)
"""

STAGE_PREFIX_STRIP_SQL = f"""
SELECT stage, {q.strip_prefix('stage')} AS stage_name
FROM (SELECT DISTINCT stage FROM headway_stats)
"""

ROUTE_CODE_NORMALISE_SQL = """
SELECT route_code, replace(lower(route_code), '-', '_') AS code
FROM (SELECT DISTINCT route_code FROM route_list WHERE route_code IS NOT NULL)
"""

SENTINEL_NA_TO_NULL_SQL = f"""
SELECT taxi_park, park_name, stage, branch_code, strata, route_code, route_name,
       {q.na('route_code_2')}, {q.na('route_name_2')}, treat_route,
       {q.na('final_treatment_window')}, {q.na('route_fare')}
FROM route_roster
"""

MERGE_KEY_FALLBACK_SQL = """
SELECT route_code, route_name,
       COALESCE(NULLIF(route_code_2, 'NA'), route_code) AS route_code_2,
       COALESCE(NULLIF(route_name_2, 'NA'), route_name) AS route_name_2
FROM (SELECT DISTINCT * FROM route_roster)
"""

MERGED_NAME_TITLE_CASE_SQL = f"""
SELECT route_name_2, {q.title_case('route_name_2')} AS title
FROM (SELECT DISTINCT route_name_2 FROM route_roster
      WHERE route_name_2 IS NOT NULL AND route_name_2 <> 'NA')
"""


def _window_sql(table: str, col: str, ampm: bool) -> str:
    t = f"NULLIF({col}, 'NA')"
    ws, we = q.before_hyphen(t), q.after_hyphen(t)
    if ampm:
        ws, we = q.strip_ampm(ws), q.strip_ampm(we)
    else:
        we = f"split_part({we}, '-', 1)"
    return f"""
SELECT {col}, window_start, window_end,
       {q.to_24(q.read_whole('window_start'))} AS tstart,
       {q.to_24(q.read_whole('window_end'))} AS tend
FROM (SELECT {col}, {ws} AS window_start, {we} AS window_end
      FROM (SELECT DISTINCT {col} FROM {table}))
"""


TREATMENT_WINDOW_PARSE_SQL = _window_sql("route_roster", "final_treatment_window", False)
TIME_WINDOW_PARSE_AMPM_SQL = _window_sql("stage_roster", "final_time_window", True)

MAX_LISTED_FARE_NUMERIC_SQL = f"""
SELECT fares, {q.max_listed_numeric('fares')} AS max_fare
FROM (SELECT DISTINCT fares FROM route_list)
"""

MAX_LISTED_FARE_TEXT_SQL = f"""
SELECT fares, {q.max_listed_text('fares')} AS max_fare
FROM (SELECT DISTINCT fares FROM route_list)
"""

HOUR_LABEL_FORMAT_SQL = f"""
SELECT hr, {q.hour_label('hr')} AS label FROM (SELECT DISTINCT hr FROM headway_stats)
"""

ROUND_HALF_EVEN_MULTIPLE_SQL = f"""
SELECT mean, {q.round_multiple('mean', 5)} AS rounded5, {q.round_multiple('mean', 1)} AS rounded1
FROM (SELECT DISTINCT mean FROM headway_stats WHERE mean IS NOT NULL)
"""

FARE_TEXT_TO_NUMBER_SQL = f"""
SELECT route_fare, {q.read_number('route_fare')} AS fare
FROM (SELECT DISTINCT route_fare FROM route_roster)
"""

ROSTER_TEXT_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"NULLIF(NULLIF(trim({c}), ''), 'NA') AS {c}" for c in q.ROSTER_COLUMNS
) + " FROM route_roster"

"""Check SQL for the payment-schedule jobs of :mod:`headwaylab.queries.payments`.

Written as CTE chains: prepared rosters, window hours, pooled hours with
targets and seats, payments.  Each check query selects from the chain.
"""

from headwaylab.queries import sqlparts as q

K1 = "park_name, branch_code, stage, strata, route_code_2, route_name_2, tstart, tend"
K2 = "park_name, branch_code, stage, strata, route_code, route_name, tstart, tend"


PREPARED_ROSTER_CTE = f"""
roster_na AS (
  SELECT {", ".join(q.na(c) for c in q.ROSTER_COLUMNS)}
  FROM (SELECT DISTINCT * FROM route_roster)
),
prepared AS (
  SELECT taxi_park, park_name, stage, branch_code, strata, route_code, route_name,
         COALESCE(route_code_2, route_code) AS route_code_2,
         {q.title_case('COALESCE(route_name_2, route_name)')} AS route_name_2,
         treat_route, final_treatment_window AS treatment_window,
         window_start, window_end,
         {q.to_24(q.read_whole('window_start'))} AS tstart,
         {q.to_24(q.read_whole('window_end'))} AS tend,
         {q.read_number('route_fare')} AS route_fare
  FROM (SELECT *, {q.before_hyphen('final_treatment_window')} AS window_start,
               {q.after_hyphen('final_treatment_window')} AS window_end
        FROM roster_na WHERE treat_route IS NOT NULL AND treat_route <> 'No')
),
stats AS (
  SELECT park_name, stage, route_code, route_name, hr, n, mean, iqr, p25, p50, p75,
         {q.branch_code('stage')} AS branch_code
  FROM (SELECT DISTINCT * FROM headway_stats)
)"""

SINGLE_CTE = f"""WITH {PREPARED_ROSTER_CTE},
route_hourly AS (
  SELECT s.park_name, s.branch_code, s.stage, r.route_code, s.route_name, r.route_code_2,
         r.route_name_2, r.strata, r.treat_route, r.treatment_window, r.tstart, r.tend,
         s.hr AS hour, s.n AS n_obs, s.mean AS mean_oaf, s.iqr AS iqr_oaf, s.p25 AS p25_oaf,
         s.p50 AS p50_oaf, s.p75 AS p75_oaf, r.route_fare
  FROM prepared r JOIN stats s
    ON r.route_code = s.route_code AND s.hr >= r.tstart AND s.hr < r.tend
),"""


def _pool_chain(key: str, code: str, fare_expr: str, override: bool) -> str:
    ov_join = (
        "LEFT JOIN target_overrides o ON t.route_code = o.route_code" if override else ""
    )
    target = "COALESCE(o.target_freq_route, t.target_rule)" if override else "t.target_rule"
    return f"""
pooled AS (
  SELECT {key}, hour,
         CASE WHEN count(mean_oaf) = count(*) THEN avg(mean_oaf) END AS mean_oaf,
         CASE WHEN count(p75_oaf) = count(*) THEN avg(p75_oaf) END AS p75_oaf,
         max({fare_expr}) AS max_route_fare
  FROM route_hourly GROUP BY ALL
),
ruled AS (
  SELECT *, {q.round_multiple(f'avg(mean_oaf * 0.5::DOUBLE) OVER (PARTITION BY {key})', 5)} AS target_rule
  FROM pooled
),
merged AS (
  SELECT t.{key.replace(', ', ', t.')}, t.hour, t.mean_oaf, t.p75_oaf, t.max_route_fare,
         {target} AS target_freq_route
  FROM ruled t {ov_join}
),
merged_hourly AS (
  SELECT *, CASE WHEN p75_oaf <> 0 THEN (p75_oaf - target_freq_route) * (14.0::DOUBLE / p75_oaf) END
            AS calculated_payments
  FROM merged
),
paid AS (
  SELECT {code}, max(max_route_fare) AS max_route_fare,
         CAST({q.round_multiple('avg(calculated_payments)', 1)} AS BIGINT) AS paid_seats
  FROM merged_hourly GROUP BY {code}
),
targets AS (
  SELECT {key}, count(*) AS hours, max(target_freq_route) AS target_freq_route
  FROM merged_hourly GROUP BY ALL
),
payment_info AS (
  SELECT t.park_name, t.branch_code, {q.strip_prefix('t.stage')} AS stage, t.strata,
         t.{code}, t.{key.split(', ')[5]},
         {q.hour_label('t.tstart')} AS tstart, {q.hour_label('t.tend')} AS tend,
         t.target_freq_route, p.max_route_fare, p.paid_seats,
         p.paid_seats * p.max_route_fare AS payment_value
  FROM targets t LEFT JOIN paid p ON t.{code} = p.{code}
)"""


SINGLE_CHAIN = SINGLE_CTE + _pool_chain(K1, "route_code_2", "route_fare", override=False)

ROUTE_HOURLY_SINGLE_SHEET_SQL = SINGLE_CHAIN + "\nSELECT * FROM route_hourly"
MERGED_HOURLY_SINGLE_SHEET_SQL = SINGLE_CHAIN + "\nSELECT * FROM merged_hourly"
PAYMENT_SCHEDULE_SINGLE_SHEET_SQL = SINGLE_CHAIN + "\nSELECT * FROM payment_info"
TARGET_HEADWAY_SINGLE_SHEET_SQL = SINGLE_CHAIN + f"\nSELECT {K1}, hours, target_freq_route FROM targets"
PAID_SEATS_BY_ROUTE_SQL = SINGLE_CHAIN + (
    "\nSELECT route_code_2, max_route_fare, paid_seats, paid_seats * max_route_fare AS payment_value FROM paid"
)
HOURLY_SEATS_SQL = SINGLE_CHAIN + (
    "\nSELECT route_code_2, branch_code, tstart, tend, hour, p75_oaf, target_freq_route,"
    " calculated_payments FROM merged_hourly"
)

STAGE_STRATA_SINGLE_SHEET_SQL = f"""
WITH {PREPARED_ROSTER_CTE}
SELECT DISTINCT taxi_park, stage, branch_code, strata
FROM roster_na WHERE treat_route IS NOT NULL AND treat_route <> 'No'
ORDER BY strata NULLS LAST, taxi_park NULLS LAST, branch_code NULLS LAST, stage NULLS LAST
"""

PREPARED_ROSTER_SQL = f"WITH {PREPARED_ROSTER_CTE}\nSELECT * FROM prepared"

IN_WINDOW_FLAG_SQL = f"""WITH {PREPARED_ROSTER_CTE}
SELECT r.route_code, s.hr AS hour, r.tstart, r.tend,
       CASE WHEN s.hr >= r.tstart AND s.hr < r.tend THEN 1 ELSE 0 END AS in_treatment_window
FROM prepared r JOIN stats s ON r.route_code = s.route_code
"""

JOIN_AUDIT_ROSTER_STATS_SQL = f"""WITH {PREPARED_ROSTER_CTE},
l AS (SELECT route_code AS k, count(*) AS c FROM prepared GROUP BY 1),
r AS (SELECT route_code AS k, count(*) AS c FROM (SELECT DISTINCT * FROM headway_stats) GROUP BY 1)
SELECT CAST(COALESCE(sum(CASE WHEN r.c IS NULL THEN l.c END), 0) AS BIGINT) AS left_only,
       CAST(COALESCE(sum(CASE WHEN l.c IS NULL THEN r.c END), 0) AS BIGINT) AS right_only,
       CAST(COALESCE(sum(l.c * r.c), 0) AS BIGINT) AS matched
FROM l FULL JOIN r ON l.k = r.k
"""

PREPARED_HEADWAYS_SQL = f"""
SELECT park_name, route_code AS route_id, route_name, hr AS hour, n AS n_obs, mean AS mean_oaf,
       iqr AS iqr_oaf, p25 AS p25_oaf, p50 AS p50_oaf, p75 AS p75_oaf, stage,
       {q.branch_code('stage')} AS branch_code
FROM (SELECT DISTINCT * FROM headway_stats)
"""

STAGE_SHEET_CTE = """
active AS (
  SELECT taxi_park, branch_code, stage, strata, status, final_time_window
  FROM stage_roster WHERE status = 'Working with' AND queue_code <> '-15B'
),
stage_attrs AS (
  SELECT DISTINCT NULLIF(taxi_park, 'NA') AS taxi_park, NULLIF(branch_code, 'NA') AS branch_code,
         NULLIF(stage, 'NA') AS stage, NULLIF(strata, 'NA') AS strata,
         NULLIF(final_time_window, 'NA') AS final_time_window
  FROM active
),
routes AS (
  SELECT * REPLACE (replace(lower(route_code), '-', '_') AS route_code)
  FROM (SELECT """ + ", ".join(q.na(c) for c in q.ROUTE_LIST_TEXT) + """, route_length
        FROM (SELECT DISTINCT * FROM route_list))
  WHERE route_code IS NOT NULL AND final_ish_decision_for_stage_meetings = 'include'
)"""

STAGED_ROSTER_CTE = STAGE_SHEET_CTE + f""",
staged AS (
  SELECT s.taxi_park AS park_name, r.branch_code, r.stage_code, s.stage, s.strata,
         r.final_ish_decision_for_stage_meetings AS treat_route, r.routes AS route_name,
         r.route_code, r.census_route_id, r.route_length, r.fares AS route_fare,
         s.final_time_window AS treatment_window,
         {q.strip_ampm(q.before_hyphen('s.final_time_window'))} AS window_start,
         {q.strip_ampm(q.after_hyphen('s.final_time_window'))} AS window_end
  FROM routes r LEFT JOIN stage_attrs s ON r.branch_code = s.branch_code
),
staged_roster AS (
  SELECT *, {q.to_24(q.read_whole('window_start'))} AS tstart, {q.to_24(q.read_whole('window_end'))} AS tend
  FROM staged
)"""

ACTIVE_STAGES_SQL = "WITH " + STAGE_SHEET_CTE + "\nSELECT * FROM active"
STAGED_ROSTER_SQL = "WITH " + STAGED_ROSTER_CTE + "\nSELECT * FROM staged_roster"

TWO_CTE = "WITH " + STAGED_ROSTER_CTE + f""",
stats AS (SELECT DISTINCT * FROM headway_stats),
route_hourly AS (
  SELECT r.park_name, r.branch_code, r.stage, r.route_code, r.route_name, r.strata, r.treat_route,
         r.treatment_window, r.tstart, r.tend, s.hr AS hour, s.n AS n_obs, s.mean AS mean_oaf,
         s.iqr AS iqr_oaf, s.p25 AS p25_oaf, s.p50 AS p50_oaf, s.p75 AS p75_oaf, r.route_fare
  FROM staged_roster r JOIN stats s
    ON r.route_code = s.route_code AND s.hr >= r.tstart AND s.hr < r.tend
),"""

TWO_CHAIN = TWO_CTE + _pool_chain(K2, "route_code", q.max_listed_numeric("route_fare"), override=True)

ROUTE_HOURLY_TWO_SHEET_SQL = TWO_CHAIN + "\nSELECT * FROM route_hourly"
MERGED_HOURLY_TWO_SHEET_SQL = TWO_CHAIN + "\nSELECT * FROM merged_hourly"
PAYMENT_SCHEDULE_TWO_SHEET_SQL = TWO_CHAIN + "\nSELECT * FROM payment_info"
TARGET_OVERRIDE_APPLY_SQL = TWO_CHAIN + f"""
SELECT t.{K2.replace(', ', ', t.')}, t.target_rule,
       COALESCE(o.target_freq_route, t.target_rule) AS target_freq_route,
       CASE WHEN o.route_code IS NULL THEN 0 ELSE 1 END AS overridden
FROM (SELECT DISTINCT {K2}, target_rule FROM ruled) t
LEFT JOIN target_overrides o ON t.route_code = o.route_code
"""

STAGE_STRATA_TWO_SHEET_SQL = "WITH " + STAGE_SHEET_CTE + """
SELECT DISTINCT s.taxi_park, s.stage, r.branch_code, s.strata
FROM routes r LEFT JOIN (SELECT DISTINCT taxi_park, branch_code, stage, strata FROM stage_attrs) s
  ON r.branch_code = s.branch_code
ORDER BY strata NULLS LAST, taxi_park NULLS LAST, branch_code NULLS LAST, stage NULLS LAST
"""

def _counts(chain: str, round_name: str, stage_sql: str) -> str:
    return (
        chain
        + f"""
SELECT '{round_name}' AS round, 'route_hourly' AS table_name, count(*) AS row_count FROM route_hourly
UNION ALL SELECT '{round_name}', 'merged_hourly', count(*) FROM merged_hourly
UNION ALL SELECT '{round_name}', 'payment_info', count(*) FROM payment_info
UNION ALL SELECT '{round_name}', 'stage_strata', (SELECT count(*) FROM ({stage_sql}))"""
    )


STUDY_OUTPUTS_WRITE_SQL = (
    "SELECT round, table_name, CAST(row_count AS BIGINT) AS row_count FROM ("
    + _counts(SINGLE_CHAIN, "single_sheet", STAGE_STRATA_SINGLE_SHEET_SQL)
    + ") UNION ALL SELECT round, table_name, CAST(row_count AS BIGINT) FROM ("
    + _counts(TWO_CHAIN, "two_sheet", STAGE_STRATA_TWO_SHEET_SQL)
    + ")"
)


def _text(x: str) -> str:
    return (
        f"CASE WHEN {x} = floor({x}) AND abs({x}) < 1e15 THEN CAST(CAST({x} AS BIGINT) AS VARCHAR)"
        f" ELSE CAST({x} AS VARCHAR) END"
    )


PAYMENT_INFO_EXPORT_SQL = SINGLE_CHAIN + f"""
SELECT park_name, branch_code, stage, strata, route_code_2, route_name_2, tstart, tend,
       {_text('target_freq_route')} AS target_freq_route, {_text('max_route_fare')} AS max_route_fare,
       CAST(paid_seats AS VARCHAR) AS paid_seats, {_text('payment_value')} AS payment_value
FROM payment_info
ORDER BY park_name NULLS LAST, branch_code NULLS LAST, route_code_2 NULLS LAST, tstart NULLS LAST
"""

STRICT_GROUP_MEAN_SQL = """
SELECT stage, hr, count(*) AS routes,
       CASE WHEN count(mean) = count(*) THEN avg(mean) END AS mean_oaf,
       CASE WHEN count(p75) = count(*) THEN avg(p75) END AS p75_oaf
FROM (SELECT DISTINCT * FROM headway_stats) GROUP BY stage, hr
"""

GROUP_MEAN_SKIP_NULLS_SQL = """
SELECT route_code, count(*) AS hours, count(mean) AS valid_hours, avg(mean) AS mean_oaf
FROM (SELECT DISTINCT * FROM headway_stats) GROUP BY route_code
"""

MAX_FARE_BY_STAGE_SQL = f"""
SELECT branch_code, count(DISTINCT route_code) AS routes, max({q.read_number('route_fare')}) AS max_fare
FROM route_roster GROUP BY branch_code
"""

DISTINCT_STAGES_OF_ROSTER_SQL = """
SELECT taxi_park, stage, branch_code, strata, count(DISTINCT route_code) AS routes
FROM route_roster GROUP BY ALL
"""

DECISION_FILTER_SINGLE_SHEET_SQL = """
SELECT route_code, treat_route FROM (SELECT DISTINCT * FROM route_roster)
WHERE treat_route IS NOT NULL AND treat_route <> 'No'
"""

DECISION_FILTER_TWO_SHEET_SQL = """
SELECT branch_code, route_code, routes FROM (SELECT DISTINCT * FROM route_list)
WHERE final_ish_decision_for_stage_meetings = 'include'
"""

KEEP_ONLY_MERGED_ROUTE_SQL = """
SELECT * FROM headway_stats
WHERE stage IS DISTINCT FROM '95: Mengo-Rubaga-Kosovo-Lusaze' OR route_code = 'meng_0001_n'
"""

STAGE_ROSTER_CONFLICTS_SQL = "WITH " + STAGE_SHEET_CTE + """
SELECT branch_code, count(*) AS variants
FROM (SELECT DISTINCT branch_code, taxi_park, stage, strata, final_time_window FROM active)
GROUP BY branch_code HAVING count(*) > 1
"""

INACTIVE_STAGE_ROUTES_SQL = "WITH " + STAGE_SHEET_CTE + """
SELECT DISTINCT r.branch_code, r.route_code,
       CASE WHEN r.branch_code IN (SELECT branch_code FROM stage_roster) THEN 'inactive' ELSE 'absent' END AS reason
FROM routes r
WHERE r.branch_code NOT IN (SELECT branch_code FROM active WHERE branch_code IS NOT NULL)
"""

ROSTER_ISSUE_REPORT_SQL = f"""
WITH counted AS (
  SELECT *, count(*) AS copies FROM route_roster GROUP BY ALL
),
na AS (
  SELECT {", ".join(q.na(c) for c in q.ROSTER_COLUMNS)}, copies FROM counted
),
parsed AS (
  SELECT *, {q.to_24(q.read_whole(q.before_hyphen('final_treatment_window')))} AS tstart,
         {q.to_24(q.read_whole(q.after_hyphen('final_treatment_window')))} AS tend,
         route_code IN (SELECT route_code FROM headway_stats WHERE route_code IS NOT NULL) AS has_stats
  FROM na
),
issues AS (
  SELECT route_code, branch_code, 'no_decision' AS issue FROM parsed WHERE treat_route IS NULL
  UNION ALL SELECT route_code, branch_code, 'bad_window' FROM parsed WHERE tstart IS NULL OR tend IS NULL
  UNION ALL SELECT route_code, branch_code, 'empty_window' FROM parsed WHERE tstart >= tend
  UNION ALL SELECT route_code, branch_code, 'bad_fare' FROM parsed
            WHERE route_fare IS NOT NULL AND {q.read_number('route_fare')} IS NULL
  UNION ALL SELECT route_code, branch_code, 'missing_fare' FROM parsed WHERE route_fare IS NULL
  UNION ALL SELECT route_code, branch_code, 'no_stats' FROM parsed WHERE NOT COALESCE(has_stats, FALSE)
  UNION ALL SELECT route_code, branch_code, 'repeated' FROM parsed WHERE copies > 1
)
SELECT DISTINCT * FROM issues
"""

HEADWAY_STATS_ISSUE_REPORT_SQL = """
WITH s AS (SELECT *, count(*) AS copies FROM headway_stats GROUP BY ALL),
issues AS (
  SELECT route_code, hr, 'null_mean' AS issue FROM s WHERE mean IS NULL
  UNION ALL SELECT route_code, hr, 'null_p75' FROM s WHERE p75 IS NULL
  UNION ALL SELECT route_code, hr, 'zero_p75' FROM s WHERE p75 = 0
  UNION ALL SELECT route_code, hr, 'quartile_order' FROM s WHERE NOT (p25 <= p50 AND p50 <= p75)
  UNION ALL SELECT route_code, hr, 'iqr_mismatch' FROM s WHERE abs(iqr - (p75 - p25)) > 1e-9
  UNION ALL SELECT route_code, hr, 'repeated' FROM s WHERE copies > 1
  UNION ALL SELECT route_code, hr, 'hour_range' FROM s WHERE hr < 0 OR hr > 23
)
SELECT DISTINCT * FROM issues
"""

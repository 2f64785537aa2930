"""Check SQL for the departure jobs of :mod:`headwaylab.queries.departures`.

Gaps are computed here with one window per route and day, the direct form
the Spark job splits into time slices.
"""

from headwaylab.queries import payments_sql

LATEST_CTE = """
latest AS (
  SELECT * FROM departures
  QUALIFY row_number() OVER (PARTITION BY departure_id ORDER BY recorded_at DESC) = 1
)"""

CLEAN_CTE = LATEST_CTE + r""",
standard AS (
  SELECT departure_id, park_name,
         NULLIF(regexp_extract(trim(stage), '^(-*\d+):', 1), '') AS branch_code,
         stage, NULLIF(replace(lower(trim(route_code)), '-', '_'), '') AS route_code,
         route_name, vehicle_plate, departed_at, recorded_at,
         CASE WHEN passengers BETWEEN 0 AND 14 THEN passengers END AS passengers
  FROM latest
),
clean AS (SELECT * FROM standard WHERE route_code IS NOT NULL)"""

GAPS_CTE = CLEAN_CTE + """,
lagged AS (
  SELECT departure_id, route_code, departed_at,
         lag(departed_at) OVER (PARTITION BY route_code, CAST(departed_at AS DATE)
                                ORDER BY departed_at, departure_id) AS prev_departed_at
  FROM clean
),
gaps AS (
  SELECT departure_id, route_code, departed_at, prev_departed_at,
         CAST(hour(departed_at) AS INTEGER) AS hour,
         (epoch_us(departed_at) - epoch_us(prev_departed_at)) / 60000000.0 AS headway_min
  FROM lagged WHERE prev_departed_at IS NOT NULL
)"""

SUMMARY_CTE = GAPS_CTE + """,
summary AS (
  SELECT route_code, hour AS hr, count(*) AS n, avg(headway_min) AS mean,
         quantile_cont(headway_min, 0.75) - quantile_cont(headway_min, 0.25) AS iqr,
         quantile_cont(headway_min, 0.25) AS p25, quantile_cont(headway_min, 0.5) AS p50,
         quantile_cont(headway_min, 0.75) AS p75
  FROM gaps GROUP BY route_code, hour
)"""

DEPARTURES_LATEST_VERSION_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest"
DEPARTURES_INGEST_VALIDATE_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"
DEPARTURE_HEADWAY_GAPS_SQL = "WITH " + GAPS_CTE + "\nSELECT * FROM gaps"
DEPARTURE_HEADWAY_SUMMARY_SQL = "WITH " + SUMMARY_CTE + "\nSELECT * FROM summary"

HOURLY_DEPARTURE_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT route_code, CAST(departed_at AS DATE) AS service_date, CAST(hour(departed_at) AS INTEGER) AS hour,
       count(*) AS departures, count(DISTINCT vehicle_plate) AS vehicles,
       CAST(sum(passengers) AS BIGINT) AS passengers
FROM clean GROUP BY ALL
"""

UPLOAD_LATENESS_PROFILE_SQL = "WITH " + LATEST_CTE + """,
late AS (
  SELECT CAST(departed_at AS DATE) AS service_date, epoch_us(recorded_at) - epoch_us(departed_at) AS us
  FROM latest
)
SELECT service_date, count(*) AS rows,
       count(*) FILTER (WHERE us > 3600000000) AS late_1h,
       count(*) FILTER (WHERE us > 86400000000) AS late_24h,
       max(us) / 3600000000.0 AS max_late_hours
FROM late GROUP BY service_date
"""

ROUTE_ROSTER_MEMBERSHIP_SQL = "WITH " + CLEAN_CTE + """
SELECT c.route_code, r.route_code IS NOT NULL AS on_roster, c.departures
FROM (SELECT route_code, count(*) AS departures FROM clean GROUP BY route_code) c
LEFT JOIN (SELECT DISTINCT route_code FROM route_roster) r ON c.route_code = r.route_code
"""

# The payment chain fed by the computed summary, labels from the roster.
_PAYMENT_FROM_SUMMARY = payments_sql.SINGLE_CHAIN.replace(
    "WITH " + payments_sql.PREPARED_ROSTER_CTE.split("stats AS (")[0],
    "WITH " + SUMMARY_CTE + ",\n" + payments_sql.PREPARED_ROSTER_CTE.split("stats AS (")[0],
    1,
).replace(
    """  SELECT s.park_name, s.branch_code, s.stage, r.route_code, s.route_name, r.route_code_2,""",
    """  SELECT r.park_name, r.branch_code, r.stage, r.route_code, r.route_name, r.route_code_2,""",
    1,
).replace("FROM prepared r JOIN stats s", "FROM prepared r JOIN summary s", 1)

DEPARTURES_TO_PAYMENT_SCHEDULE_SQL = _PAYMENT_FROM_SUMMARY + "\nSELECT * FROM payment_info"
STREAM_DEPARTURES_LATEST_SQL = DEPARTURES_LATEST_VERSION_SQL
STREAM_HEADWAY_SUMMARY_SQL = DEPARTURE_HEADWAY_SUMMARY_SQL

HEADWAY_SUMMARY_DRIFT_SQL = "WITH " + SUMMARY_CTE + """,
delivered AS (SELECT DISTINCT route_code, hr, n, mean, p75 FROM headway_stats)
SELECT COALESCE(c.route_code, d.route_code) AS route_code, COALESCE(c.hr, d.hr) AS hr,
       CASE WHEN c.route_code IS NOT NULL AND d.route_code IS NOT NULL THEN 'both'
            WHEN c.route_code IS NOT NULL THEN 'departures_only' ELSE 'summary_only' END AS coverage,
       c.n AS n_computed, d.n AS n_delivered,
       c.mean AS mean_computed, d.mean AS mean_delivered, c.mean - d.mean AS mean_diff,
       c.p75 AS p75_computed, d.p75 AS p75_delivered, c.p75 - d.p75 AS p75_diff
FROM summary c FULL JOIN delivered d ON c.route_code = d.route_code AND c.hr = d.hr
"""

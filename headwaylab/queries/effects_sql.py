"""Check SQL for :mod:`headwaylab.queries.effects` and the comparison of settings."""

from headwaylab.queries import sqlparts as q
from headwaylab.queries.departures_sql import DEPARTURE_HEADWAY_GAPS_SQL
from headwaylab.queries.payments_sql import (
    K1, MERGED_HOURLY_SINGLE_SHEET_SQL, PREPARED_ROSTER_SQL, ROUTE_HOURLY_SINGLE_SHEET_SQL,
)
from headwaylab.queries.randomisation_sql import PUBLISHED_GROUPS_LOAD_SQL

_GROUPS = f"""groups AS (
  SELECT branch_code, strata, "group" = 'Treatment' AS t FROM ({PUBLISHED_GROUPS_LOAD_SQL}) WHERE phase = 'phase2'
)"""

ARM_HEADWAY_COMPARISON_SQL = f"""
WITH {_GROUPS},
headways AS (
  SELECT DISTINCT r.branch_code, g.departure_id, g.headway_min
  FROM ({DEPARTURE_HEADWAY_GAPS_SQL}) g JOIN ({PREPARED_ROSTER_SQL}) r
    ON g.route_code = r.route_code AND g.hour >= r.tstart AND g.hour < r.tend
),
stages AS (
  SELECT branch_code, any_value(strata) AS strata, any_value(t) AS t, avg(headway_min) AS v
  FROM headways JOIN groups USING (branch_code) GROUP BY branch_code
)
SELECT strata, count(*) FILTER (t) AS treated_stages, count(*) FILTER (NOT t) AS control_stages,
       avg(v) FILTER (t) AS treated_mean, avg(v) FILTER (NOT t) AS control_mean,
       avg(v) FILTER (t) - avg(v) FILTER (NOT t) AS difference
FROM stages GROUP BY strata
"""

PUBLISHED_GROUPS_BALANCE_SQL = f"""
WITH {_GROUPS},
stages AS (
  SELECT branch_code, avg(mean_oaf) AS mean_headway, avg(p75_oaf) AS p75_headway,
         max(route_fare) AS fare, count(DISTINCT route_code)::double AS routes
  FROM ({ROUTE_HOURLY_SINGLE_SHEET_SQL}) GROUP BY branch_code
),
long AS (
  UNPIVOT (SELECT t, mean_headway, p75_headway, fare, routes FROM stages JOIN groups USING (branch_code))
  ON mean_headway, p75_headway, fare, routes INTO NAME measure VALUE v
),
arms AS (
  SELECT measure, count(*) FILTER (t) AS treated_stages, count(*) FILTER (NOT t) AS control_stages,
         avg(v) FILTER (t) AS treated_mean, avg(v) FILTER (NOT t) AS control_mean,
         var_samp(v) FILTER (t) AS vt, var_samp(v) FILTER (NOT t) AS vc
  FROM long GROUP BY measure
)
SELECT measure, coalesce(treated_stages, 0) AS treated_stages, coalesce(control_stages, 0) AS control_stages,
       treated_mean, control_mean,
       CASE WHEN vt >= 1e-9 OR vc >= 1e-9 THEN (treated_mean - control_mean) / sqrt((vt + vc) / 2) END AS std_difference
FROM (VALUES ('mean_headway'), ('p75_headway'), ('fare'), ('routes')) m(measure) LEFT JOIN arms USING (measure)
"""

ROUND_COST_BY_SETTINGS_SQL = f"""
WITH hourly AS ({MERGED_HOURLY_SINGLE_SHEET_SQL}),
settings AS (
  SELECT ratio::double AS ratio, 5::double AS step, capacity::double AS capacity
  FROM (VALUES (0.4), (0.5), (0.6)) r(ratio), (VALUES (14), (20)) c(capacity)
),
targets AS (
  SELECT *, {q.round_multiple("avg(mean_oaf * ratio) OVER (PARTITION BY ratio, capacity, " + K1 + ")", 5)} AS target
  FROM hourly, settings
),
paid AS (
  SELECT ratio, step, capacity, route_code_2, max(max_route_fare) AS fare,
         {q.round_multiple("avg(CASE WHEN p75_oaf <> 0 THEN (p75_oaf - target) * (capacity / p75_oaf) END)", 1)} AS seats
  FROM targets GROUP BY ALL
)
SELECT p.ratio, p.step, p.capacity, route_code_2, p.seats::bigint AS paid_seats, p.seats * p.fare AS payment_value,
       p.seats * p.fare - u.seats * u.fare AS extra_payment
FROM paid p JOIN (SELECT * FROM paid WHERE ratio = 0.5 AND capacity = 14) u USING (route_code_2)
"""

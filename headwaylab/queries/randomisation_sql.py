"""Check SQL for the randomisation jobs of :mod:`headwaylab.queries.randomisation`.

The SQL ranks every unit of a stratum in one window ordered by its draw;
the Spark job ranks within hash buckets instead and must agree.
"""

from headwaylab.operators.assignment import STUDY_SEED
from headwaylab.queries import payments_sql
from headwaylab.queries import sqlparts as q
from headwaylab.queries.randomisation import DEFAULT_LISTED_STRATA, DEFAULT_PHASE

_LISTED = ", ".join(f"'{s}'" for s in DEFAULT_LISTED_STRATA)


def _assignment_chain(units_sql: str, stratum: list[str], key: list[str], cols: list[str],
                      coin: bool = True, listed: str | None = None) -> str:
    s_enc = q.enc_key(*stratum)
    k_enc = q.enc_key(*key)
    extra = (
        f"CASE WHEN n % 2 = 1 AND substr(md5('{STUDY_SEED}:coin:' || s_enc), 1, 1) < '8' THEN 1 ELSE 0 END"
        if coin else "0"
    )
    quota = f"floor(n / 2) + {extra}"
    if listed is not None:
        quota = f"CASE WHEN {listed} THEN {quota} ELSE 0 END"
    return f"""
WITH raw AS ({units_sql}),
units AS (
  SELECT DISTINCT {", ".join(cols)} FROM raw
  WHERE ({", ".join(key)}) IN (
    SELECT ({", ".join(key)}) FROM (SELECT DISTINCT {", ".join(cols)} FROM raw)
    GROUP BY {", ".join(key)} HAVING count(*) = 1)
),
drawn AS (
  SELECT *, {s_enc} AS s_enc, md5('{STUDY_SEED}:unit:' || {s_enc} || '#' || {k_enc}) AS draw
  FROM units
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s_enc ORDER BY draw, {", ".join(key)}) AS rnk,
         count(*) OVER (PARTITION BY s_enc) AS n
  FROM drawn
),
assigned AS (
  SELECT {", ".join(cols)},
         CASE WHEN rnk <= {quota} THEN 'Treatment' ELSE 'Control' END AS "group"
  FROM ranked
)"""


ENROLMENT_COLS = ["phase", "branch_code", "taxi_park", "stage", "strata"]
ENROLMENT_CHAIN = _assignment_chain(
    "SELECT * FROM enrolled_stages", ["phase", "strata"], ["phase", "branch_code"], ENROLMENT_COLS
)

TREATMENT_ASSIGNMENT_SQL = ENROLMENT_CHAIN + "\nSELECT * FROM assigned"

TREATMENT_QUOTA_CHECK_SQL = ENROLMENT_CHAIN + """
SELECT phase, strata, count(*) AS units,
       count(*) FILTER (WHERE "group" = 'Treatment') AS treated,
       count(*) - count(*) FILTER (WHERE "group" = 'Treatment') AS control
FROM assigned GROUP BY phase, strata
"""

SAMPLE_HALF_COIN_SQL = ENROLMENT_CHAIN + """
SELECT phase, branch_code, strata FROM assigned WHERE "group" = 'Treatment'
"""

LISTED_CHAIN = _assignment_chain(
    f"SELECT * FROM enrolled_stages WHERE phase = '{DEFAULT_PHASE}'",
    ["phase", "strata"], ["phase", "branch_code"], ENROLMENT_COLS,
    coin=False, listed=f"strata IN ({_LISTED})",
)

SAMPLE_HALF_FLOOR_LISTED_SQL = LISTED_CHAIN + """
SELECT phase, branch_code, strata FROM assigned WHERE "group" = 'Treatment'
"""

ASSIGN_LISTED_STRATA_SQL = LISTED_CHAIN + "\nSELECT * FROM assigned"

ROSTER_UNITS_SQL = payments_sql.STAGE_STRATA_SINGLE_SHEET_SQL.split("ORDER BY")[0]
ROSTER_CHAIN = _assignment_chain(
    ROSTER_UNITS_SQL, ["strata"], ["branch_code"], ["taxi_park", "stage", "branch_code", "strata"]
)
RANDOMISE_FROM_ROSTER_SQL = ROSTER_CHAIN + "\nSELECT * FROM assigned"

UNIT_KEY_CHECK_SQL = """
SELECT phase, branch_code, count(*) AS rows,
       count(DISTINCT {'p': taxi_park, 's': stage, 't': strata}) AS distinct_rows,
       count(DISTINCT {'t': strata}) AS strata_values
FROM enrolled_stages GROUP BY phase, branch_code HAVING count(*) > 1
"""

STRATUM_SIZES_SQL = """
SELECT phase, strata, count(*) AS units FROM (SELECT DISTINCT * FROM enrolled_stages) GROUP BY ALL
"""

STRATUM_HALF_QUOTA_SQL = """
SELECT phase, strata, count(*) AS units, CAST(count(*) // 2 AS BIGINT) AS half,
       CAST(count(*) % 2 AS INTEGER) AS odd
FROM (SELECT DISTINCT * FROM enrolled_stages) GROUP BY ALL
"""

ENROLLED_FOR_PHASES_SQL = f"SELECT * FROM enrolled_stages WHERE phase IN ('{DEFAULT_PHASE}')"

SORTED_STAGE_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY strata NULLS LAST, taxi_park NULLS LAST, branch_code NULLS LAST,
                                   stage NULLS LAST) AS pos,
       taxi_park, stage, branch_code, strata
FROM (SELECT DISTINCT taxi_park, stage, branch_code, strata FROM enrolled_stages
      WHERE phase = '{DEFAULT_PHASE}')
ORDER BY pos
"""

TREATMENT_ARM_BUDGET_SQL = (
    payments_sql.SINGLE_CHAIN
    + ",\n"
    + ROSTER_CHAIN.removeprefix("\nWITH ").replace("raw AS (", "raw_units AS (", 1).replace(
        "FROM raw", "FROM raw_units"
    )
    + """,
rows AS (
  SELECT p.strata, g."group", p.branch_code, p.route_code_2, p.payment_value
  FROM payment_info p LEFT JOIN assigned g ON p.branch_code = g.branch_code
),
per_route AS (SELECT DISTINCT strata, "group", route_code_2, payment_value FROM rows),
totals AS (
  SELECT strata, "group", count(DISTINCT route_code_2) AS routes, sum(payment_value) AS total_payment
  FROM per_route GROUP BY ALL
),
stages AS (SELECT strata, "group", count(DISTINCT branch_code) AS stages FROM rows GROUP BY ALL)
SELECT s.strata, s."group", s.stages, t.routes, t.total_payment
FROM stages s JOIN totals t
  ON s.strata IS NOT DISTINCT FROM t.strata AND s."group" IS NOT DISTINCT FROM t."group"
"""
)

PUBLISHED_GROUPS_LOAD_SQL = """
WITH raw AS (SELECT DISTINCT * FROM published_groups),
accepted AS (
  SELECT * FROM raw
  WHERE "group" IN ('Treatment', 'Control')
    AND (phase, branch_code) IN (SELECT (phase, branch_code) FROM raw GROUP BY phase, branch_code HAVING count(*) = 1)
)
SELECT phase, branch_code, taxi_park, stage, strata, "group",
       abs(count(*) OVER s - 2 * count(*) FILTER ("group" = 'Treatment') OVER s) <= 1 AS quota_kept
FROM accepted WINDOW s AS (PARTITION BY phase, strata)
"""

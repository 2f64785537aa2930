"""SQL text fragments shared by the check queries of the jobs.

The check queries restate each job's result in plain SQL over the study
tables (registered as views under their table names), written the direct
way: whole-group windows, exact quantiles, no bucketing.  Tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_RE = r"^[+-]?[0-9]+$"


def read_number(x: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({x}), '{DECIMAL_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def read_whole(x: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({x}), '{WHOLE_RE}') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def to_24(h: str) -> str:
    return f"(CASE WHEN {h} <= 6 THEN {h} + 12 ELSE {h} END)"


def before_hyphen(x: str) -> str:
    return f"split_part({x}, '-', 1)"


def after_hyphen(x: str) -> str:
    return f"(CASE WHEN strpos({x}, '-') > 0 THEN substr({x}, strpos({x}, '-') + 1) END)"


def strip_ampm(x: str) -> str:
    return f"regexp_replace({x}, 'am|pm', '', 'g')"


def title_case(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({x}, ''), "
        f"lambda ch, i: CASE WHEN i = 1 OR NOT regexp_matches(substring({x}, i - 1, 1), '^\\p{{L}}$') "
        f"THEN upper(ch) ELSE lower(ch) END), '') END)"
    )


def round_multiple(x: str, step: int) -> str:
    return f"(round_even(round(({x}) / {step}.0, 9), 0) * {step}.0)"


def max_listed_numeric(x: str) -> str:
    return f"list_max(list_transform(string_split({x}, '-'), lambda it: {read_number('it')}))"


def max_listed_text(x: str) -> str:
    return read_number(f"list_max(string_split({x}, '-'))")


def na(x: str, alias: str | None = None) -> str:
    return f"NULLIF({x}, 'NA') AS {alias or x}"


def branch_code(x: str) -> str:
    return f"regexp_extract({x}, '^(-*\\d+):', 1)"


def strip_prefix(x: str) -> str:
    return f"regexp_replace({x}, '^\\d*: ', '')"


def hour_label(x: str) -> str:
    return f"(CAST({x} AS VARCHAR) || ':00')"


def enc(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN '~' ELSE CAST(strlen({x}) AS VARCHAR) || ':' || {x} END)"


def enc_key(*cols: str) -> str:
    return "concat_ws('|', " + ", ".join(enc(c) for c in cols) + ")"


ROSTER_COLUMNS = [
    "taxi_park", "park_name", "stage", "branch_code", "strata", "route_code", "route_name",
    "route_code_2", "route_name_2", "treat_route", "final_treatment_window", "route_fare",
]
ROUTE_LIST_TEXT = [
    "taxi_park", "stage", "branch_code", "queue_code", "stage_code", "route_code", "routes",
    "fares", "final_ish_decision_for_stage_meetings", "census_route_id",
]

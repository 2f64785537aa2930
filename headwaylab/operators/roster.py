"""Roster preparation for the single-sheet and two-sheet layouts.

Both layouts end in the same shape of prepared roster: one row per eligible
route with its stage attributes, parsed treatment window and fare.  The
payment pipeline downstream is shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwaylab.functions import (
    na_to_null,
    normalise_route_code,
    parse_window,
    read_number,
    title_case,
)
from headwaylab.operators.common import na_columns_to_null, ordered_text

# Decision text that rules a route out on the single-sheet roster (exact).
EXCLUDED_DECISION = "No"
# Decision text that takes a route in on the route sheet (exact).
INCLUDED_DECISION = "include"
# Stage status of the stages the study works with (exact).
ACTIVE_STATUS = "Working with"
# Queue codes known to duplicate another queue of the same stage.
DUPLICATE_QUEUES = ("-15B",)
STAGE_KEYS = ["taxi_park", "stage", "branch_code", "strata"]

PREPARED_COLUMNS = [
    "taxi_park", "park_name", "stage", "branch_code", "strata", "route_code", "route_name",
    "route_code_2", "route_name_2", "treat_route", "treatment_window", "window_start",
    "window_end", "tstart", "tend", "route_fare",
]


def is_eligible(decision: str = "treat_route"):
    """Single-sheet rule: any decision but a missing one or an exact ``No``."""
    return F.col(decision).isNotNull() & (F.col(decision) != F.lit(EXCLUDED_DECISION))


def eligible_routes(route_roster: DataFrame) -> DataFrame:
    """Distinct roster rows whose decision is not null and not exactly ``No``."""
    return route_roster.distinct().where(is_eligible())


def prepare_roster(route_roster: DataFrame, pm_cutoff: int = 6) -> DataFrame:
    """Clean the single-sheet roster into one row per eligible route.

    Exact repeats count once and ``NA`` cells are null.  Windows are parsed
    to ``tstart``/``tend``, a route with no merged code or name stands for
    itself (the name is then title-cased) and the fare is read as a number.
    """
    r = na_columns_to_null(route_roster.distinct()).where(is_eligible())
    window = parse_window("final_treatment_window", pm_cutoff=pm_cutoff)
    return r.select(
        "taxi_park", "park_name", "stage", "branch_code", "strata", "route_code", "route_name",
        F.coalesce("route_code_2", "route_code").alias("route_code_2"),
        title_case(F.coalesce("route_name_2", "route_name")).alias("route_name_2"),
        "treat_route",
        F.col("final_treatment_window").alias("treatment_window"),
        *[v.alias(k) for k, v in window.items()],
        read_number("route_fare").alias("route_fare"),
    )


def merge_key_fallback(route_roster: DataFrame) -> DataFrame:
    """Merged code and name of each distinct roster row, falling back to its own."""
    r = route_roster.distinct()
    return r.select(
        "route_code",
        "route_name",
        F.coalesce(na_to_null("route_code_2"), F.col("route_code")).alias("route_code_2"),
        F.coalesce(na_to_null("route_name_2"), F.col("route_name")).alias("route_name_2"),
    )


def stage_strata(eligible: DataFrame) -> DataFrame:
    """Distinct stages with their stratum, ordered for randomisation.

    Sorted by stratum, park and code as text with nulls last, so ``102``
    comes before ``98``; the stage name breaks remaining ties.
    """
    return (
        eligible.select(*STAGE_KEYS)
        .distinct()
        .orderBy(*ordered_text("strata", "taxi_park", "branch_code", "stage"))
    )


def active_stages(stage_roster: DataFrame, excluded_queues: Sequence[str] = DUPLICATE_QUEUES) -> DataFrame:
    """Stage rows with status ``Working with``, without duplicate queues."""
    kept = stage_roster.where(
        (F.col("status") == F.lit(ACTIVE_STATUS)) & ~F.col("queue_code").isin(*excluded_queues)
    )
    return kept.drop("queue_code", "queue")


def included_routes(route_list: DataFrame) -> DataFrame:
    """Route-sheet rows with a route code and an exact ``include`` decision.

    Exact repeats count once, ``NA`` cells are null and the route code is
    brought to lower snake form.
    """
    r = na_columns_to_null(route_list.distinct())
    return r.where(
        F.col("route_code").isNotNull()
        & (F.col("final_ish_decision_for_stage_meetings") == F.lit(INCLUDED_DECISION))
    ).withColumn("route_code", normalise_route_code("route_code"))


def stage_attributes(stage_roster: DataFrame, with_window: bool = True) -> DataFrame:
    """Distinct attributes of active stages, keyed by branch code."""
    cols = ["taxi_park", "branch_code", "stage", "strata"] + (
        ["final_time_window"] if with_window else []
    )
    return na_columns_to_null(active_stages(stage_roster).select(*cols)).distinct()


def prepare_staged_roster(stage_roster: DataFrame, route_list: DataFrame, pm_cutoff: int = 6) -> DataFrame:
    """Included routes with park, stage, stratum and window from active stages.

    Routes whose stage is not active keep null attributes; a stage with
    conflicting rows repeats its routes, once per variant.
    """
    routes = included_routes(route_list).drop("taxi_park", "stage")
    stages = stage_attributes(stage_roster)
    joined = routes.join(stages, "branch_code", "left")
    window = parse_window("final_time_window", strip_ampm=True, pm_cutoff=pm_cutoff)
    return joined.select(
        F.col("taxi_park").alias("park_name"),
        "branch_code", "stage_code", "stage", "strata",
        F.col("final_ish_decision_for_stage_meetings").alias("treat_route"),
        F.col("routes").alias("route_name"),
        "route_code", "census_route_id", "route_length",
        F.col("fares").alias("route_fare"),
        F.col("final_time_window").alias("treatment_window"),
        *[v.alias(k) for k, v in window.items()],
    )


def staged_stage_strata(stage_roster: DataFrame, route_list: DataFrame) -> DataFrame:
    """Distinct stages of included routes, attributes from active stage rows."""
    routes = included_routes(route_list).select("branch_code")
    stages = stage_attributes(stage_roster, with_window=False)
    joined = routes.join(stages, "branch_code", "left")
    return stage_strata(joined)


def stage_conflicts(stage_roster: DataFrame) -> DataFrame:
    """Branch codes whose active rows disagree on park, name, stratum or window."""
    variants = (
        active_stages(stage_roster)
        .select("branch_code", "taxi_park", "stage", "strata", "final_time_window")
        .distinct()
        .groupBy("branch_code")
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return variants.where(F.col("variants") > 1)


def inactive_stage_routes(stage_roster: DataFrame, route_list: DataFrame) -> DataFrame:
    """Included routes whose branch code has no active stage row, with the reason."""
    routes = included_routes(route_list).select("branch_code", "route_code").distinct()
    active = active_stages(stage_roster).select("branch_code").distinct()
    known = stage_roster.select("branch_code").distinct().withColumn("_known", F.lit(True))
    orphans = routes.join(active, "branch_code", "left_anti")
    return orphans.join(known, "branch_code", "left").select(
        "branch_code",
        "route_code",
        F.when(F.col("_known"), F.lit("inactive")).otherwise(F.lit("absent")).alias("reason"),
    )

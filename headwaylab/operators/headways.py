"""Hourly headway statistics: preparation and the window join to rosters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headwaylab.functions import branch_code

STAT_COLUMNS = ["n_obs", "mean_oaf", "iqr_oaf", "p25_oaf", "p50_oaf", "p75_oaf"]


def keep_only_route(df: DataFrame, stage_label: str, route_code: str,
                    stage_col: str = "stage", route_col: str = "route_code") -> DataFrame:
    """At one stage keep only one route's rows; every other stage passes."""
    return df.where(
        ~F.col(stage_col).eqNullSafe(F.lit(stage_label))
        | F.col(route_col).eqNullSafe(F.lit(route_code))
    )


def prepare_headways(headway_stats: DataFrame,
                     restrictions: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Hourly summary under the study's column names, with branch codes.

    Exact repeats count once.  ``restrictions`` lists (stage label, route
    code) pairs: at each listed stage only that route's rows are kept.
    """
    stats = headway_stats.distinct()
    for stage_label, code in restrictions:
        stats = keep_only_route(stats, stage_label, code)
    return stats.select(
        "park_name",
        F.col("route_code").alias("route_id"),
        "route_name",
        F.col("hr").alias("hour"),
        F.col("n").alias("n_obs"),
        F.col("mean").alias("mean_oaf"),
        F.col("iqr").alias("iqr_oaf"),
        F.col("p25").alias("p25_oaf"),
        F.col("p50").alias("p50_oaf"),
        F.col("p75").alias("p75_oaf"),
        "stage",
        branch_code("stage").alias("branch_code"),
    )


def in_window(hour: Column, tstart: Column, tend: Column) -> Column:
    """True when ``tstart <= hour < tend``; the end hour is outside."""
    return (hour >= tstart) & (hour < tend)


def in_window_flag(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Every hour of every rostered route, flagged 1 inside its window, else 0."""
    s = stats.select("route_id", "hour")
    joined = roster.select("route_code", "tstart", "tend").join(
        s, F.col("route_code") == F.col("route_id"), "inner"
    )
    flag = in_window(F.col("hour"), F.col("tstart"), F.col("tend"))
    return joined.select(
        "route_code", "hour", "tstart", "tend",
        F.when(flag, F.lit(1)).otherwise(F.lit(0)).alias("in_treatment_window"),
    )


def window_hours(roster: DataFrame, stats: DataFrame, labels_from: str = "stats") -> DataFrame:
    """Statistics of rostered routes for the hours inside their windows.

    An equi-join on the route code with the window as a range condition.
    With ``labels_from="stats"`` park, stage, branch code and route name come
    from the statistics (single-sheet layout); with ``"roster"`` they come
    from the roster (two-sheet layout).
    """
    label_cols = ["park_name", "stage", "branch_code", "route_name"]
    if labels_from == "stats":
        r = roster.drop(*[c for c in label_cols if c in roster.columns])
        s = stats
    elif labels_from == "roster":
        r = roster
        s = stats.drop(*label_cols)
    else:
        raise ValueError("labels_from must be 'stats' or 'roster'")
    joined = r.join(
        s,
        (F.col("route_code") == F.col("route_id"))
        & in_window(F.col("hour"), F.col("tstart"), F.col("tend")),
        "inner",
    )
    return joined.drop("route_id")

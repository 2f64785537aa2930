"""The payment-schedule job in its roster layouts.

Every layout produces the same four study tables:

* ``route_hourly`` - statistics of eligible routes for the hours in their window;
* ``merged_hourly`` - pooled routes per hour with target headway and seats;
* ``payment_info`` - one payment row per (merged) route and window;
* ``stage_strata`` - eligible stages with their stratum, for randomisation.

The builders return lazy DataFrames.  :func:`write_round` writes the tables
in dependency order and continues each step from the table just written, so
upstream work is not repeated and a lost executor only recomputes one step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.operators import headways as hw
from headwaylab.operators import payments as pay
from headwaylab.operators import roster as ro
from headwaylab.operators.common import na_columns_to_null

ROUTE_HOURLY_SINGLE = [
    "park_name", "branch_code", "stage", "route_code", "route_name", "route_code_2",
    "route_name_2", "strata", "treat_route", "treatment_window", "tstart", "tend", "hour",
    "n_obs", "mean_oaf", "iqr_oaf", "p25_oaf", "p50_oaf", "p75_oaf", "route_fare",
]
ROUTE_HOURLY_TWO = [c for c in ROUTE_HOURLY_SINGLE if c not in ("route_code_2", "route_name_2")]

SINGLE_KEY = pay.route_key("route_code_2", "route_name_2")
TWO_KEY = pay.route_key("route_code", "route_name")
TABLE_NAMES = ("route_hourly", "merged_hourly", "payment_info", "stage_strata")


@dataclass(frozen=True)
class Layout:
    """How one roster layout feeds the shared pipeline."""

    key: list[str]
    code_col: str
    fare_list: bool
    overrides: DataFrame | None = None
    terms: pay.Terms = pay.Terms()


@dataclass
class RoundTables:
    route_hourly: DataFrame
    merged_hourly: DataFrame
    payment_info: DataFrame
    stage_strata: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in TABLE_NAMES}


def merged_from_route_hourly(route_hourly: DataFrame, layout: Layout) -> DataFrame:
    """Pool members per key and hour, set targets (and overrides), add seats."""
    pooled = pay.pool_routes(route_hourly, layout.key, fare_list=layout.fare_list)
    rows = pay.with_targets(pooled, layout.key, layout.terms.ratio, layout.terms.step)
    if layout.overrides is not None:
        rows = pay.override_targets(rows, layout.overrides, layout.code_col)
    return pay.merged_hourly(rows, layout.key, layout.terms.capacity)


def payments_from_merged(merged: DataFrame, layout: Layout) -> DataFrame:
    """Payment rows per key, paid per route code."""
    targets = pay.key_targets(merged, layout.key)
    paid = pay.paid_seats(merged, layout.code_col)
    return pay.payment_rows(targets, paid, layout.key, layout.code_col)


def _round(route_hourly: DataFrame, stage_list: DataFrame, layout: Layout) -> tuple[RoundTables, Layout]:
    merged = merged_from_route_hourly(route_hourly, layout)
    tables = RoundTables(route_hourly, merged, payments_from_merged(merged, layout), stage_list)
    return tables, layout


def single_sheet_stage_strata(route_roster: DataFrame) -> DataFrame:
    """Distinct eligible stages of the single-sheet roster, sorted for randomisation."""
    eligible = na_columns_to_null(route_roster.distinct()).where(ro.is_eligible())
    return ro.stage_strata(eligible)


def single_sheet_route_hourly(headway_stats: DataFrame, route_roster: DataFrame,
                              restrictions: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Window hours of eligible single-sheet routes; labels from the statistics."""
    roster = ro.prepare_roster(route_roster)
    stats = hw.prepare_headways(headway_stats, restrictions)
    return hw.window_hours(roster, stats, labels_from="stats").select(*ROUTE_HOURLY_SINGLE)


def single_sheet_round(headway_stats: DataFrame, route_roster: DataFrame,
                       restrictions: Sequence[tuple[str, str]] = (),
                       terms: pay.Terms = pay.Terms()) -> tuple[RoundTables, Layout]:
    """The earlier-round job: headway summary plus single-sheet roster."""
    layout = Layout(SINGLE_KEY, "route_code_2", fare_list=False, terms=terms)
    rh = single_sheet_route_hourly(headway_stats, route_roster, restrictions)
    return _round(rh, single_sheet_stage_strata(route_roster), layout)


def summary_as_stats(summary: DataFrame) -> DataFrame:
    """A computed headway summary under the prepared-statistics names."""
    return summary.select(
        F.col("route_code").alias("route_id"),
        F.col("hr").alias("hour"),
        F.col("n").alias("n_obs"),
        F.col("mean").alias("mean_oaf"),
        F.col("iqr").alias("iqr_oaf"),
        F.col("p25").alias("p25_oaf"),
        F.col("p50").alias("p50_oaf"),
        F.col("p75").alias("p75_oaf"),
    )


def departures_round(summary: DataFrame, route_roster: DataFrame,
                     terms: pay.Terms = pay.Terms()) -> tuple[RoundTables, Layout]:
    """Single-sheet job fed by a summary computed from departures.

    Park, stage and branch code come from the roster, since the computed
    summary carries only route codes.
    """
    layout = Layout(SINGLE_KEY, "route_code_2", fare_list=False, terms=terms)
    roster = ro.prepare_roster(route_roster)
    rh = hw.window_hours(roster, summary_as_stats(summary), labels_from="roster")
    return _round(rh.select(*ROUTE_HOURLY_SINGLE), single_sheet_stage_strata(route_roster), layout)


def two_sheet_route_hourly(headway_stats: DataFrame, stage_roster: DataFrame,
                           route_list: DataFrame) -> DataFrame:
    """Window hours of included two-sheet routes; labels from the roster."""
    roster = ro.prepare_staged_roster(stage_roster, route_list)
    stats = hw.prepare_headways(headway_stats)
    return hw.window_hours(roster, stats, labels_from="roster").select(*ROUTE_HOURLY_TWO)


def two_sheet_round(headway_stats: DataFrame, stage_roster: DataFrame, route_list: DataFrame,
                    overrides: DataFrame | None = None,
                    terms: pay.Terms = pay.Terms()) -> tuple[RoundTables, Layout]:
    """The later-round job: summary, stage sheet, route sheet and overrides."""
    layout = Layout(TWO_KEY, "route_code", fare_list=True, overrides=overrides, terms=terms)
    rh = two_sheet_route_hourly(headway_stats, stage_roster, route_list)
    return _round(rh, ro.staged_stage_strata(stage_roster, route_list), layout)


def write_round(spark: SparkSession, built: tuple[RoundTables, Layout], out_dir: str,
                writer: Callable[[DataFrame, str], None] | None = None,
                reader: Callable[[str], DataFrame] | None = None) -> RoundTables:
    """Write the four tables under ``out_dir`` and return them as written.

    Each table is computed from the one written before it.  ``out_dir``
    should be a fresh folder (see :mod:`headwaylab.plans.run_log` for how a
    run supersedes earlier ones).  ``writer``/``reader`` change how a table
    is stored and read back (by default one parquet folder per table).
    """
    tables, layout = built

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        if writer is not None:
            writer(df, path)
        else:
            df.write.parquet(path)
        return reader(path) if reader is not None else spark.read.parquet(path)

    # The stage list does not depend on the other three tables, so its job
    # runs alongside theirs.
    with ThreadPoolExecutor(max_workers=1) as pool:
        stages_job = pool.submit(write, tables.stage_strata, "stage_strata")
        route_hourly = write(tables.route_hourly, "route_hourly")
        merged = write(merged_from_route_hourly(route_hourly, layout), "merged_hourly")
        payment = write(payments_from_merged(merged, layout), "payment_info")
        stages = stages_job.result()
    return RoundTables(route_hourly, merged, payment, stages)


def run_round(spark: SparkSession, built: tuple[RoundTables, Layout], job_root: str) -> RoundTables:
    """Write a round into a fresh run folder under ``job_root`` and commit it.

    The newest committed run is the round's current output
    (:func:`current_round`); earlier runs are superseded, not deleted.
    """
    from headwaylab.plans.run_log import commit_run, new_run_id

    run_id = new_run_id()
    tables = write_round(spark, built, f"{job_root.rstrip('/')}/runs/{run_id}")
    commit_run(spark, f"{job_root.rstrip('/')}/log", run_id)
    return tables


def current_round(spark: SparkSession, job_root: str) -> RoundTables | None:
    """The four tables of the newest committed run under ``job_root``."""
    from headwaylab.plans.run_log import latest_run

    run_id = latest_run(spark, f"{job_root.rstrip('/')}/log")
    if run_id is None:
        return None
    base = f"{job_root.rstrip('/')}/runs/{run_id}"
    return RoundTables(*[spark.read.parquet(f"{base}/{t}") for t in TABLE_NAMES])

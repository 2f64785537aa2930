"""Payment-schedule jobs and their intermediate tables, in both roster layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.functions import read_number
from headwaylab.operators import audits
from headwaylab.operators import headways as hw
from headwaylab.operators import payments as pay
from headwaylab.operators import roster as ro
from headwaylab.operators.budget import choose_within_budget
from headwaylab.operators.common import ordered_text, strict_mean
from headwaylab.plans import payment_schedule as ps
from headwaylab.plans.study_outputs import store_row_counts, write_study_round
from headwaylab.session import new_run_dir, output_dir
from headwaylab.sources import read_table, tables
from headwaylab.sources.text import as_export_text, read_delimited, write_delimited

# The study's one per-stage restriction: at this stage only its merged
# route's statistics are used.
STUDY_RESTRICTION = ("95: Mengo-Rubaga-Kosovo-Lusaze", "meng_0001_n")
ROUND_NAMES = ("single_sheet", "two_sheet")
# Settings compared before a round is fixed.
COMPARED_TERMS = tuple(pay.Terms(ratio, 5, capacity) for ratio in (0.4, 0.5, 0.6) for capacity in (14, 20))
# Target ratios that a budget is divided among.
OFFERED_RATIOS = (0.4, 0.5, 0.6)


def _single(spark, tables_dir, restrictions=(), terms=pay.Terms()):
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    return ps.single_sheet_round(stats, roster, restrictions, terms)


def _two(spark, tables_dir, terms=pay.Terms()):
    stats, stages, routes, overrides = tables(
        spark, tables_dir, "headway_stats", "stage_roster", "route_list", "target_overrides"
    )
    return ps.two_sheet_round(stats, stages, routes, overrides, terms)


def route_hourly_single_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of eligible single-sheet routes for the hours in their window."""
    return _single(spark, tables_dir)[0].route_hourly


def merged_hourly_single_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled merged routes per hour with target headway and seats (single sheet)."""
    return _single(spark, tables_dir)[0].merged_hourly


def payment_schedule_single_sheet(spark: SparkSession, tables_dir: str,
                                  restrictions: Sequence[tuple[str, str]] = (),
                                  terms: pay.Terms = pay.Terms()) -> DataFrame:
    """Whole earlier-round job; writes the four study tables and returns payments.

    ``restrictions`` lists (stage label, route code) pairs: at such a stage
    only that route counts.  ``terms`` sets target ratio, step and capacity.
    Each run writes a fresh folder and is then committed as the round's
    current output, superseding earlier runs.
    """
    built = _single(spark, tables_dir, restrictions, terms)
    return ps.run_round(spark, built, output_dir(spark, "single_sheet", tables_dir)).payment_info


def round_cost_by_settings(spark: SparkSession, tables_dir: str,
                           settings: Sequence[pay.Terms] = COMPARED_TERMS) -> DataFrame:
    """What each merged route would be paid under other target ratios and capacities.

    ``extra_payment`` compares with the study's own settings, so that a
    round's cost can be weighed before it is fixed.
    """
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    pooled = pay.pool_routes(ps.single_sheet_route_hourly(stats, roster), ps.SINGLE_KEY)
    return pay.payments_by_terms(pooled, ps.SINGLE_KEY, "route_code_2", settings)


def targets_within_budget(spark: SparkSession, tables_dir: str, budget: float | None = None,
                          ratios: Sequence[float] = OFFERED_RATIOS) -> DataFrame:
    """Each merged route's target ratio, chosen so that a budget cuts long waits the most.

    Without a ``budget`` the round may cost half of what it would under the
    study's own ratio.  A route without payment has a null ratio.
    """
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    pooled = pay.pool_routes(ps.single_sheet_route_hourly(stats, roster), ps.SINGLE_KEY)
    path = f"{new_run_dir(spark, 'targets_within_budget')}/options"
    pay.payment_options(pooled, ps.SINGLE_KEY, "route_code_2", [*ratios, pay.TARGET_RATIO]).write.parquet(path)
    options = spark.read.parquet(path)
    if budget is None:
        usual = options.where((F.col("ratio") == pay.TARGET_RATIO) & (F.col("payment_value") >= 0))
        budget = (usual.agg(F.sum("payment_value")).first()[0] or 0.0) / 2
    # Ratios that are not on offer still name their routes.
    offered = F.when(F.col("ratio").isin(*[float(r) for r in ratios]), F.col("payment_value"))
    return choose_within_budget(options.withColumn("payment_value", offered), "route_code_2", budget).select(
        "route_code_2", "ratio", "payment_value", "saved_minutes")


def stage_strata_single_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct eligible stages of the single-sheet roster, sorted for randomisation."""
    return ps.single_sheet_stage_strata(read_table(spark, tables_dir, "route_roster"))


def route_hourly_two_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of included two-sheet routes for the hours in their stage's window."""
    return _two(spark, tables_dir)[0].route_hourly


def merged_hourly_two_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and hour: pooled statistics, fare, overridden target and seats."""
    return _two(spark, tables_dir)[0].merged_hourly


def payment_schedule_two_sheet(spark: SparkSession, tables_dir: str,
                               terms: pay.Terms = pay.Terms()) -> DataFrame:
    """Whole later-round job; writes the four study tables and returns payments.

    Each run writes a fresh folder and is then committed as the round's
    current output, superseding earlier runs.
    """
    out = ps.run_round(spark, _two(spark, tables_dir, terms), output_dir(spark, "two_sheet", tables_dir))
    return out.payment_info


def stage_strata_two_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stages of included two-sheet routes with their stratum."""
    stages, routes = tables(spark, tables_dir, "stage_roster", "route_list")
    return ro.staged_stage_strata(stages, routes)


def study_outputs_write(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run both rounds into one round-partitioned store; return rows per table.

    Rerunning supersedes only the rerun round's committed tables.
    """
    if store is None:
        store = output_dir(spark, "study_outputs", tables_dir)
    write_study_round(spark, _single(spark, tables_dir), store, "single_sheet")
    write_study_round(spark, _two(spark, tables_dir), store, "two_sheet")
    return store_row_counts(spark, store, list(ROUND_NAMES))


def payment_info_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-sheet payment table as the delimited file the field team opens.

    Whole numbers are written without decimals, nulls as ``NA``, rows in
    park, code, route and start order.  Returns the file parsed back as text.
    """
    built, layout = _single(spark, tables_dir)
    payment = ps.payments_from_merged(built.merged_hourly, layout)
    rendered = as_export_text(payment)
    path = f"{new_run_dir(spark, 'payment_export')}/payment_info.csv"
    # The payment list has one row per merged route and window: small.
    write_delimited(rendered, path, ordered_text("park_name", "branch_code", "route_code_2", "tstart"))
    schema = rendered.schema
    return read_delimited(spark, path, schema, trim=False, multiline=True)


def strict_group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted means per stage and hour, null if any member value is null."""
    stats = read_table(spark, tables_dir, "headway_stats").distinct()
    return stats.groupBy("stage", "hr").agg(
        F.count(F.lit(1)).alias("routes"),
        strict_mean("mean").alias("mean_oaf"),
        strict_mean("p75").alias("p75_oaf"),
    )


def group_mean_skip_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean headway per route over its hours, skipping missing means."""
    stats = read_table(spark, tables_dir, "headway_stats").distinct()
    return stats.groupBy("route_code").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("mean").alias("valid_hours"),
        F.avg("mean").alias("mean_oaf"),
    )


def max_fare_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest readable fare and number of routes per stage."""
    roster = read_table(spark, tables_dir, "route_roster")
    return roster.groupBy("branch_code").agg(
        F.count_distinct("route_code").alias("routes"),
        F.max(read_number("route_fare")).alias("max_fare"),
    )


def hourly_seats(spark: SparkSession, tables_dir: str, capacity: float = pay.CAPACITY) -> DataFrame:
    """Seats needed per pooled route hour for a given vehicle capacity."""
    merged = _single(spark, tables_dir)[0].merged_hourly
    return merged.select(
        "route_code_2", "branch_code", "tstart", "tend", "hour", "p75_oaf", "target_freq_route",
        pay.seats_needed(capacity=capacity).alias("calculated_payments"),
    )


def distinct_stages_of_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (park, stage, code, stratum) of the roster with its number of routes."""
    roster = read_table(spark, tables_dir, "route_roster")
    return roster.groupBy(*ro.STAGE_KEYS).agg(F.count_distinct("route_code").alias("routes"))


def prepared_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned single-sheet roster: eligible routes, parsed windows and fares."""
    return ro.prepare_roster(read_table(spark, tables_dir, "route_roster")).select(*ro.PREPARED_COLUMNS)


def prepared_headways(spark: SparkSession, tables_dir: str,
                      restrictions: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """The hourly summary under the study's names, with branch codes."""
    return hw.prepare_headways(read_table(spark, tables_dir, "headway_stats"), restrictions)


def active_stages(spark: SparkSession, tables_dir: str,
                  excluded_queues: tuple[str, ...] = ro.DUPLICATE_QUEUES) -> DataFrame:
    """Stage-sheet rows the study works with, without the duplicate queues."""
    return ro.active_stages(read_table(spark, tables_dir, "stage_roster"), excluded_queues)


def staged_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Included route-sheet routes with attributes of their active stage."""
    stages, routes = tables(spark, tables_dir, "stage_roster", "route_list")
    return ro.prepare_staged_roster(stages, routes)


def decision_filter_single_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster routes whose decision is anything but a missing one or an exact No."""
    return ro.eligible_routes(read_table(spark, tables_dir, "route_roster")).select("route_code", "treat_route")


def decision_filter_two_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-sheet rows whose decision is exactly ``include``."""
    routes = read_table(spark, tables_dir, "route_list").distinct()
    kept = routes.where(F.col("final_ish_decision_for_stage_meetings") == F.lit(ro.INCLUDED_DECISION))
    return kept.select("branch_code", "route_code", "routes")


def keep_only_merged_route(spark: SparkSession, tables_dir: str,
                           stage_label: str = STUDY_RESTRICTION[0],
                           route_code: str = STUDY_RESTRICTION[1]) -> DataFrame:
    """The hourly summary with one stage restricted to one route."""
    return hw.keep_only_route(read_table(spark, tables_dir, "headway_stats"), stage_label, route_code)


def in_window_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of every eligible route flagged inside or outside its window."""
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    return hw.in_window_flag(ro.prepare_roster(roster), hw.prepare_headways(stats))


def stage_roster_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages whose active rows disagree, which would repeat their routes."""
    return ro.stage_conflicts(read_table(spark, tables_dir, "stage_roster"))


def inactive_stage_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Included routes whose stage is inactive or absent from the stage sheet."""
    stages, routes = tables(spark, tables_dir, "stage_roster", "route_list")
    return ro.inactive_stage_routes(stages, routes)


def target_headway_single_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target headway and number of hours of each merged route and window."""
    merged = _single(spark, tables_dir)[0].merged_hourly
    return pay.key_targets(merged, ps.SINGLE_KEY).select(*ps.SINGLE_KEY, "hours", "target_freq_route")


def target_override_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based and hand-set targets per two-sheet route and window."""
    stats, stages, routes, overrides = tables(
        spark, tables_dir, "headway_stats", "stage_roster", "route_list", "target_overrides"
    )
    rh = ps.two_sheet_route_hourly(stats, stages, routes)
    pooled = pay.pool_routes(rh, ps.TWO_KEY, fare_list=True)
    per_key = pooled.groupBy(*ps.TWO_KEY).agg(pay.target_rule().alias("target_freq_route"))
    out = pay.override_targets(per_key, overrides, "route_code", keep_rule=True)
    return out.select(*ps.TWO_KEY, "target_rule", "target_freq_route", "overridden")


def paid_seats_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats to pay for and their value per merged route code."""
    merged = _single(spark, tables_dir)[0].merged_hourly
    return pay.paid_seats(merged, "route_code_2")


def join_audit_roster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows without statistics, statistics without roster rows, matched pairs."""
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    return audits.join_audit(ro.prepare_roster(roster), stats.distinct(), "route_code", "route_code")


def roster_issue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows the payment job drops or cannot price, with the reason."""
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    return audits.roster_issues(roster, stats)


def headway_stats_issue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly summary rows that would give missing or odd targets and seats."""
    return audits.headway_stats_issues(read_table(spark, tables_dir, "headway_stats"))

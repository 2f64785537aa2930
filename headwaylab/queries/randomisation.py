"""Randomisation jobs over the enrolment list and the single-sheet roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.operators import assignment as asg
from headwaylab.operators.balance import draw_balanced
from headwaylab.operators.common import number_rows, ordered_text
from headwaylab.operators.roster import staged_stage_strata
from headwaylab.plans import payment_schedule as ps
from headwaylab.plans import randomisation as rnd
from headwaylab.session import new_run_dir
from headwaylab.sources import read_table, tables
from headwaylab.sources.tables import read_phase_table

# Defaults of the listed-strata draw: the first enrolment phase and the two
# largest strata letters.
DEFAULT_PHASE = "phase4"
DEFAULT_LISTED_STRATA = ("A", "B")


def enrolled_for_phases(spark: SparkSession, tables_dir: str,
                        phases: Sequence[str] = (DEFAULT_PHASE,)) -> DataFrame:
    """Enrolment rows of the chosen phases only, repeats kept."""
    return read_phase_table(spark, tables_dir, "enrolled_stages", list(phases))


def treatment_assignment(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """Half of each (phase, stratum) of enrolled stages treated; writes the groups."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages")
    groups, quarantine = rnd.enrolment_assignment(enrolled, seed)
    return rnd.write_assignment(spark, groups, quarantine, new_run_dir(spark, "treatment_assignment"))


def treatment_quota_check(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """Units, treated and control per (phase, stratum) of the assignment."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages")
    groups, _ = rnd.enrolment_assignment(enrolled, seed)
    return asg.quota_check(groups, rnd.ENROLMENT_STRATUM).select(
        "phase", "strata", "units", "treated", "control"
    )


def sample_half_coin(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """The treated units of the assignment: half of every stratum, coin for odd ones."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages")
    groups, _ = rnd.enrolment_assignment(enrolled, seed)
    return groups.where(F.col("group") == F.lit(asg.TREATMENT)).select("phase", "branch_code", "strata")


def _randomise(spark: SparkSession, stage_list: DataFrame, job: str, seed: int) -> DataFrame:
    """Write a round's stage list, then its treatment groups and the rejected units."""
    out_dir = new_run_dir(spark, job)
    stage_list.write.parquet(f"{out_dir}/stage_strata")
    written = spark.read.parquet(f"{out_dir}/stage_strata")
    groups, quarantine = rnd.roster_assignment(written, seed)
    return rnd.write_assignment(spark, groups, quarantine, out_dir)


def randomise_from_roster(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """A round's whole randomisation: list eligible stages, check keys, assign."""
    stages = ps.single_sheet_stage_strata(read_table(spark, tables_dir, "route_roster"))
    return _randomise(spark, stages, "randomise_from_roster", seed)


def randomise_two_sheet_round(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """The randomisation of a round kept on two sheets: stages of included routes, half of each stratum treated."""
    stages = staged_stage_strata(*tables(spark, tables_dir, "stage_roster", "route_list"))
    return _randomise(spark, stages, "randomise_two_sheet_round", seed)


def balanced_treatment_draw(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """A round's randomisation in which both groups are also alike in headways, fares and routes."""
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    known = ps.single_sheet_route_hourly(stats, roster).groupBy("branch_code").agg(
        F.avg("mean_oaf").alias("_headway"),
        F.max("route_fare").cast("double").alias("_fare"),
        F.count_distinct("route_code").alias("_routes"),
    )
    stages, rejected = asg.accept_unique_keys(ps.single_sheet_stage_strata(roster), ["branch_code"])
    out_dir = new_run_dir(spark, "balanced_treatment_draw")
    stages.join(known, "branch_code", "left").write.parquet(f"{out_dir}/units")
    units = spark.read.parquet(f"{out_dir}/units")
    drawn = draw_balanced(units, ["strata"], ["branch_code"], ["_headway", "_fare", "_routes"], seed)
    groups = asg.label_groups(drawn).select(*rnd.ROSTER_UNIT_COLUMNS, "group", "imbalance")
    return rnd.write_assignment(spark, groups, rejected, out_dir)


def unit_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment keys found on more than one row, with how their rows differ."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages")
    per_key = enrolled.groupBy("phase", "branch_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("taxi_park", "stage", "strata")).alias("distinct_rows"),
        F.count_distinct(F.struct("strata")).alias("strata_values"),
    )
    return per_key.where(F.col("rows") > 1)


def stratum_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled units per phase and stratum, exact repeats once."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages").distinct()
    return asg.stratum_sizes(enrolled, rnd.ENROLMENT_STRATUM)


def stratum_half_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, whole half and odd flag of each stratum."""
    sizes = stratum_sizes(spark, tables_dir)
    return sizes.select(
        "phase", "strata", "units",
        F.floor(F.col("units") / 2).cast("long").alias("half"),
        (F.col("units") % 2).cast("int").alias("odd"),
    )


def sample_half_floor_listed(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED,
                             phase: str = DEFAULT_PHASE,
                             strata: Sequence[str | None] = DEFAULT_LISTED_STRATA) -> DataFrame:
    """Exactly half, rounded down, of each listed stratum of one phase."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages")
    marked = rnd.listed_sample(enrolled, phase, strata, seed)
    return marked.where(F.col("_treated")).select("phase", "branch_code", "strata")


def assign_listed_strata(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED,
                         phase: str = DEFAULT_PHASE,
                         strata: Sequence[str | None] = DEFAULT_LISTED_STRATA) -> DataFrame:
    """Listed strata half treated; every other unit of the phase in control."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages")
    marked = rnd.listed_sample(enrolled, phase, strata, seed)
    return asg.label_groups(marked).select(*rnd.ENROLMENT_COLUMNS, "group")


def sorted_stage_list(spark: SparkSession, tables_dir: str, phase: str = DEFAULT_PHASE) -> DataFrame:
    """One phase's stages in stratum, park, code order, numbered from 1."""
    enrolled = read_table(spark, tables_dir, "enrolled_stages")
    rows = enrolled.where(F.col("phase") == F.lit(phase)).drop("phase").distinct()
    order = ordered_text("strata", "taxi_park", "branch_code", "stage")
    numbered = number_rows(rows, order, "pos")
    return numbered.select("pos", "taxi_park", "stage", "branch_code", "strata").orderBy("pos")


def treatment_arm_budget(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """Cost of a round's payments per stratum and arm after randomisation."""
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    built, layout = ps.single_sheet_round(stats, roster)
    payments = ps.payments_from_merged(built.merged_hourly, layout)
    groups, _ = rnd.roster_assignment(built.stage_strata, seed)
    return asg.arm_budget(payments, groups, layout.code_col)


def published_groups_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment groups of past rounds as published, checked and stored for later jobs.

    Units that conflict or lack a clear group go to a quarantine table with
    the reason; nothing is drawn anew.
    """
    published = read_table(spark, tables_dir, "published_groups")
    accepted, rejected = asg.accept_published(published, rnd.ENROLMENT_KEY, rnd.ENROLMENT_STRATUM)
    groups = accepted.select("phase", "branch_code", "taxi_park", "stage", "strata", "group", "quota_kept")
    return rnd.write_assignment(spark, groups, rejected, new_run_dir(spark, "published_groups"))


def published_round_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What past rounds cost per stratum and arm under their published groups."""
    groups = published_groups_load(spark, tables_dir)
    stats, roster, stages, routes, overrides = tables(
        spark, tables_dir, "headway_stats", "route_roster", "stage_roster", "route_list", "target_overrides"
    )
    rounds = {"phase2": ps.single_sheet_round(stats, roster), "phase3": ps.two_sheet_round(stats, stages, routes, overrides)}
    costs = []
    for phase, (built, layout) in rounds.items():
        payments = ps.payments_from_merged(built.merged_hourly, layout)
        cost = asg.arm_budget(payments, groups.where(F.col("phase") == phase), layout.code_col)
        costs.append(cost.select(F.lit(phase).alias("phase"), "strata", "group", "stages", "routes", "total_payment"))
    return costs[0].unionByName(costs[1])

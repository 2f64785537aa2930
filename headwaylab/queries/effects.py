"""Jobs that judge the experiment under the groups that the study published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.operators import assignment as asg
from headwaylab.operators import departures as dep
from headwaylab.operators import effects
from headwaylab.operators import roster as ro
from headwaylab.plans import payment_schedule as ps
from headwaylab.plans import randomisation as rnd
from headwaylab.sources import read_table, tables

# The published phase whose stages are those of the single-sheet roster.
SINGLE_SHEET_PHASE = "phase2"
BALANCE_MEASURES = ("mean_headway", "p75_headway", "fare", "routes")


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    published = read_table(spark, tables_dir, "published_groups")
    accepted, _ = asg.accept_published(published, rnd.ENROLMENT_KEY, rnd.ENROLMENT_STRATUM)
    return accepted.where(F.col("phase") == SINGLE_SHEET_PHASE).select("branch_code", "strata", "group")


def _stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    departures, roster = tables(spark, tables_dir, "departures", "route_roster")
    usable, _ = dep.split_usable(dep.standardise(dep.latest_versions(departures)))
    values = effects.stage_headways(dep.headway_gaps(usable), ro.prepare_roster(roster))
    return values.join(_groups(spark, tables_dir), "branch_code")


def arm_headway_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headways at treated and control stages during treatment windows, per stratum."""
    return effects.compare_arms(_stages(spark, tables_dir))


def headway_effect_test(spark: SparkSession, tables_dir: str, seed: int = asg.STUDY_SEED) -> DataFrame:
    """The overall effect on headways, and how often chance alone gives one as large."""
    return effects.effect_test(_stages(spark, tables_dir), seed)


def published_groups_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether treated and control stages were alike before treatment."""
    stats, roster = tables(spark, tables_dir, "headway_stats", "route_roster")
    stages = ps.single_sheet_route_hourly(stats, roster).groupBy("branch_code").agg(
        F.avg("mean_oaf").alias("mean_headway"),
        F.avg("p75_oaf").alias("p75_headway"),
        F.max("route_fare").alias("fare"),
        F.count_distinct("route_code").alias("routes"),
    )
    return effects.arm_balance(stages.join(_groups(spark, tables_dir), "branch_code"), BALANCE_MEASURES)

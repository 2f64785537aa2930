"""Randomisation jobs: validate unit keys, draw, label and write the groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.operators import assignment as asg

ENROLMENT_STRATUM = ["phase", "strata"]
ENROLMENT_KEY = ["phase", "branch_code"]
ENROLMENT_COLUMNS = ["phase", "branch_code", "taxi_park", "stage", "strata"]
ROSTER_UNIT_COLUMNS = ["taxi_park", "stage", "branch_code", "strata"]


def assign_units(units: DataFrame, stratum: Sequence[str], key: Sequence[str], columns: Sequence[str],
                 seed: int = asg.STUDY_SEED) -> tuple[DataFrame, DataFrame]:
    """(assignment, quarantine): half of each stratum treated, bad keys set aside."""
    accepted, rejected = asg.accept_unique_keys(units.select(*columns), key)
    marked = asg.draw_half(accepted, stratum, key, seed=seed)
    return asg.label_groups(marked).select(*columns, "group"), rejected


def enrolment_assignment(enrolled: DataFrame, seed: int = asg.STUDY_SEED) -> tuple[DataFrame, DataFrame]:
    """Assignment of enrolled stages; stratum is (phase, strata), key (phase, branch_code)."""
    return assign_units(enrolled, ENROLMENT_STRATUM, ENROLMENT_KEY, ENROLMENT_COLUMNS, seed)


def roster_assignment(stage_list: DataFrame, seed: int = asg.STUDY_SEED) -> tuple[DataFrame, DataFrame]:
    """Assignment of a round's stage list; stratum is strata, key branch_code."""
    return assign_units(stage_list, ["strata"], ["branch_code"], ROSTER_UNIT_COLUMNS, seed)


def write_assignment(spark: SparkSession, assignment: DataFrame, quarantine: DataFrame,
                     out_dir: str) -> DataFrame:
    """Write ``treatment_groups`` and ``quarantine`` into the fresh folder ``out_dir``.

    Returns the groups as written.
    """
    base = out_dir.rstrip("/")
    quarantine.write.parquet(f"{base}/quarantine")
    assignment.write.parquet(f"{base}/treatment_groups")
    return spark.read.parquet(f"{base}/treatment_groups")


def listed_sample(units: DataFrame, phase: str, strata: Sequence[str | None],
                  seed: int = asg.STUDY_SEED) -> DataFrame:
    """Units of one phase marked by the floor-half draw of the listed strata only."""
    of_phase = units.where(F.col("phase") == F.lit(phase)).select(*ENROLMENT_COLUMNS)
    accepted, _ = asg.accept_unique_keys(of_phase, ENROLMENT_KEY)
    return asg.draw_half(
        accepted, ENROLMENT_STRATUM, ENROLMENT_KEY, seed=seed, coin=False,
        listed=strata, listed_col="strata",
    )

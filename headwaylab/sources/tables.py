"""Declared schemas and readers for the study's input tables.

Inputs are read with the schemas below rather than inferred, so identifiers
that only look numeric (``12``, ``-19``, ``137_and_-7``) stay text and a
file with a drifting type fails at read time instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    # One row per departure as recorded on a handheld device.
    "departures": T.StructType(
        [T.StructField("departure_id", T.LongType())]
        + _strings("park_name", "stage", "route_code", "route_name", "vehicle_plate")
        + [
            T.StructField("departed_at", T.TimestampNTZType()),
            T.StructField("recorded_at", T.TimestampNTZType()),
            T.StructField("passengers", T.IntegerType()),
            T.StructField("enumerator_note", T.StringType()),
        ]
    ),
    # Hourly headway summary per route (minutes).
    "headway_stats": T.StructType(
        _strings("park_name", "stage", "route_code", "route_name")
        + [
            T.StructField("hr", T.IntegerType()),
            T.StructField("n", T.LongType()),
        ]
        + [T.StructField(n, T.DoubleType()) for n in ("mean", "iqr", "p25", "p50", "p75")]
    ),
    # Single-sheet route roster: one row per route, all text.
    "route_roster": T.StructType(
        _strings(
            "taxi_park", "park_name", "stage", "branch_code", "strata", "route_code",
            "route_name", "route_code_2", "route_name_2", "treat_route",
            "final_treatment_window", "route_fare",
        )
    ),
    # Stage sheet of the two-sheet roster: one row per stage queue.
    "stage_roster": T.StructType(
        _strings(
            "taxi_park", "branch_code", "stage", "strata", "status", "queue_code",
            "queue", "final_time_window",
        )
    ),
    # Route sheet of the two-sheet roster.
    "route_list": T.StructType(
        _strings(
            "taxi_park", "stage", "branch_code", "queue_code", "stage_code", "route_code",
            "routes", "fares", "final_ish_decision_for_stage_meetings", "census_route_id",
        )
        + [T.StructField("route_length", T.DoubleType())]
    ),
    # Hand-set target headways keyed by route code.
    "target_overrides": T.StructType(
        [
            T.StructField("route_code", T.StringType()),
            T.StructField("target_freq_route", T.DoubleType()),
            T.StructField("note", T.StringType()),
        ]
    ),
    # Stages enrolled for randomisation, by phase.
    # Treatment groups of past rounds as published, all text.
    "published_groups": T.StructType(
        _strings("phase", "taxi_park", "stage", "branch_code", "strata", "group")
    ),
    "enrolled_stages": T.StructType(
        _strings("taxi_park", "stage", "branch_code", "strata", "phase")
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order named."""
    return [read_table(spark, tables_dir, n) for n in names]


def read_phase_table(spark: SparkSession, root: str, name: str, phases: list[str]) -> DataFrame:
    """Rows of one input table for the chosen study phases only.

    ``<root>/<name>.parquet`` may be a single table with a ``phase`` column
    or a folder partitioned into ``phase=<value>`` subfolders; either way the
    filter on ``phase`` reaches the scan (partition pruning for the folder
    layout, a pushed filter otherwise).  An empty list gives no rows.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if not phases:
        return df.where(F.lit(False))
    return df.where(F.col("phase").isin(*phases))

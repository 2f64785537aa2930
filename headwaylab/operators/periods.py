"""Headway quartiles for any period, from a small summary of every day.

A day's headways of a route and hour are kept as a sketch of a few kilobytes at
most.  Sketches of many days merge into one that answers for the whole period,
so neither departures nor single headways are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.plans.run_log import new_run_id

#: Size of the sketches.  Ranks are off by about 0.25% with it, and by less than 1% in practice always.
SKETCH_SIZE = 1600
KEYS = ["route_code", "hr"]


def add_days(gaps: DataFrame, store: str) -> None:
    """Summarise the days of ``gaps`` into the store; a day that is there already counts anew.

    Only files of these days are written.
    """
    days = gaps.groupBy(F.to_date("departed_at").alias("service_date"), "route_code", F.hour("departed_at").alias("hr")).agg(
        F.count("headway_min").alias("n"), F.kll_sketch_agg_double("headway_min", SKETCH_SIZE).alias("sketch"))
    days = days.withColumn("run", F.lit(new_run_id()))
    days.repartition("service_date").write.mode("append").partitionBy("service_date", "run").parquet(store)


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The newest summary of every day."""
    days = spark.read.schema("route_code string, hr int, n bigint, sketch binary, service_date date, run string").parquet(store)
    newest = days.groupBy("service_date").agg(F.max("run").alias("run"))
    return days.join(newest, ["service_date", "run"]).drop("run")


def weeks_of(days: DataFrame) -> DataFrame:
    """The calendar weeks, Monday to Sunday, that have a day in the store: ``first_date`` and ``last_date``."""
    monday = F.date_trunc("week", "service_date").cast("date")
    return days.select(monday.alias("first_date")).distinct().withColumn("last_date", F.date_add("first_date", 6))


def period_quartiles(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Number and quartiles of headways per period, route and hour.

    ``periods`` has ``first_date`` and ``last_date``, both included; periods may
    overlap, and a repeated one counts once.  Each quartile is one of the
    period's headways, its rank off by less than 1%.
    """
    dates = periods.select("first_date", "last_date").where("first_date <= last_date").distinct().withColumn(
        "service_date", F.explode(F.sequence("first_date", "last_date")))
    merged = days.join(dates, "service_date").groupBy("first_date", "last_date", *KEYS).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    return merged.select("first_date", "last_date", *KEYS, "n", *quartiles)

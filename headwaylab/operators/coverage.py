"""Which vehicles both arms share, and which treatment hours nobody observed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwaylab.operators.assignment import TREATMENT


def shared_vehicles(departures: DataFrame, roster: DataFrame, groups: DataFrame) -> DataFrame:
    """How many vehicles of each treated stage also leave from a stage of another group.

    ``departures`` has ``route_code`` and ``vehicle_plate``, the prepared
    ``roster`` ``route_code`` and ``branch_code``, ``groups`` ``branch_code`` and
    ``group``.  Plates and codes compare as exact text; departures without a
    plate, stage or group don't count, and repeated rows change nothing.
    """
    stages = roster.select("route_code", "branch_code").distinct().join(groups.select("branch_code", "group").distinct(), "branch_code")
    seen = departures.where("vehicle_plate is not null").select("route_code", "vehicle_plate").distinct()
    served = seen.join(stages, "route_code").select("branch_code", "group", "vehicle_plate").distinct()
    treated = F.col("group") == TREATMENT
    elsewhere = served.where(~treated).select("vehicle_plate").distinct().withColumn("shared", F.lit(1))
    counts = served.where(treated).join(elsewhere, "vehicle_plate", "left").groupBy("branch_code").agg(
        F.count("*").alias("vehicles"), F.count("shared").alias("shared_vehicles"))
    return counts.withColumn("shared_share", F.col("shared_vehicles") / F.col("vehicles"))


def unobserved_hours(departures: DataFrame, roster: DataFrame) -> DataFrame:
    """Treatment hours without a departure, per stage and date: ``expected_hours`` and ``missing_hours``.

    ``roster`` is prepared; a stage's hours are those inside the window of any
    of its routes, expected on every date on which anything was recorded.
    """
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: (h >= F.col("tstart")) & (h < F.col("tend")))
    stages = roster.where("branch_code is not null")
    expected = stages.select("branch_code", F.explode(hours).alias("hour")).groupBy("branch_code").agg(F.collect_set("hour").alias("hours"))
    seen = departures.select("route_code", F.to_date("departed_at").alias("service_date"), F.hour("departed_at").alias("hour")).distinct()
    # As many values as there are dates.
    dates = [r[0] for r in seen.select("service_date").distinct().collect()]
    expected = expected.withColumn("service_date", F.explode(F.array(*map(F.lit, dates)).cast("array<date>")))
    observed = seen.join(stages.select("branch_code", "route_code").distinct(), "route_code").groupBy("branch_code", "service_date").agg(
        F.collect_set("hour").alias("observed"))
    missing = F.sort_array(F.array_except("hours", F.coalesce("observed", F.array().cast("array<int>"))))
    return expected.join(observed, ["branch_code", "service_date"], "left").select(
        "branch_code", "service_date", F.size("hours").cast("long").alias("expected_hours"), missing.alias("missing_hours")).where(F.size("missing_hours") > 0)

"""Departure records: current versions, cleaning, headways and summaries.

Departures are uploaded from handheld devices: records can be re-sent
(exact copies) or corrected (same id, later ``recorded_at``), and arrive out
of departure order.  One trunk route can carry a large share of all rows, so
nothing here puts a whole route into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwaylab.functions import branch_code, normalise_route_code
from headwaylab.operators.quantiles import exact_quantiles, whole_group_quantiles

# Largest boarded count a minibus can carry; other counts are junk.
MAX_PASSENGERS = 14
# Headway slices split each route-day for the gap computation, so a busy
# route's day is ordered by many tasks rather than one.
SLICE_MINUTES = 15
# Routes are dealt into classes by a hash; those of a class with more records
# than QUIET_ROWS count as busy.
ROUTE_CLASSES = 4096
QUIET_ROWS = 1_000_000
QUARTILES = [0.25, 0.5, 0.75]
MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0

CLEAN_COLUMNS = [
    "departure_id", "park_name", "branch_code", "stage", "route_code", "route_name",
    "vehicle_plate", "departed_at", "recorded_at", "passengers",
]


def latest_versions(departures: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per departure id: the one with the greatest ``recorded_at``.

    Exact repeats count once.  Few ids have a second version, so rows are sorted
    only once, after the shuffle; ranking them before it would sort whole files
    and drop next to nothing.  ``partitions`` sets the number of tasks that sort them.
    """
    spread = departures.repartition(*([partitions] if partitions else []), "departure_id")
    w = Window.partitionBy("departure_id").orderBy(F.col("recorded_at").desc())
    return (
        spread.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def standard_route_code(code):
    """Route code trimmed, lower-cased, hyphens made underscores; empty is null."""
    return F.nullif(normalise_route_code(code, trim=True), F.lit(""))


def standardise(latest: DataFrame) -> DataFrame:
    """Cleaned columns of current departures, before the quarantine split.

    Route codes are trimmed, lower-cased and hyphens made underscores; the
    branch code comes from the start of the trimmed stage label (null when
    absent); passenger counts outside 0..14 become null.
    """
    code = standard_route_code(F.col("route_code"))
    pax = F.col("passengers")
    return latest.select(
        "departure_id", "park_name",
        branch_code(F.trim(F.col("stage")), empty_as_null=True).alias("branch_code"),
        "stage",
        code.alias("route_code"),
        "route_name", "vehicle_plate", "departed_at", "recorded_at",
        F.when((pax >= 0) & (pax <= MAX_PASSENGERS), pax).alias("passengers"),
    )


def split_usable(standardised: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows): rows without a route code are set aside."""
    usable = standardised.where(F.col("route_code").isNotNull())
    quarantined = standardised.where(F.col("route_code").isNull()).withColumn(
        "reason", F.lit("missing_route_code")
    )
    return usable, quarantined


def with_status(standardised: DataFrame) -> DataFrame:
    """Tag each row ``clean`` or ``quarantine`` (no usable route code)."""
    usable = F.col("route_code").isNotNull()
    return standardised.withColumn(
        "status", F.when(usable, F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def micros_between(start, end):
    """Microseconds from one local clock time to another, whatever the session's time zone."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def route_class():
    """Class of a standardised route code, from 0 to ``ROUTE_CLASSES`` - 1."""
    return F.pmod(F.xxhash64("route_code"), F.lit(ROUTE_CLASSES)).cast("int")


def busy_classes(departures: DataFrame) -> list[int]:
    """Route classes with more than ``QUIET_ROWS`` records, counted over all departures.

    Records without a route code count in one of the classes.
    """
    codes = departures.select(standard_route_code(F.col("route_code")).alias("route_code"))
    counts = codes.groupBy(route_class().alias("_class")).agg(F.count(F.lit(1)).alias("_rows"))
    return sorted(r["_class"] for r in counts.where(F.col("_rows") > QUIET_ROWS).collect())


def headway_gaps(usable: DataFrame, slice_minutes: int | None = SLICE_MINUTES,
                 partitions: int | None = None) -> DataFrame:
    """Minutes since the previous departure of the same route on the same day.

    Each route-day is cut into time slices.  Within a slice the previous
    departure comes from a window ordered by time and id; the first departure of
    a slice takes the last time of the nearest earlier non-empty slice, found on
    a table of one row per slice.  Both read the same shuffle of the departures.

    Routes that aren't busy need no slices: with None each stays whole in one of
    ``partitions`` tasks.  Departures without ids give gaps without ids.
    """
    ts = F.col("departed_at")
    own = [c for c in ("departure_id", "route_code", "departed_at") if c in usable.columns]
    in_order = [c for c in ("departed_at", "departure_id") if c in own]
    d = usable.where(F.col("route_code").isNotNull() & ts.isNotNull()).select(*own)
    day = F.to_date(ts)
    if slice_minutes is None:
        whole_day = Window.partitionBy("route_code", "_day").orderBy(*in_order)
        found = d.repartition(*([partitions] if partitions else []), "route_code").withColumn(
            "_day", day).withColumn("_prev", F.lag("departed_at").over(whole_day))
    else:
        keys = ["route_code", "_day", "_slice"]
        d = d.select(
            *own, day.alias("_day"),
            F.floor((F.hour(ts) * 60 + F.minute(ts)) / F.lit(slice_minutes)).cast("int").alias("_slice"),
        ).repartition(*keys)
        in_slice = Window.partitionBy(*keys).orderBy(*in_order)
        inside = d.withColumn("_prev", F.lag("departed_at").over(in_slice)).select(*own, "_prev")

        slices = d.groupBy(*keys).agg(
            F.min(F.struct(*in_order)).alias("_first"), F.max("departed_at").alias("_last")
        )
        by_day = Window.partitionBy("route_code", "_day").orderBy("_slice")
        firsts = slices.withColumn("_prev", F.lag("_last").over(by_day)).select("route_code", "_first.*", "_prev")
        found = inside.unionByName(firsts)

    prev = F.col("_prev")
    return found.where(prev.isNotNull()).select(
        *own,
        prev.alias("prev_departed_at"),
        F.hour("departed_at").alias("hour"),
        (micros_between(prev, F.col("departed_at")) / F.lit(MICROS_PER_MINUTE)).alias(
            "headway_min"
        ),
    )


def headway_summary(gaps: DataFrame, whole_routes: bool = False) -> DataFrame:
    """Count, mean, quartiles and IQR of headways per route and hour of day.

    Quartiles interpolate linearly between sorted values and are exact.
    They come from :func:`headwaylab.operators.quantiles.exact_quantiles`,
    which never holds a whole route-hour in one task, so a trunk route's
    busiest hour costs no more memory than any other.  With ``whole_routes``
    the gaps of a route already lie in one task, and stay there.
    """
    g = gaps.select("route_code", F.col("hour").alias("hr"), "headway_min")
    wanted = (g, ["route_code", "hr"], "headway_min", QUARTILES, ["p25", "p50", "p75"])
    q = whole_group_quantiles(*wanted, mean="mean") if whole_routes else exact_quantiles(
        *wanted, bucket_width=1 / 60, mean="mean")
    return q.select(
        "route_code", "hr", "n", "mean",
        (F.col("p75") - F.col("p25")).alias("iqr"),
        "p25", "p50", "p75",
    )


def summary_of_departures(usable: DataFrame, busy: list[int], slice_minutes: int = SLICE_MINUTES,
                          partitions: int | None = None) -> DataFrame:
    """Headway summary of current departures, moving most of them only once.

    Routes of the ``busy`` classes (see :func:`busy_classes`) are spread over many
    tasks, which takes several shuffles; every other route is left whole in one of
    ``partitions`` tasks.  The result doesn't depend on which routes are busy.
    """
    # Departures at the same time give the same headways in any order, so ids can stay behind.
    rows = usable.drop("departure_id")
    is_busy = route_class().isin(busy)
    quiet = rows.where(~is_busy) if busy else rows
    summary = headway_summary(headway_gaps(quiet, None, partitions), whole_routes=True)
    if not busy:
        return summary
    return summary.unionByName(headway_summary(headway_gaps(rows.where(is_busy), slice_minutes)))


def approx_headway_quantiles(gaps: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles within a rank error of ``1/accuracy`` of the group size.

    A fixed-size sketch per group; the returned values are observed headways.
    """
    agg = gaps.groupBy("route_code", F.col("hour").alias("hr")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("headway_min", QUARTILES, accuracy).alias("_q"),
    )
    q = F.col("_q")
    return agg.select(
        "route_code", "hr", "n",
        F.get(q, 0).alias("p25"), F.get(q, 1).alias("p50"), F.get(q, 2).alias("p75"),
    )


def hourly_counts(usable: DataFrame) -> DataFrame:
    """Departures, distinct vehicles and passengers per route, date and hour."""
    return usable.groupBy(
        "route_code",
        F.to_date("departed_at").alias("service_date"),
        F.hour("departed_at").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_distinct("vehicle_plate").alias("vehicles"),
        F.sum("passengers").cast("long").alias("passengers"),
    )


def lateness_profile(latest: DataFrame) -> DataFrame:
    """Upload delay per departure date: counts over 1 h and 24 h, and the maximum."""
    late = micros_between(F.col("departed_at"), F.col("recorded_at"))
    return (
        latest.select(F.to_date("departed_at").alias("service_date"), late.alias("_late"))
        .groupBy("service_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_late") > F.lit(MICROS_PER_HOUR), 1)).alias("late_1h"),
            F.count(F.when(F.col("_late") > F.lit(24 * MICROS_PER_HOUR), 1)).alias("late_24h"),
            (F.max("_late") / F.lit(MICROS_PER_HOUR)).alias("max_late_hours"),
        )
    )

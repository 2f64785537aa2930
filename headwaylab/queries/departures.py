"""Jobs over recorded departures: current versions, cleaning, headways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.operators import departures as dep
from headwaylab.operators import payments as pay
from headwaylab.operators.coverage import unobserved_hours
from headwaylab.operators.periods import add_days, period_quartiles, stored_days, weeks_of
from headwaylab.operators.roster import prepare_roster
from headwaylab.plans import payment_schedule as ps
from headwaylab.plans.run_log import commit_run, latest_run, new_run_id
from headwaylab.session import input_bytes, new_run_dir, output_dir
from headwaylab.sources import read_table

# Stored size of the departures that one task sorts; in memory they take over ten times as much.
SORTED_BYTES = 16 * 1024 * 1024

def _usable(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    latest = dep.latest_versions(read_table(spark, tables_dir, "departures"), partitions)
    return dep.split_usable(dep.standardise(latest))[0]


def departures_latest_version(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge departures into the table stored at ``table``, one current row per id.

    The latest upload wins, whichever merge brought it, so merging the same
    input again changes nothing.  Each merge writes a fresh version of the
    table and logs it as the current one.  Without ``table`` a new one starts
    in the shared folder.
    """
    root = (table or new_run_dir(spark, "departures_latest")).rstrip("/")
    rows = read_table(spark, tables_dir, "departures")
    size = input_bytes(spark, f"{tables_dir.rstrip('/')}/departures.parquet")
    stored = latest_run(spark, f"{root}/log")
    if stored is not None:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{root}/runs/{stored}"))
        size += input_bytes(spark, f"{root}/runs/{stored}")
    # Whole rows are sorted, so a larger table needs more tasks, not larger ones.
    tasks = size // SORTED_BYTES
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merge = new_run_id()
    dep.latest_versions(rows, tasks if tasks > usual else None).write.parquet(f"{root}/runs/{merge}")
    commit_run(spark, f"{root}/log", merge)
    return spark.read.schema(rows.schema).parquet(f"{root}/runs/{merge}")


def departures_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current departures with standard codes; rows without a route quarantined.

    One pass writes both tables: rows are written once, partitioned by
    status, so ``<run>/departures/status=clean`` is the clean table and
    ``status=quarantine`` the quarantine table.  Returns the clean table.
    """
    latest = dep.latest_versions(read_table(spark, tables_dir, "departures"))
    out = f"{new_run_dir(spark, 'departures_ingest')}/departures"
    dep.with_status(dep.standardise(latest)).write.partitionBy("status").parquet(out)
    columns = dep.with_status(dep.standardise(latest)).schema
    return spark.read.schema(columns).parquet(out).where("status = 'clean'").select(*dep.CLEAN_COLUMNS)


def departure_headway_gaps(spark: SparkSession, tables_dir: str, slice_minutes: int = dep.SLICE_MINUTES) -> DataFrame:
    """Minutes since the previous departure of the same route and day.

    One task orders ``slice_minutes`` of a route's day, here and in the jobs
    below; take shorter slices for very busy routes.  Results don't depend on it.
    """
    return dep.headway_gaps(_usable(spark, tables_dir), slice_minutes)


def departure_headway_summary(spark: SparkSession, tables_dir: str, slice_minutes: int = dep.SLICE_MINUTES) -> DataFrame:
    """Count, mean, quartiles and IQR of headways per route and hour of day."""
    # Tasks of bounded size sort in memory, however large the table is.
    tasks = input_bytes(spark, f"{tables_dir.rstrip('/')}/departures.parquet") // SORTED_BYTES
    tasks = tasks if tasks > spark.sparkContext.defaultParallelism else None
    busy = dep.busy_classes(read_table(spark, tables_dir, "departures"))
    return dep.summary_of_departures(_usable(spark, tables_dir, tasks), busy, slice_minutes, tasks)


def approx_headway_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Headway quartiles per route and hour within a rank error of 1/accuracy."""
    return dep.approx_headway_quantiles(dep.headway_gaps(_usable(spark, tables_dir)), accuracy)


def headway_quartiles_by_period(spark: SparkSession, tables_dir: str,
                                periods: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Headway quartiles per route and hour for each period, from a store of daily summaries.

    ``periods`` lists first and last dates as ``YYYY-MM-DD``; by default every
    calendar week with a headway is one.
    """
    store = f"{new_run_dir(spark, 'headway_days')}/days"
    add_days(dep.headway_gaps(_usable(spark, tables_dir)), store)
    days = stored_days(spark, store)
    if periods is None:
        return period_quartiles(days, weeks_of(days))
    chosen = spark.createDataFrame(list(periods), "first_date string, last_date string")
    return period_quartiles(days, chosen.select(*(F.col(c).cast("date").alias(c) for c in chosen.columns)))


def unobserved_stage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment hours of each stage and date in which no departure was recorded."""
    return unobserved_hours(_usable(spark, tables_dir), prepare_roster(read_table(spark, tables_dir, "route_roster")))


def hourly_departure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, vehicles and passengers per route, date and hour."""
    return dep.hourly_counts(_usable(spark, tables_dir))


def upload_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late departures are uploaded, per departure date."""
    return dep.lateness_profile(dep.latest_versions(read_table(spark, tables_dir, "departures")))


def route_roster_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route seen in departures, flagged on the roster or not, with its rows."""
    seen = _usable(spark, tables_dir).groupBy("route_code").agg(F.count(F.lit(1)).alias("departures"))
    roster = read_table(spark, tables_dir, "route_roster").select(
        F.col("route_code").alias("_rc")
    ).distinct()
    joined = seen.join(roster, seen["route_code"] == roster["_rc"], "left")
    return joined.select("route_code", F.col("_rc").isNotNull().alias("on_roster"), "departures")


def departures_to_payment_schedule(spark: SparkSession, tables_dir: str, terms: pay.Terms = pay.Terms(),
                                   slice_minutes: int = dep.SLICE_MINUTES) -> DataFrame:
    """Entry job: raw departures and the roster to payment rows per merged route.

    Writes the computed headway summary, then the four study tables, and
    returns the payment table as written.  ``terms`` sets target ratio, step
    and capacity.
    """
    job_root = output_dir(spark, "departures_payments", tables_dir)
    summary_dir = f"{new_run_dir(spark, 'headway_summary')}/headway_summary"
    departure_headway_summary(spark, tables_dir, slice_minutes).write.parquet(summary_dir)
    written = spark.read.parquet(summary_dir)
    roster = read_table(spark, tables_dir, "route_roster")
    return ps.run_round(spark, ps.departures_round(written, roster, terms), job_root).payment_info


def stream_departures_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the departures uploads into a table keyed by id.

    Runs the stream over all available uploads, checkpointing progress, and
    returns the current table.
    """
    from headwaylab.streaming import BACKLOG_BYTES, read_current_departures, run_latest_versions_stream

    run = new_run_dir(spark, "stream_departures")
    source = f"{tables_dir.rstrip('/')}/departures.parquet"
    run_latest_versions_stream(spark, source, f"{run}/store", f"{run}/checkpoint", batch_bytes=BACKLOG_BYTES)
    return read_current_departures(spark, f"{run}/store")


def stream_headway_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming headway summary kept current as uploads arrive."""
    from headwaylab.streaming import BACKLOG_BYTES, read_current_summary, run_summary_stream

    run = new_run_dir(spark, "stream_summary")
    source = f"{tables_dir.rstrip('/')}/departures.parquet"
    run_summary_stream(spark, source, f"{run}/store", f"{run}/checkpoint", batch_bytes=BACKLOG_BYTES)
    return read_current_summary(spark, f"{run}/store")


def headway_summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed against delivered hourly headway summary, per route and hour.

    The payment job prices routes from the delivered summary; this report
    shows, for every route-hour present in either, the counts, means and
    75th percentiles of both and their differences, so stale or partial
    deliveries stand out before targets are set.
    """
    computed = departure_headway_summary(spark, tables_dir)
    delivered = read_table(spark, tables_dir, "headway_stats").distinct()
    c = computed.select(
        "route_code", "hr", F.col("n").alias("n_computed"), F.col("mean").alias("mean_computed"),
        F.col("p75").alias("p75_computed"), F.lit(True).alias("_c"),
    )
    d = delivered.select(
        "route_code", "hr", F.col("n").alias("n_delivered"), F.col("mean").alias("mean_delivered"),
        F.col("p75").alias("p75_delivered"), F.lit(True).alias("_d"),
    )
    both = c.join(d, ["route_code", "hr"], "full")
    coverage = (
        F.when(F.col("_c") & F.col("_d"), F.lit("both"))
        .when(F.col("_c"), F.lit("departures_only"))
        .otherwise(F.lit("summary_only"))
    )
    return both.select(
        "route_code", "hr", coverage.alias("coverage"),
        "n_computed", "n_delivered",
        "mean_computed", "mean_delivered", (F.col("mean_computed") - F.col("mean_delivered")).alias("mean_diff"),
        "p75_computed", "p75_delivered", (F.col("p75_computed") - F.col("p75_delivered")).alias("p75_diff"),
    )

"""Pooling, target headways, seats and payments.

``K`` is the key of a (merged) route and window.  Targets are set per ``K``;
payments are grouped by the route code alone, so merged members with
different windows share one payment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwaylab.functions import (
    hour_label,
    max_listed_fare,
    round_half_even_multiple,
    strip_stage_prefix,
)
from headwaylab.operators.common import strict_mean

# Vehicle capacity in seats; converts a share of the wait into seats.
CAPACITY = 14
# Targets are this share of the mean observed headway ...
TARGET_RATIO = 0.5
# ... rounded to a multiple of this many minutes.
TARGET_STEP = 5


@dataclass(frozen=True)
class Terms:
    """What a round's targets and seats are worked out with."""

    ratio: float = TARGET_RATIO
    step: float = TARGET_STEP
    capacity: float = CAPACITY


def route_key(code: str = "route_code_2", name: str = "route_name_2") -> list[str]:
    """The eight-column key of a route and its window."""
    return ["park_name", "branch_code", "stage", "strata", code, name, "tstart", "tend"]


def pool_routes(route_hourly: DataFrame, key: Sequence[str], fare_col: str = "route_fare",
                fare_list: bool = False) -> DataFrame:
    """One row per key and hour with unweighted means and the highest fare.

    ``mean_oaf`` and ``p75_oaf`` are null as soon as one member is null.
    With ``fare_list`` each member's fare is the largest number in its
    hyphen-separated fare text.  Rows are hash-partitioned on the key alone,
    which serves both this grouping and the per-key target window that
    follows, so the hourly rows shuffle once.  A key holds one route's
    window hours, so no partition can grow with a busy route.
    """
    fare = max_listed_fare(fare_col) if fare_list else F.col(fare_col)
    rows = route_hourly.repartition(*key).withColumn("_fare", fare)
    return rows.groupBy(*key, "hour").agg(
        strict_mean("mean_oaf").alias("mean_oaf"),
        strict_mean("p75_oaf").alias("p75_oaf"),
        F.max("_fare").alias("max_route_fare"),
    )


def target_rule(mean_col: str = "mean_oaf", ratio: float = TARGET_RATIO, step: float = TARGET_STEP):
    """Aggregate expression: the rounded share of the mean hourly headway."""
    return round_half_even_multiple(F.avg(F.col(mean_col) * F.lit(ratio)), step)


def with_targets(pooled: DataFrame, key: Sequence[str], ratio: Column | float = TARGET_RATIO,
                 step: Column | float = TARGET_STEP) -> DataFrame:
    """Add each key's target headway to its hourly rows (nulls skipped)."""
    w = Window.partitionBy(*key)
    share = F.avg(F.col("mean_oaf") * F.lit(ratio)).over(w)
    return pooled.withColumn("target_freq_route", round_half_even_multiple(share, step))


def override_targets(rows: DataFrame, overrides: DataFrame, code_col: str = "route_code",
                     keep_rule: bool = False) -> DataFrame:
    """Replace targets of routes listed in ``overrides`` (keyed by route code).

    With ``keep_rule`` the rule-based target is kept as ``target_rule`` and
    an ``overridden`` 0/1 flag is added.
    """
    o = overrides.select(
        F.col("route_code").alias("_ov_code"), F.col("target_freq_route").alias("_ov_target")
    )
    joined = rows.join(o, F.col(code_col) == F.col("_ov_code"), "left")
    out = joined.withColumn("target_rule", F.col("target_freq_route")).withColumn(
        "target_freq_route", F.coalesce(F.col("_ov_target"), F.col("target_rule"))
    )
    if keep_rule:
        out = out.withColumn("overridden", F.col("_ov_code").isNotNull().cast("int"))
    else:
        out = out.drop("target_rule")
    return out.drop("_ov_code", "_ov_target")


def seats_needed(p75: str = "p75_oaf", target: str = "target_freq_route",
                 capacity: Column | float = CAPACITY) -> Column:
    """Seats that bring the 75th percentile headway to the target.

    ``(p75 - target) * (capacity / p75)`` in that order, unrounded and
    unclamped; null when p75 is null or zero or the target is null.
    """
    p, t = F.col(p75), F.col(target)
    return F.when(p != 0, (p - t) * (F.lit(capacity).cast("double") / p))


def merged_hourly(pooled_with_targets: DataFrame, key: Sequence[str],
                  capacity: Column | float = CAPACITY) -> DataFrame:
    """Hourly rows with their target and seats, in the study's column order."""
    return pooled_with_targets.select(
        *key, "hour", "mean_oaf", "p75_oaf", "max_route_fare", "target_freq_route",
        seats_needed(capacity=capacity).alias("calculated_payments"),
    )


def paid_seats(hourly: DataFrame, *by: str, **more: Column) -> DataFrame:
    """Per route code (or other columns): highest fare, rounded mean seats and payment value.

    ``more`` names further aggregates of the same rows.
    """
    agg = hourly.groupBy(*by).agg(
        F.max("max_route_fare").alias("max_route_fare"),
        F.avg("calculated_payments").alias("_mean_seats"),
        *[value.alias(name) for name, value in more.items()],
    )
    seats = round_half_even_multiple(F.col("_mean_seats"), 1).cast("long")
    return agg.select(
        *by,
        "max_route_fare",
        seats.alias("paid_seats"),
        (seats.cast("double") * F.col("max_route_fare")).alias("payment_value"),
        *more,
    )


def key_targets(hourly: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key with its target and the number of its hours."""
    return hourly.groupBy(*key).agg(
        F.count(F.lit(1)).alias("hours"),
        F.max("target_freq_route").alias("target_freq_route"),
    )


def payment_rows(targets: DataFrame, paid: DataFrame, key: Sequence[str], code_col: str) -> DataFrame:
    """Final payment table: each key's target with its code's payment.

    The stage loses its numeric prefix and hours become clock labels.
    """
    joined = targets.join(paid, code_col, "left")
    out_cols = []
    for k in key:
        if k == "stage":
            out_cols.append(strip_stage_prefix("stage").alias("stage"))
        elif k in ("tstart", "tend"):
            out_cols.append(hour_label(k).alias(k))
        else:
            out_cols.append(F.col(k))
    return joined.select(*out_cols, "target_freq_route", "max_route_fare", "paid_seats", "payment_value")


def payments_by_terms(pooled: DataFrame, key: Sequence[str], code_col: str,
                      terms: Sequence[Terms], usual: Terms = Terms()) -> DataFrame:
    """Payment per route code under each of ``terms``, beside that under the ``usual`` ones.

    ``pooled`` holds the pooled hourly rows of :func:`pool_routes`.  They are
    computed once and repeated per terms, which are few; terms given twice
    count once.  ``extra_payment`` is null where either payment is.
    """
    names = ["ratio", "step", "capacity"]
    wanted = {tuple(float(getattr(t, n)) for n in names) for t in terms}
    base = tuple(float(getattr(usual, n)) for n in names)
    options = F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, option)],
                 F.lit(option in wanted).alias("_wanted"), F.lit(option == base).alias("_usual"))
        for option in sorted(wanted | {base})
    ])
    rows = pooled.select("*", F.inline(options))
    by = [*names, "_wanted", "_usual"]
    rows = with_targets(rows, [*key, *by], F.col("ratio"), F.col("step"))
    paid = paid_seats(merged_hourly(rows, [*key, *by], F.col("capacity")), *by, code_col)
    usual_payment = F.max(F.when(F.col("_usual"), F.col("payment_value"))).over(Window.partitionBy(code_col))
    return (
        paid.withColumn("extra_payment", F.col("payment_value") - usual_payment)
        .where("_wanted").select(*names, code_col, "paid_seats", "payment_value", "extra_payment")
    )


def payment_options(pooled: DataFrame, key: Sequence[str], code_col: str, ratios: Sequence[float],
                    terms: Terms = Terms()) -> DataFrame:
    """What each target ``ratio`` would cost per route code, and the waiting it would save.

    ``saved_minutes`` is the mean, over hours that need seats or have some to
    spare, of the 75th percentile headway minus the target.
    """
    shares = F.array(*[F.lit(r) for r in sorted({float(r) for r in ratios})])
    rows = pooled.withColumn("ratio", F.explode(shares))
    hourly = merged_hourly(with_targets(rows, [*key, "ratio"], F.col("ratio"), terms.step), [*key, "ratio"], terms.capacity)
    counted = F.col("calculated_payments").isNotNull()
    saved = F.avg(F.when(counted, F.col("p75_oaf") - F.col("target_freq_route")))
    return paid_seats(hourly, code_col, "ratio", saved_minutes=saved).select(code_col, "ratio", "payment_value", "saved_minutes")

"""Reproducible stratified assignment of units to treatment and control.

Every unit gets a draw ``md5(seed, stratum, key)``; within its stratum the
units with the lowest draws are treated, up to the stratum's quota
``floor(n/2)`` (plus one for an odd stratum whose coin, another hash of the
seed and stratum, shows heads).  The draw depends only on the seed, the
stratum and the key, never on row order or partitioning, and adding or
removing a stratum leaves the others unchanged.

Strata can be very unequal, so units are never ranked across a whole
stratum in one task: the first hex digits of the draw cut each stratum into
buckets, a small table of bucket sizes gives every bucket's starting rank,
and units are ranked only within their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The study's randomisation seed.
STUDY_SEED = 4982392
TREATMENT = "Treatment"
CONTROL = "Control"
# Hex digits of the draw used as bucket id: 16**3 = 4096 buckets per stratum.
BUCKET_DIGITS = 3


def encode_key(cols: Sequence[str]) -> Column:
    """Unambiguous text for a tuple of values: ``<bytes>:<text>`` or ``~`` for null."""
    parts = [
        F.when(F.col(c).isNull(), F.lit("~")).otherwise(
            F.concat(F.octet_length(F.col(c)).cast("string"), F.lit(":"), F.col(c))
        )
        for c in cols
    ]
    return F.concat_ws("|", *parts)


def unit_draw(seed: int, stratum: Sequence[str], key: Sequence[str]) -> Column:
    """Hex md5 of seed, stratum and key: the unit's place in its stratum."""
    return F.md5(F.concat(F.lit(f"{seed}:unit:"), encode_key(stratum), F.lit("#"), encode_key(key)))


def coin_heads(seed: int, stratum: Sequence[str]) -> Column:
    """A fair coin per stratum: heads when the first hex digit is below 8."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:coin:"), encode_key(stratum))), 1, 1) < F.lit("8")


def accept_unique_keys(units: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted units, rejected rows) after checking the unit key.

    Exact repeats count once.  A key carried by more than one distinct row
    is rejected whole, with all its rows, and takes no part in the draw.
    """
    rest = [c for c in units.columns if c not in key]
    row = F.struct(*[F.col(c) for c in rest])
    per_key = units.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    unique = F.col("_lo").eqNullSafe(F.col("_hi"))
    accepted = per_key.where(unique).select(*key, *[F.col("_lo")[c].alias(c) for c in rest])
    bad_keys = per_key.where(~unique).select(F.struct(*key).alias("_key"))
    rejected = (
        units.distinct().withColumn("_key", F.struct(*key)).join(bad_keys, "_key", "left_semi")
        .drop("_key").withColumn("reason", F.lit("conflicting_rows"))
    )
    return accepted.select(*units.columns), rejected


def draw_half(
    units: DataFrame,
    stratum: Sequence[str],
    key: Sequence[str],
    seed: int = STUDY_SEED,
    coin: bool = True,
    listed: Sequence[str | None] | None = None,
    listed_col: str | None = None,
    bucket_digits: int = BUCKET_DIGITS,
) -> DataFrame:
    """Mark each unit ``_treated`` (boolean) under the half-per-stratum design.

    ``units`` must have unique keys.  With ``coin`` an odd stratum gets one
    more unit on heads; without it every stratum gets ``floor(n/2)``.  With
    ``listed`` only strata whose ``listed_col`` value is listed get a quota;
    the rest get none.
    """
    u = units.withColumn("_stratum", encode_key(stratum)).withColumn(
        "_draw", unit_draw(seed, stratum, key)
    ).withColumn("_bucket", F.substring("_draw", 1, bucket_digits))

    sizes = u.groupBy("_stratum", "_bucket").agg(
        F.count(F.lit(1)).alias("_in_bucket"),
        F.first(coin_heads(seed, stratum)).alias("_heads"),
        *([F.first(F.col(listed_col)).alias("_listed_value")] if listed is not None else []),
    )
    whole = Window.partitionBy("_stratum")
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("_in_bucket").over(whole)
    extra = F.when(F.lit(coin) & (n % 2 == 1) & F.col("_heads"), 1).otherwise(0)
    quota = F.floor(n / 2) + extra
    if listed is not None:
        named = [v for v in listed if v is not None]
        is_listed = F.col("_listed_value").isin(*named) if named else F.lit(False)
        if any(v is None for v in listed):
            is_listed = is_listed | F.col("_listed_value").isNull()
        quota = F.when(is_listed, quota).otherwise(0)
    sizes = sizes.select(
        "_stratum", "_bucket",
        F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).alias("_before"),
        quota.alias("_quota"),
    )
    # Join and rank on the same (stratum, bucket) keys: one shuffle of units.
    joined = u.join(sizes, ["_stratum", "_bucket"], "inner")
    in_bucket = Window.partitionBy("_stratum", "_bucket").orderBy("_draw", *key)
    rank = F.col("_before") + F.row_number().over(in_bucket)
    return joined.withColumn("_treated", rank <= F.col("_quota")).drop(
        "_stratum", "_bucket", "_draw", "_before", "_quota"
    )


def rank_half(units: DataFrame, stratum: Sequence[str], key: Sequence[str], seed: int = STUDY_SEED) -> DataFrame:
    """Mark the same units ``_treated`` as :func:`draw_half` does, ranking each stratum in one task.

    For very many strata, none of which is large: without buckets there is no join.
    """
    whole = Window.partitionBy(*stratum)
    n, heads = F.count(F.lit(1)).over(whole), coin_heads(seed, stratum)
    ranked = units.withColumn("_draw", F.unhex(unit_draw(seed, stratum, key))).withColumn(
        "_rank", F.row_number().over(whole.orderBy("_draw", *key))).withColumn("_n", n)
    quota = F.floor(F.col("_n") / 2) + F.when((F.col("_n") % 2 == 1) & heads, 1).otherwise(0)
    return ranked.withColumn("_treated", F.col("_rank") <= quota).drop("_draw", "_rank", "_n")


def label_groups(marked: DataFrame) -> DataFrame:
    """Turn the ``_treated`` mark into a ``group`` column."""
    return marked.withColumn(
        "group", F.when(F.col("_treated"), F.lit(TREATMENT)).otherwise(F.lit(CONTROL))
    ).drop("_treated")


def accept_published(groups: DataFrame, key: Sequence[str], stratum: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted units, rejected rows) of groups that were drawn in the past.

    A unit needs one distinct row and one of the two group names exactly.
    ``quota_kept`` tells whether half of its stratum is treated, give or take
    the odd unit; rejected units count for no stratum.
    """
    single, rejected = accept_unique_keys(groups, key)
    named = F.coalesce(F.col("group").isin(TREATMENT, CONTROL), F.lit(False))
    unnamed = single.where(~named).withColumn("reason", F.lit("unknown_group"))
    accepted = single.where(named).withColumn("_stratum", F.struct(*stratum))
    sizes = accepted.groupBy("_stratum").agg(
        (F.abs(F.count("*") - 2 * F.count_if(F.col("group") == TREATMENT)) <= 1).alias("quota_kept"))
    return accepted.join(sizes, "_stratum").drop("_stratum"), rejected.unionByName(unnamed)


def arm_budget(payments: DataFrame, groups: DataFrame, route: str) -> DataFrame:
    """Stages, routes and cost of payment rows per ``strata`` and ``group``.

    ``groups`` has one row per ``branch_code``; a stage outside it has no group.
    All rows of a route carry the same payment, which counts once per arm.
    """
    rows = payments.join(groups.select("branch_code", "group"), "branch_code", "left")
    once = F.row_number().over(Window.partitionBy("strata", "group", route).orderBy(F.col("payment_value").desc_nulls_last())) == 1
    return rows.withColumn("_paid", F.when(once, F.col("payment_value"))).groupBy("strata", "group").agg(
        F.count_distinct("branch_code").alias("stages"),
        F.count_distinct(route).alias("routes"),
        F.sum("_paid").alias("total_payment"),
    )


def stratum_sizes(units: DataFrame, stratum: Sequence[str]) -> DataFrame:
    """Units per stratum (nulls a stratum of their own)."""
    return units.groupBy(*stratum).agg(F.count(F.lit(1)).alias("units"))


def quota_check(assigned: DataFrame, stratum: Sequence[str]) -> DataFrame:
    """Units, treated and control counts per stratum of an assignment."""
    agg = assigned.groupBy(*stratum).agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(F.col("group") == F.lit(TREATMENT), 1)).alias("treated"),
    )
    return agg.withColumn("control", F.col("units") - F.col("treated"))

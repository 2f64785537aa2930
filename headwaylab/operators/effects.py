"""What the experiment did: headways, balance and chance, by treatment group.

All functions work on one row per stage.  Departures are summed per route
and hour before anything is brought together, so a busy route costs no task
more than a quiet one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwaylab.operators.assignment import CONTROL, STUDY_SEED, TREATMENT
from headwaylab.operators.headways import in_window

# Relabellings drawn for the effect test.  The share found strays from the true
# one by 0.005 at most as a standard error, so by 0.02 about once in 15,000 runs.
DRAWS = 10_000
# Stages that one block shuffles, about, and relabellings that it makes in one go.
BLOCK_STAGES = 1_000
DRAWS_AT_ONCE = 500
# Effects and variances closer than this are equal; sums differ in their last digits.
TOLERANCE = 1e-9


def _of(group: str, value: Column) -> Column:
    return F.when(F.col("group") == group, value)


def stage_headways(gaps: DataFrame, roster: DataFrame) -> DataFrame:
    """Mean headway (``value``) of each stage inside its routes' treatment windows.

    A headway counts once for a stage, even if several roster rows match it.
    """
    hourly = gaps.groupBy(F.col("route_code").alias("_route"), "hour").agg(
        F.sum("headway_min").alias("_sum"), F.count("headway_min").alias("_n")
    )
    windows = roster.select("branch_code", "route_code", "tstart", "tend")
    inside = (F.col("_route") == F.col("route_code")) & in_window(F.col("hour"), F.col("tstart"), F.col("tend"))
    matched = hourly.join(windows, inside).dropDuplicates(["branch_code", "_route", "hour"])
    return matched.groupBy("branch_code").agg((F.sum("_sum") / F.sum("_n")).alias("value"))


def compare_arms(stages: DataFrame) -> DataFrame:
    """Stages and mean ``value`` of both groups per ``strata``, and the difference."""
    value = F.col("value")
    return stages.groupBy("strata").agg(
        F.count(_of(TREATMENT, value)).alias("treated_stages"),
        F.count(_of(CONTROL, value)).alias("control_stages"),
        F.avg(_of(TREATMENT, value)).alias("treated_mean"),
        F.avg(_of(CONTROL, value)).alias("control_mean"),
    ).withColumn("difference", F.col("treated_mean") - F.col("control_mean"))


def _drawn_sums(seed: int, draws: int, stratum: int, block: int, sizes: list[int], treated: int,
                values: list[float]) -> list[float]:
    """Sum of the treated stages' values in one block of a stratum, for each draw.

    All blocks of a stratum find the same split of its treated stages over the
    blocks, as a draw without replacement gives it; each then picks its own.
    """
    start = [seed % 2**64, stratum % 2**64]
    split = np.random.default_rng(start).multivariate_hypergeometric(sizes, treated, size=draws, method="marginals")
    picks, own = split[:, block], np.random.default_rng([*start, block + 1])
    sums = []
    for first in range(0, draws, DRAWS_AT_ONCE):
        chosen = picks[first:first + DRAWS_AT_ONCE]
        shuffled = own.permuted(np.tile(np.array(values, dtype=float), (len(chosen), 1)), axis=1)
        shuffled[np.arange(len(values)) >= chosen[:, None]] = 0.0
        sums += shuffled.sum(axis=1).tolist()
    return sums


def effect_test(stages: DataFrame, seed: int = STUDY_SEED, draws: int = DRAWS) -> DataFrame:
    """Overall effect on ``value`` and the share of chance assignments as extreme.

    The effect is the mean of the strata's differences, weighted by their
    stages; strata without both groups don't count.  Chance assignments keep
    each stratum's number of treated stages.  A stratum is cut into blocks by
    stage code; each block draws its share of every relabelling on its own
    (:func:`_drawn_sums`), so that rows may come in any order and only sums per
    block and draw are shuffled.  Draw 0 is the real assignment.
    """
    stratum, treated = Window.partitionBy("strata"), F.col("group") == TREATMENT
    counted = stages.withColumns({
        "_stages": F.count(F.lit(1)).over(stratum),
        "_treated": F.count(F.when(treated, 1)).over(stratum),
    }).where((F.col("_treated") > 0) & (F.col("_treated") < F.col("_stages")))

    block = F.pmod(F.xxhash64("branch_code"), F.ceil(F.col("_stages") / F.lit(BLOCK_STAGES)))
    blocks = counted.groupBy("strata", "_stages", "_treated", block.alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(treated, 1)).alias("_t"),
        F.sum(F.when(treated, F.col("value")).otherwise(0.0)).alias("_real"),
        F.sum("value").alias("_total"),
        F.sort_array(F.collect_list(F.struct("branch_code", F.coalesce("value", F.lit(0.0)).alias("value")))).alias("_members"),
    )
    sizes = F.sort_array(F.collect_list(F.struct("_block", "_n")).over(stratum))
    blocks = blocks.withColumn("_sizes", sizes).repartition(
        int(stages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "strata", "_block"
    )
    sums = F.udf(lambda *block: _drawn_sums(seed, draws, *block), "array<double>")(
        F.xxhash64("strata"), F.array_position("_sizes", F.struct("_block", "_n")) - 1,
        F.col("_sizes._n"), "_treated", F.col("_members.value"),
    )
    drawn = blocks.select(
        "_stages", "_treated", "_n", "_t", "_total", F.posexplode(F.concat(F.array("_real"), sums)).alias("_draw", "_sum")
    )
    difference = F.col("_sum") / F.col("_treated") - (F.col("_total") - F.col("_sum")) / (F.col("_stages") - F.col("_treated"))
    effects = drawn.groupBy("_draw").agg(
        F.sum("_n").alias("_n"),
        F.sum("_t").alias("_t"),
        (F.sum(difference * F.col("_stages")) / F.sum("_n")).alias("_effect"),
    )
    real = F.col("_draw") == 0
    # One number per draw: the list is as long as ``draws``.
    result = effects.agg(
        F.coalesce(F.max(F.when(real, F.col("_n"))), F.lit(0)).alias("stages"),
        F.coalesce(F.max(F.when(real, F.col("_t"))), F.lit(0)).alias("treated_stages"),
        F.max(F.when(real, F.col("_effect"))).alias("effect"),
        F.collect_list(F.when(~real, F.abs("_effect"))).alias("_chance"),
    )
    extreme = F.size(F.filter("_chance", lambda e: e >= F.abs("effect") - TOLERANCE))
    return result.select(
        "stages", "treated_stages", "effect",
        F.when(F.col("effect").isNotNull(), extreme / F.lit(draws)).alias("p_value"),
    )


def arm_balance(stages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Both groups' means of each measure and their standardised difference.

    One row per measure, even without stages.  The difference is divided by
    the root of the groups' mean variance; it is null if a group has fewer
    than two stages or neither group varies.
    """

    def row(measure: str) -> Column:
        t, c = (_of(g, F.col(measure).cast("double")) for g in (TREATMENT, CONTROL))
        vt, vc = F.var_samp(t), F.var_samp(c)
        varies = (vt >= TOLERANCE) | (vc >= TOLERANCE)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(t).alias("treated_stages"), F.count(c).alias("control_stages"),
            F.avg(t).alias("treated_mean"), F.avg(c).alias("control_mean"),
            F.when(varies, (F.avg(t) - F.avg(c)) / F.sqrt((vt + vc) / 2)).alias("std_difference"),
        )

    return stages.agg(F.array(*[row(m) for m in measures]).alias("_rows")).select(F.inline("_rows"))

"""Treatment groups that are alike in what was known of their units before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwaylab.operators.assignment import STUDY_SEED, draw_half, rank_half

# Draws to choose from.  The best of 1000 is among the best 2% of all possible
# draws but for one seed in 500 million.
DRAWS = 1000
# A measure with a smaller standard deviation is the same for all units.
TOLERANCE = 1e-9
# Measures are counted in whole billionths of a standard deviation, so that their
# sums, and with them the choice, don't depend on the order of rows.
UNIT = 1_000_000_000


def _standardise(units: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure by its distance from the mean; a missing one counts as the mean.

    The standard deviation is that of all units, with missing measures filled in.
    """
    stats = units.agg(F.count(F.lit(1)).alias("n"), *[
        f(m).alias(f"{name}_{i}") for i, m in enumerate(measures)
        for name, f in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_pop))
    ]).first()
    out = {}
    for i, m in enumerate(measures):
        known, mean, sd = (stats[f"{name}_{i}"] for name in ("n", "mean", "sd"))
        spread = (sd or 0.0) * (known / max(stats["n"], 1)) ** 0.5
        distance = (F.col(m) - F.lit(mean)) / F.lit(spread) if spread >= TOLERANCE else F.lit(0.0)
        out[m] = F.coalesce(F.rint(distance * UNIT).cast("long"), F.lit(0).cast("long"))
    return units.withColumns(out)


def draw_balanced(units: DataFrame, stratum: Sequence[str], key: Sequence[str], measures: Sequence[str],
                  seed: int = STUDY_SEED, draws: int = DRAWS) -> DataFrame:
    """Mark half of each stratum ``_treated``, by the most balanced of many draws.

    Each draw is one of :func:`~headwaylab.operators.assignment.draw_half`; the
    many draws spread the work, so each ranks its strata whole.  Its
    ``imbalance`` is the sum over ``measures`` of the squared difference between
    the groups' means, in standard deviations; null, and last choice, where a
    group is empty.  Keys must be unique.  The measures are dropped.
    """
    scaled = _standardise(units, measures)
    by = ["_try", *stratum]
    # Spread the few units before each becomes ``draws`` rows.
    spread = scaled.select(*stratum, *key, *measures).repartition(int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tries = spread.withColumn("_try", F.explode(F.sequence(F.lit(1), F.lit(draws)).cast("array<string>")))
    treated = F.col("_treated")
    sums = rank_half(tries.repartition(*by), by, key, seed).groupBy("_try").agg(
        F.count_if(treated).alias("_t"), F.count_if(~treated).alias("_c"),
        *[F.sum(F.when(treated, F.col(m))).alias(f"_t_{i}") for i, m in enumerate(measures)],
        *[F.sum(F.when(~treated, F.col(m))).alias(f"_c_{i}") for i, m in enumerate(measures)],
    )
    imbalance = F.lit(0.0)
    for i in range(len(measures)):
        difference = (F.col(f"_t_{i}") / F.col("_t") - F.col(f"_c_{i}") / F.col("_c")) / UNIT
        imbalance = imbalance + difference * difference
    scored = sums.select("_try", F.when((F.col("_t") > 0) & (F.col("_c") > 0), imbalance).alias("imbalance"))
    best = scored.orderBy(F.col("imbalance").asc_nulls_last(), "_try").first()
    number, value = best or ("1", None)
    chosen = draw_half(units.drop(*measures).withColumn("_try", F.lit(number)), by, key, seed)
    return chosen.drop("_try").withColumn("imbalance", F.lit(value).cast("double"))

"""Find the known route code that a mistyped one stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(code: Column, letters: int) -> Column:
    """The code and all that is left of it after deleting up to ``letters`` characters.

    Two codes within that many insertions, deletions and replacements have at
    least one such form in common.
    """
    forms = F.array(code)
    for _ in range(letters):
        shorter = F.transform(forms, lambda form: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1))),
            lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))))
        forms = F.array_distinct(F.concat(forms, F.flatten(shorter)))
    return forms


def repair_route_codes(typed: DataFrame, known: DataFrame, largest: int = 2) -> DataFrame:
    """The nearest known code of every typed code that isn't known itself.

    ``typed`` and ``known`` have the column ``route_code``; both may repeat codes
    in any order, and null and empty ones are ignored.  ``distance`` is the
    fewest insertions, deletions and replacements of one character that lead to
    a known code, ``largest`` at most; ``candidates`` counts the known codes that
    near, and ``nearest_code`` is that code if there is only one.  ``departures``
    counts the typed rows.

    Codes meet where they have a shortened form in common, never all with all.
    Forms are compared by their hashes; the distance then sorts out false matches.
    """
    codes = known.select(F.col("route_code").alias("code")).where("code <> ''").distinct()
    wrong = typed.where("route_code <> ''").groupBy(F.col("route_code").alias("typed_code")).agg(F.count("*").alias("departures"))
    wrong = wrong.join(codes, F.col("typed_code") == F.col("code"), "left_anti")
    forms = F.explode(F.transform(shortened(F.col("code"), largest), lambda form: F.xxhash64(form))).alias("form")
    # Each code has hundreds of forms, which its table's size doesn't tell: sent to every task they would fill the driver.
    index = codes.repartition("code").select("code", forms).hint("merge")
    pairs = wrong.select(F.col("typed_code").alias("code")).select(F.col("code").alias("typed_code"), forms).join(index, "form")
    near = pairs.select("typed_code", "code").distinct().withColumn("distance", F.levenshtein("typed_code", "code", largest))
    near = near.where("distance >= 0").groupBy("typed_code", "distance").agg(F.count("*").alias("candidates"), F.min("code").alias("code"))
    best = near.groupBy("typed_code").agg(F.min(F.struct("distance", "candidates", "code")).alias("best"))
    return wrong.join(best, "typed_code", "left").select(
        "typed_code", F.when(F.col("best.candidates") == 1, F.col("best.code")).alias("nearest_code"),
        F.col("best.distance").alias("distance"), F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"), "departures")

"""Choose one option per route so that a budget buys the largest saving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwaylab.operators.common import number_rows

# Steps whose running total one task works out.
ROWS_PER_BLOCK = 100_000


def _point(gain: Column, payment: Column, saving: Column, ratio: Column) -> Column:
    return F.struct(gain.alias("gain"), payment.alias("payment_value"), saving.alias("saved_minutes"), ratio.alias("ratio"))


def _worthwhile(options: Column) -> Column:
    """The options of one route worth taking, from no payment upwards.

    Each next one is that with the largest gain: minutes saved more per money
    paid more.  Gains fall from step to step, so taking steps of all routes by
    falling gain never needs a later step of a route before an earlier one.
    """
    nothing = _point(F.lit(float("inf")), F.lit(0.0), F.lit(0.0), F.lit(None).cast("double"))
    free = F.filter(options, lambda o: (o["payment_value"] == 0) & (o["saved_minutes"] > 0))
    start = F.coalesce(
        F.array_max(F.transform(free, lambda o: _point(F.lit(float("inf")), o["payment_value"], o["saved_minutes"], o["ratio"]))),
        nothing,
    )

    def climb(path: Column, _: Column) -> Column:
        here = F.element_at(path, -1)
        more = F.filter(options, lambda o: (o["payment_value"] > here["payment_value"]) & (o["saved_minutes"] > here["saved_minutes"]))
        steps = F.transform(more, lambda o: _point(
            (o["saved_minutes"] - here["saved_minutes"]) / (o["payment_value"] - here["payment_value"]),
            o["payment_value"], o["saved_minutes"], o["ratio"]))
        return F.when(F.size(steps) > 0, F.concat(path, F.array(F.array_max(steps)))).otherwise(path)

    return F.aggregate(options, F.array(start), climb)


def choose_within_budget(options: DataFrame, route: str, budget: float) -> DataFrame:
    """One row per ``route`` with its chosen ``ratio``, ``payment_value`` and ``saved_minutes``.

    ``options`` holds a few rows per route with these columns; no payment (null
    ratio, zeros) is always an option.  Options with a null or negative payment
    or saving are out.  Steps from option to option are taken by falling gain
    until the next would pass the budget.  No choice within the budget saves
    more than this one plus the largest saving of a single option.
    """
    usable = (F.col("payment_value") >= 0) & (F.col("saved_minutes") >= 0)
    option = F.struct(F.col("payment_value").cast("double").alias("payment_value"),
                      # Means differ in their last digits with the order of rows.
                      F.round("saved_minutes", 9).alias("saved_minutes"), F.col("ratio").cast("double").alias("ratio"))
    routes = options.groupBy(route).agg(F.collect_list(F.when(usable, option)).alias("_options"))
    paths = routes.select(route, _worthwhile(F.col("_options")).alias("_path"))
    steps = paths.select(route, "_path", F.posexplode("_path").alias("_i", "_step")).select(
        route, "_step.*",
        F.when(F.col("_i") == 0, F.lit(0.0)).otherwise(
            F.col("_step.payment_value") - F.get("_path", F.col("_i") - 1)["payment_value"]).alias("_extra"),
    )
    order = [F.col("gain").desc(), F.col(route).asc_nulls_last()]
    numbered = number_rows(steps, order, "_pos").withColumn("_block", F.floor(F.col("_pos") / ROWS_PER_BLOCK))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of steps.
    blocks = numbered.groupBy("_block").agg(F.sum("_extra").alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_before"))
    spent = F.col("_before") + F.sum("_extra").over(Window.partitionBy("_block").orderBy("_pos"))
    taken = numbered.join(blocks, "_block").withColumn("_spent", spent).where(
        (F.col("_spent") <= F.lit(float(budget))) | (F.col("_extra") == 0))
    last = F.max_by(F.struct("ratio", "payment_value", "saved_minutes"), "_pos")
    return taken.groupBy(route).agg(last.alias("_last")).select(route, "_last.*")

"""Small relational helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwaylab.functions.text import na_to_null


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` in which nulls match each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def na_columns_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace the text ``NA`` with null in the given (default: all text) columns."""
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    chosen = [c for c in (columns if columns is not None else df.columns) if c in text_cols]
    return df.withColumns({c: na_to_null(F.col(c)) for c in chosen})


def ordered_text(*cols: str) -> list[Column]:
    """Ascending sort keys in binary text order with nulls last."""
    return [F.col(c).asc_nulls_last() for c in cols]


def strict_mean(c: str) -> Column:
    """Mean of a column, null as soon as any value in the group is null."""
    return F.when(F.count(F.col(c)) == F.count(F.lit(1)), F.avg(F.col(c)))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted, materialised with a reliable
    checkpoint so partition contents are fixed, and each row's number is the
    row count of the partitions before it plus its place in its partition.
    Only one row per partition reaches the small offsets table.
    """
    from headwaylab.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(parts), *order).sortWithinPartitions(*order)
    ranged = ranged.checkpoint(eager=True)
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright(F.col("_mid"), 33)
    )
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    # One row per partition: bounded by the partition count.
    numbered = ids.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop(
        "_mid", "_pid", "_offset"
    )

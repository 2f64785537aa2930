"""Bring a folder of delimited sheets into the tables that the jobs read.

Sheets come from people: columns stand in any order, and some lines are damaged.
Every sheet is parsed once.  Good rows become a Parquet table with the declared
types; damaged ones are set aside with their text and a reason, so that one bad
line neither stops a round nor slips into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headwaylab.sources.tables import SCHEMAS
from headwaylab.sources.text import MISSING_TEXT

DAMAGED = "_damaged"


def read_sheet(spark: SparkSession, path: str, schema: T.StructType, missing: str = MISSING_TEXT,
               multiline: bool = True) -> DataFrame:
    """Rows of a sheet with ``line`` and ``reason``, which are null for good rows.

    Columns are found by the names in the first line; further ones are ignored,
    and a missing one is an error.  A row is damaged if it has too few or too
    many fields, or text where its column wants a number or a time.  Fields that
    read ``missing`` are null, other text stays as it is.  With ``multiline``
    quoted fields may hold line breaks; each file is then read by one task.
    """
    options = {
        "header": "true", "quote": '"', "escape": '"', "nullValue": missing, "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": str(multiline).lower(),
        "columnPruning": "false",
    }
    header = spark.read.options(**options).csv(path).columns
    absent = [f.name for f in schema if f.name not in header]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*header, DAMAGED]])
    rows = spark.read.schema(text).options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=DAMAGED).csv(path)
    typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema}
    reasons = [F.when(F.col(DAMAGED).isNotNull(), "wrong number of fields")] + [
        F.when(F.col(f"`{f.name}`").isNotNull() & typed[f.name].isNull(), f"{f.name} is no {f.dataType.simpleString()}")
        for f in schema if f.dataType != T.StringType()]
    line = F.coalesce(DAMAGED, F.to_csv(F.struct(*(F.col(f"`{c}`") for c in header))))
    reason = F.coalesce(*reasons)
    return rows.select(*(typed[f.name].alias(f.name) for f in schema), F.when(reason.isNotNull(), line).alias("line"), reason.alias("reason"))


def import_sheets(spark: SparkSession, sheets: str, tables_dir: str, names: list[str] | None = None,
                  missing: str = MISSING_TEXT, multiline: bool = True) -> DataFrame:
    """Turn ``<sheets>/<table>.csv`` into ``<tables_dir>/<table>.parquet`` for all jobs to read.

    ``names`` are the tables to bring in, all that the jobs know by default.
    Damaged lines go to ``<tables_dir>/quarantine/<table>``.  An existing table
    is an error; nothing is replaced.  Returns the rows of each ``table`` that
    were ``imported`` and ``damaged``.
    """
    out, counts = tables_dir.rstrip("/"), []
    for name in names or list(SCHEMAS):
        rows = read_sheet(spark, f"{sheets.rstrip('/')}/{name}.csv", SCHEMAS[name], missing, multiline)
        staged = f"{out}/staged/{name}"
        rows.write.parquet(staged)
        rows = spark.read.schema(rows.schema).parquet(staged)
        rows.where("reason is null").drop("line", "reason").write.parquet(f"{out}/{name}.parquet")
        rows.where("reason is not null").select("line", "reason").write.parquet(f"{out}/quarantine/{name}")
        counts.append(rows.select(F.lit(name).alias("table"), F.count_if(F.isnull("reason")).alias("imported"), F.count("reason").alias("damaged")))
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return total

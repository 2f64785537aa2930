"""The study output store: four tables per round, partitioned by round.

Each round's tables live at ``<store>/<table>/round=<name>/run=<id>/``.  A
round's run counts once all four tables are written and a log entry commits
it; readers take the newest committed run of each round.  Rerunning a round
(or resuming after a stop) therefore replaces exactly that round for every
reader, never touches other rounds, and deletes nothing.  The two layouts
differ in some columns, so a round is read through its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwaylab.plans.payment_schedule import TABLE_NAMES, RoundTables, write_round
from headwaylab.plans.run_log import commit_run, latest_run, new_run_id


def _round_path(store: str, table: str, round_name: str, run_id: str) -> str:
    return f"{store.rstrip('/')}/{table}/round={round_name}/run={run_id}"


def read_round_table(spark: SparkSession, store: str, table: str, round_name: str) -> DataFrame:
    """The committed rows of one table for one round."""
    run_id = latest_run(spark, f"{store.rstrip('/')}/log", round=round_name)
    if run_id is None:
        raise FileNotFoundError(f"no committed run of round {round_name!r} in {store}")
    return spark.read.parquet(_round_path(store, table, round_name, run_id)).withColumn(
        "round", F.lit(round_name)
    )


def write_study_round(spark: SparkSession, built, store: str, round_name: str) -> RoundTables:
    """Write one round's four tables into the store and commit them together."""
    run_id = new_run_id()

    def writer(df: DataFrame, path: str) -> None:
        table = path.rstrip("/").rsplit("/", 1)[1]
        df.write.parquet(_round_path(store, table, round_name, run_id))

    def reader(path: str) -> DataFrame:
        table = path.rstrip("/").rsplit("/", 1)[1]
        return spark.read.parquet(_round_path(store, table, round_name, run_id))

    tables = write_round(spark, built, store, writer=writer, reader=reader)
    commit_run(spark, f"{store.rstrip('/')}/log", run_id, round=round_name)
    return tables


def store_row_counts(spark: SparkSession, store: str, rounds: list[str]) -> DataFrame:
    """Rows stored per round and table, read from the committed runs."""
    counts = []
    for round_name in rounds:
        for table in TABLE_NAMES:
            n = read_round_table(spark, store, table, round_name).groupBy().count()
            counts.append(
                n.select(
                    F.lit(round_name).alias("round"),
                    F.lit(table).alias("table_name"),
                    F.col("count").cast("long").alias("row_count"),
                )
            )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

"""Jobs on input that the study's tables seldom hold; all rows are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from headwaylab.operators import assignment as asg
from headwaylab.operators import departures as dep
from headwaylab.queries import departures, randomisation
from headwaylab.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_clock_differences_ignore_the_session_time_zone(spark):
    rows = [(dt.datetime(2026, 3, 29, 1, 30), dt.datetime(2026, 3, 29, 3, 30))]
    times = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Europe/Berlin", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert times.select(dep.micros_between(F.col("a"), F.col("b"))).first()[0] == 2 * 3600 * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ingest_of_quarantined_rows_only(spark, tmp_path):
    now = dt.datetime(2026, 3, 2, 8)
    row = (1, "park", "1: stage", None, "name", None, now, now, 3, None)
    spark.createDataFrame([row], SCHEMAS["departures"]).write.parquet(f"{tmp_path}/departures.parquet")
    assert departures.departures_ingest_validate(spark, str(tmp_path)).count() == 0


def test_conflicting_units_without_a_key_are_rejected(spark):
    units = spark.createDataFrame([(None, "a"), (None, "b"), ("1", "a")], "code string, strata string")
    accepted, rejected = asg.accept_unique_keys(units, ["code"])
    assert (accepted.count(), rejected.count()) == (1, 2)


def test_published_groups(spark, tmp_path):
    rows = [("p", "park", "s", str(i), "A", "Treatment" if i % 2 else "Control") for i in range(5)]
    rows += [rows[0], ("p", "park", "s", "8", "B", "Treatment"), ("p", "park", "s", "9", "B", "Treatment")]
    rows += [("p", "park", "s", "7", None, "control"), ("p", "park", "s", "6", "A", "Control"), ("p", "park", "s", "6", "A", "Treatment")]
    spark.createDataFrame(rows, SCHEMAS["published_groups"]).write.parquet(f"{tmp_path}/published_groups.parquet")
    got = {r["branch_code"]: r["quota_kept"] for r in randomisation.published_groups_load(spark, str(tmp_path)).collect()}
    assert got == {**{str(i): True for i in range(5)}, "8": False, "9": False}


def test_published_groups_cost_what_the_same_draw_costs(spark, tmp_path):
    tables = data_dir("sf0.01")
    drawn = randomisation.randomise_from_roster(spark, tables).withColumn("phase", F.lit("phase2"))
    drawn.select(*SCHEMAS["published_groups"].names).write.parquet(f"{tmp_path}/published_groups.parquet")
    for name in ("headway_stats", "route_roster", "stage_roster", "route_list", "target_overrides"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    budget = randomisation.published_round_budget(spark, str(tmp_path))
    assert budget.where("phase = 'phase3' and group is not null").count() == 0
    past = budget.where("phase = 'phase2'").drop("phase")
    assert_same_rows(past.collect(), randomisation.treatment_arm_budget(spark, tables).collect(), context="budget")

"""Text round trips and the study output store; values are made up for the tests."""

import tempfile

from headwaylab.plans import payment_schedule as ps
from headwaylab.plans.study_outputs import read_round_table, store_row_counts, write_study_round
from headwaylab.sources import SCHEMAS, read_table
from tests.conftest import data_dir


def test_study_store_replaces_only_the_rerun_round(spark):
    store = tempfile.mkdtemp(prefix="study-")
    d = data_dir("sf0.01")
    stats, roster, stages, routes, overrides = [
        read_table(spark, d, n)
        for n in ("headway_stats", "route_roster", "stage_roster", "route_list", "target_overrides")
    ]
    write_study_round(spark, ps.single_sheet_round(stats, roster), store, "single_sheet")
    write_study_round(spark, ps.two_sheet_round(stats, stages, routes, overrides), store, "two_sheet")
    first = {(r.round, r.table_name): r.row_count for r in store_row_counts(spark, store, ["single_sheet", "two_sheet"]).collect()}
    write_study_round(spark, ps.single_sheet_round(stats, roster.limit(5)), store, "single_sheet")
    write_study_round(spark, ps.single_sheet_round(stats, roster), store, "single_sheet")
    again = {(r.round, r.table_name): r.row_count for r in store_row_counts(spark, store, ["single_sheet", "two_sheet"]).collect()}
    assert first == again
    two = read_round_table(spark, store, "payment_info", "two_sheet").drop("round")
    assert two.count() == first[("two_sheet", "payment_info")] and "route_code" in two.columns


def test_phase_table_prunes_partitions(spark):
    from headwaylab.sources.tables import read_phase_table

    root = tempfile.mkdtemp(prefix="phases-")
    enrolled = read_table(spark, data_dir("sf0.01"), "enrolled_stages")
    enrolled.write.partitionBy("phase").parquet(f"{root}/enrolled_stages.parquet")
    got = read_phase_table(spark, root, "enrolled_stages", ["phase5"])
    assert got.columns == enrolled.columns
    assert got.count() == enrolled.where("phase = 'phase5'").count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(phase" in plan
    assert read_phase_table(spark, data_dir("sf0.01"), "enrolled_stages", []).count() == 0


def test_payment_export_text_format(spark):
    import glob
    import os

    from headwaylab.queries.payments import payment_info_export

    folder = tempfile.mkdtemp(prefix="export-")
    # Made-up park and route names with a comma and a quote; one route has no fare.
    stats = [
        ('Park "North", One', "12: Alpha", "r1", "R1", 9, 10, 40.875, 1.0, 1.0, 1.0, 47.5),
        ('Park "North", One', "12: Alpha", "r2", "R2", 9, 10, 40.0, 1.0, 1.0, 1.0, 50.0),
    ]
    roster = [
        ("p1", 'Park "North", One', "12: Alpha", "12", "A", "r1", "R1", None, None, "Yes", "9-1", "5000"),
        ("p1", 'Park "North", One', "12: Alpha", "12", None, "r2", "R2", None, None, "Yes", "9-1", "NA"),
    ]
    spark.createDataFrame(stats, SCHEMAS["headway_stats"]).write.parquet(f"{folder}/headway_stats.parquet")
    spark.createDataFrame(roster, SCHEMAS["route_roster"]).write.parquet(f"{folder}/route_roster.parquet")
    rows = payment_info_export(spark, folder).collect()
    base = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    files = glob.glob(f"{base}/payment_export/*/payment_info.csv/*.csv")
    newest = max(files, key=os.path.getmtime)
    lines = open(newest, encoding="utf-8").read().splitlines()
    assert lines[0].startswith("park_name,branch_code,stage,strata,route_code_2")
    assert lines[1].startswith('"Park ""North"", One",12,Alpha,A,r1,R1,9:00,13:00,20,5000,')
    assert lines[2] == '"Park ""North"", One",12,Alpha,NA,r2,R2,9:00,13:00,20,NA,8,NA'
    assert [r.payment_value for r in rows] == [lines[1].rsplit(",", 1)[1], None]

"""Session helpers and the command-line job list."""
from headwaylab.session import input_bytes, output_dir, size_shuffles
from tests.conftest import data_dir


def test_size_shuffles_bounds(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.files.maxPartitionBytes")}
    try:
        small = size_shuffles(spark, input_bytes(spark, data_dir("sf0.01")))
        assert small == 2 * spark.sparkContext.defaultParallelism
        huge = size_shuffles(spark, 100 * 10**12)
        assert huge == 3 * 100 * 10**12 // (256 * 1024 * 1024) + 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(huge)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_output_dir_is_stable_per_job_and_input(spark):
    a = output_dir(spark, "single_sheet", "/data/x/sf1")
    assert a == output_dir(spark, "single_sheet", "/data/x/sf1/")
    assert a != output_dir(spark, "single_sheet", "/data/y/sf1")

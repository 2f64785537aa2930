"""Properties of the stratified draw; all units here are made up for the tests."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from headwaylab.operators import assignment as asg
from headwaylab.plans import randomisation as rnd


def units(spark, sizes, phase="p1"):
    rows = []
    for stratum, n in sizes.items():
        for i in range(n):
            rows.append(("Park", f"Stage {stratum}{i}", f"{stratum}-{i}", stratum, phase))
    return spark.createDataFrame(rows, "taxi_park string, stage string, branch_code string, strata string, phase string")


def treated_by_stratum(df):
    return {
        (r.strata): (r.units, r.treated)
        for r in asg.quota_check(df, ["strata"]).collect()
    }


def test_quotas_per_stratum(spark):
    sizes = {"A": 4, "B": 7, "C": 1, "D": 2, None: 5}
    groups, _ = rnd.enrolment_assignment(units(spark, sizes))
    got = treated_by_stratum(groups)
    for s, n in sizes.items():
        total, treated = got[s]
        assert total == n
        assert treated in ({n // 2} if n % 2 == 0 else {n // 2, n // 2 + 1})


def test_same_seed_same_groups_for_any_order_or_partitioning(spark):
    u = units(spark, {"A": 30, "B": 17, "C": 9})
    a, _ = rnd.enrolment_assignment(u, seed=7)
    b, _ = rnd.enrolment_assignment(u.repartition(5).orderBy(F.rand(3)), seed=7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_adding_a_stratum_leaves_others_unchanged(spark):
    small = units(spark, {"A": 11, "B": 6})
    big = units(spark, {"A": 11, "B": 6, "C": 13})
    a, _ = rnd.enrolment_assignment(small, seed=11)
    b, _ = rnd.enrolment_assignment(big, seed=11)
    assert sorted(a.collect()) == sorted(b.where(F.col("strata") != "C").collect())


def test_each_unit_treated_about_half_the_time_across_seeds(spark):
    u = units(spark, {"A": 5, "B": 3}).cache()
    seeds = 60
    treated = {}
    for seed in range(seeds):
        for r in rnd.enrolment_assignment(u, seed=seed)[0].collect():
            treated[r.branch_code] = treated.get(r.branch_code, 0) + (r.group == "Treatment")
    assert len(treated) == 8
    for key, k in treated.items():
        assert 0.2 < k / seeds < 0.8, (key, k)


def test_conflicting_keys_are_rejected_and_repeats_count_once(spark):
    u = units(spark, {"A": 4})
    dup = spark.createDataFrame(
        [("Park", "Stage A0", "A-0", "A", "p1"), ("Park", "Other", "A-1", "B", "p1")], u.schema
    )
    groups, quarantine = rnd.enrolment_assignment(u.unionByName(dup))
    keys = {r.branch_code for r in groups.collect()}
    assert "A-1" not in keys and "A-0" in keys and len(keys) == 3
    assert {r.branch_code for r in quarantine.collect()} == {"A-1"}


def test_listed_strata_floor_half_and_singletons_never_treated(spark):
    u = units(spark, {"A": 7, "B": 1, "C": 6})
    marked = rnd.listed_sample(u, "p1", ["A", "B"], seed=3)
    got = {(r.strata, r._treated) for r in marked.collect()}
    counts = {}
    for r in marked.collect():
        counts.setdefault(r.strata, 0)
        counts[r.strata] += int(r._treated)
    assert counts == {"A": 3, "B": 0, "C": 0}
    assert ("C", True) not in got


def test_bucketed_ranking_equals_whole_stratum_ranking(spark):
    # One stratum holds most units, so buckets hold many units each.
    u = units(spark, {"A": 3000, "B": 41, "C": 2})
    accepted, _ = asg.accept_unique_keys(u, ["phase", "branch_code"])
    fast = asg.draw_half(accepted, ["phase", "strata"], ["phase", "branch_code"], seed=5, bucket_digits=2)
    draw = asg.unit_draw(5, ["phase", "strata"], ["phase", "branch_code"])
    w = Window.partitionBy("phase", "strata")
    brute = (
        accepted.withColumn("_d", draw)
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_r", F.row_number().over(w.orderBy("_d", "phase", "branch_code")))
        .withColumn("_heads", asg.coin_heads(5, ["phase", "strata"]))
        .withColumn(
            "_q", F.floor(F.col("_n") / 2) + F.when((F.col("_n") % 2 == 1) & F.col("_heads"), 1).otherwise(0)
        )
        .select("branch_code", (F.col("_r") <= F.col("_q")).alias("_treated"))
    )
    assert sorted(fast.select("branch_code", "_treated").collect()) == sorted(brute.collect())


def test_a_listed_null_stratum_is_drawn(spark):
    u = units(spark, {"A": 4, None: 6, "C": 3})
    marked = rnd.listed_sample(u, "p1", [None, "C"], seed=9).collect()
    treated = {}
    for r in marked:
        treated[r.strata] = treated.get(r.strata, 0) + int(r._treated)
    assert treated == {"A": 0, None: 3, "C": 1}

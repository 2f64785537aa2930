"""Departure jobs against direct versions; all records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from headwaylab.operators import departures as dep
from headwaylab.operators import payments as pay
from headwaylab.queries import departures
from headwaylab.sources import read_table
from headwaylab.sources.tables import SCHEMAS
from tests.compare import assert_same_rows
from tests.conftest import data_dir

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def rec(i, route, minutes, recorded_delay=1.0, stage="12: Alpha", pax=5, plate="AB 1"):
    at = T0 + dt.timedelta(minutes=minutes)
    return (i, "Park", stage, route, "NAME", plate, at, at + dt.timedelta(minutes=recorded_delay), pax, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["departures"])


def test_latest_version_wins_and_copies_count_once(spark):
    rows = [rec(1, "r", 0, 1), rec(1, "r", 0, 1), rec(1, "x", 0, 90, pax=7), rec(2, "r", 5)]
    got = dep.latest_versions(frame(spark, rows)).collect()
    assert len(got) == 2
    assert {r.departure_id: r.route_code for r in got} == {1: "x", 2: "r"}


def test_standardise_and_quarantine(spark):
    rows = [rec(1, " NKUM-EXPR ", 0, stage=" 12: a "), rec(2, "  ", 1), rec(3, None, 2),
            rec(4, "ab", 3, pax=99), rec(5, "ab", 4, pax=-1, stage="no code")]
    usable, quarantined = dep.split_usable(dep.standardise(frame(spark, rows)))
    got = {r.departure_id: (r.route_code, r.branch_code, r.passengers) for r in usable.collect()}
    assert got == {1: ("nkum_expr", "12", 5), 4: ("ab", "12", None), 5: ("ab", None, None)}
    assert {r.departure_id for r in quarantined.collect()} == {2, 3}


def test_quartiles_interpolate(spark):
    rows = [rec(1, "r", 0), rec(2, "r", 45), rec(3, "r", 115)]
    usable = dep.split_usable(dep.standardise(frame(spark, rows)))[0]
    (s,) = dep.headway_summary(dep.headway_gaps(usable)).where("hr = 10").collect()
    assert (s.n, s.mean, s.p25, s.p75, s.iqr) == (1, 70.0, 70.0, 70.0, 0.0)
    (s,) = dep.headway_summary(dep.headway_gaps(usable).withColumn("hour", F.lit(9))).collect()
    assert (s.n, s.mean, s.p25, s.p50, s.p75, s.iqr) == (2, 57.5, 51.25, 57.5, 63.75, 12.5)


def brute_gaps(usable):
    w = Window.partitionBy("route_code", F.to_date("departed_at")).orderBy("departed_at", "departure_id")
    prev = F.lag("departed_at").over(w)
    return usable.select("departure_id", "route_code", "departed_at", prev.alias("prev_departed_at")).where(
        F.col("prev_departed_at").isNotNull()
    ).select(
        "departure_id", "route_code", "departed_at", "prev_departed_at",
        F.hour("departed_at").alias("hour"),
        (F.timestamp_diff("MICROSECOND", F.col("prev_departed_at"), F.col("departed_at")) / 6e7).alias(
            "headway_min"
        ),
    )


@pytest.mark.parametrize("slice_minutes", [1, 15, 1440])
def test_sliced_gaps_equal_whole_day_gaps(spark, slice_minutes):
    raw = read_table(spark, data_dir("odd"), "departures")
    usable = dep.split_usable(dep.standardise(dep.latest_versions(raw)))[0]
    got = dep.headway_gaps(usable, slice_minutes=slice_minutes).collect()
    assert_same_rows(got, brute_gaps(usable).collect(), context=f"slices of {slice_minutes} min")


def test_gaps_never_span_midnight_and_ties_give_zero(spark):
    rows = [rec(1, "r", 14 * 60 + 50), rec(2, "r", 15 * 60 + 5), rec(3, "r", 15 * 60 + 5), rec(4, "r", 14 * 60)]
    usable = dep.split_usable(dep.standardise(frame(spark, rows)))[0]
    got = {r.departure_id: r.headway_min for r in dep.headway_gaps(usable).collect()}
    assert got == {1: 50.0, 3: 0.0}


def test_approx_quantiles_within_rank_error(spark):
    raw = read_table(spark, data_dir("sf0.01"), "departures")
    gaps = dep.headway_gaps(dep.split_usable(dep.standardise(dep.latest_versions(raw)))[0])
    approx = {(r.route_code, r.hr): r for r in dep.approx_headway_quantiles(gaps).collect()}
    values = {}
    for r in gaps.select("route_code", "hour", "headway_min").collect():
        values.setdefault((r.route_code, r.hour), []).append(r.headway_min)
    assert set(approx) == set(values)
    for key, vs in values.items():
        n = len(vs)
        a = approx[key]
        assert a.n == n
        for q, v in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n


def test_merges_in_any_order_give_the_same_table(spark, tmp_path):
    whole = read_table(spark, data_dir("odd"), "departures")
    late = F.pmod(F.xxhash64("departure_id", "recorded_at"), F.lit(2)) == 0
    whole.where(late).write.parquet(f"{tmp_path}/late/departures.parquet")
    whole.where(~late).write.parquet(f"{tmp_path}/early/departures.parquet")
    expected = dep.latest_versions(whole).collect()
    for name, order in {"a": ("early", "late", "late"), "b": ("late", "early")}.items():
        for part in order:
            got = departures.departures_latest_version(spark, f"{tmp_path}/{part}", f"{tmp_path}/table_{name}")
        assert_same_rows(got.collect(), expected, context=name)


def test_payment_terms_reach_the_job_and_slices_change_nothing(spark):
    def value_and_fare(capacity, slice_minutes):
        terms = pay.Terms(capacity=capacity)
        job = departures.departures_to_payment_schedule(spark, data_dir("sf0.001"), terms, slice_minutes)
        return {r["route_code_2"]: (r["payment_value"], r["max_route_fare"]) for r in job.collect()}

    usual, larger = value_and_fare(14, 15), value_and_fare(28, 15)
    assert usual == value_and_fare(14, 60) and usual.keys() == larger.keys()
    # Twice the seats, but for the rounding to whole ones.
    assert all(abs(larger[r][0] - 2 * value) <= fare for r, (value, fare) in usual.items())
    assert sum(v for v, _ in larger.values()) > sum(v for v, _ in usual.values()) > 0


def test_departures_are_sorted_and_shuffled_once(spark, capsys):
    """Ids are ranked after the shuffle only, and gaps across slices need no join."""
    raw = read_table(spark, data_dir("odd"), "departures")
    dep.latest_versions(raw).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    dep.headway_gaps(dep.standardise(raw)).explain()
    assert "Join" not in capsys.readouterr().out


def test_larger_tables_are_merged_by_more_tasks(spark, monkeypatch):
    used, merge = [], dep.latest_versions
    monkeypatch.setattr(dep, "latest_versions", lambda rows, tasks: used.append(tasks) or merge(rows, tasks))
    monkeypatch.setattr(departures, "SORTED_BYTES", 1000)
    got = departures.departures_latest_version(spark, data_dir("odd"))
    assert used[0] > 8
    assert_same_rows(got.collect(), merge(read_table(spark, data_dir("odd"), "departures")).collect())


def made_up_uploads(spark, folder):
    """Two routes in several spellings, with ties, corrected and repeated records, and some without a route."""
    codes = ["trunk-a", " TRUNK_A", "side", None, "trunk_a"]
    rows = [rec(i, codes[i % 5], (i * 37) % 2880 + i % 7 / 60) for i in range(600)]
    rows += rows[:40] + [rec(i, "side", i * 11, 9000) for i in range(0, 600, 25)]
    frame(spark, rows).write.parquet(f"{folder}/departures.parquet")
    return str(folder)


def test_quiet_routes_are_moved_once_for_their_versions_and_once_for_their_headways(spark, tmp_path, capsys):
    departures.departure_headway_summary(spark, made_up_uploads(spark, tmp_path)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("most", [0, 200, 10_000])
def test_summary_does_not_depend_on_which_routes_are_busy(spark, tmp_path, monkeypatch, most):
    folder = made_up_uploads(spark, tmp_path)
    raw = read_table(spark, folder, "departures")
    monkeypatch.setattr(dep, "QUIET_ROWS", most)
    monkeypatch.setattr(departures, "SORTED_BYTES", 100)
    assert len(dep.busy_classes(raw)) == {0: 3, 200: 1, 10_000: 0}[most]
    gaps = brute_gaps(dep.split_usable(dep.standardise(dep.latest_versions(raw)))[0])
    p25, p50, p75 = (F.percentile("headway_min", q) for q in (0.25, 0.5, 0.75))
    expected = gaps.groupBy("route_code", F.col("hour").alias("hr")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("headway_min").alias("mean"), (p75 - p25).alias("iqr"),
        p25.alias("p25"), p50.alias("p50"), p75.alias("p75"))
    assert_same_rows(departures.departure_headway_summary(spark, folder).collect(), expected.collect())


def test_drift_report_uses_the_summary_that_moves_quiet_routes_once(spark, tmp_path, capsys):
    folder = made_up_uploads(spark, tmp_path)
    delivered = [("Park", "12: Alpha", "side", "NAME", 9, 2, 5.0, 1.0, 4.5, 5.0, 5.5)]
    spark.createDataFrame(delivered, SCHEMAS["headway_stats"]).write.parquet(f"{folder}/headway_stats.parquet")
    report = departures.headway_summary_drift(spark, folder)
    report.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 5
    assert {r.coverage for r in report.collect()} == {"both", "departures_only"}

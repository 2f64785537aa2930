"""The payment pipeline on the study's worked examples and edge cases.

All parks, stages, routes and statistics here are made up for the tests.
"""

import pytest

from headwaylab.plans import payment_schedule as ps
from headwaylab.sources.tables import SCHEMAS

STAT_COLS = SCHEMAS["headway_stats"].names
ROSTER_COLS = SCHEMAS["route_roster"].names


def stats(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["headway_stats"])


def roster(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["route_roster"])


def stat(route, hr, mean, p75, stage="12: Alpha", park="Park One"):
    return (park, stage, route, route.upper(), hr, 10, mean, 1.0, 1.0, 1.0, p75)


def route(code, window="9-1", fare="5000", code2=None, name2=None, decision="Yes", strata="A",
          branch="12", stage="12: Alpha"):
    if code2 is not None and name2 is None:
        name2 = f"{code2} (merged)"
    return ("park_one", "Park One", stage, branch, strata, code, code.upper(), code2, name2,
            decision, window, fare)


def run_single(spark, stat_rows, roster_rows):
    built = ps.single_sheet_round(stats(spark, stat_rows), roster(spark, roster_rows))
    tables = built[0]
    return tables, built[1]


def payments(spark, stat_rows, roster_rows):
    tables, layout = run_single(spark, stat_rows, roster_rows)
    return ps.payments_from_merged(tables.merged_hourly, layout).collect()


def test_plain_route_worked_example(spark):
    means = [40.875, 45.48, 39.1818181818182, 32.2424242424242]
    p75 = [47.5, 50.0, 50.0, 45.0]
    s = [stat("ente", 9 + i, m, p) for i, (m, p) in enumerate(zip(means, p75))]
    tables, _ = run_single(spark, s, [route("ente")])
    merged = sorted(tables.merged_hourly.collect(), key=lambda r: r.hour)
    assert [r.target_freq_route for r in merged] == [20.0] * 4
    assert [round(r.calculated_payments, 4) for r in merged] == [8.1053, 8.4, 8.4, 7.7778]
    assert merged[0].calculated_payments == pytest.approx(8.105263157894736, abs=1e-12)
    (p,) = payments(spark, s, [route("ente")])
    assert (p.paid_seats, p.payment_value, p.tstart, p.tend, p.stage) == (8, 40000.0, "9:00", "13:00", "Alpha")


def test_three_way_merge_pools_unweighted(spark):
    s = [stat("a1", 10, 59.0769230769231, 80.0), stat("a2", 10, 59.0769230769231, 80.0),
         stat("a3", 10, 12.5, 18.75)]
    r = [route(c, code2="merged_a", name2="mukono-lugazi (merged)") for c in ("a1", "a2", "a3")]
    tables, _ = run_single(spark, s, r)
    (m,) = tables.merged_hourly.collect()
    assert m.mean_oaf == pytest.approx(43.5512820512821, abs=1e-9)
    assert m.p75_oaf == pytest.approx(59.5833333333333, abs=1e-9)
    assert m.route_name_2 == "Mukono-Lugazi (Merged)"


def test_merged_fares_take_the_highest(spark):
    s = [stat("b1", 9, 40.0, 50.0), stat("b2", 9, 40.0, 50.0)]
    r = [route("b1", fare="2500", code2="mb"), route("b2", fare="2000", code2="mb")]
    (m,) = run_single(spark, s, r)[0].merged_hourly.collect()
    assert m.max_route_fare == 2500.0


def test_two_hour_afternoon_window(spark):
    s = [stat("c", 16, 46.2, 50.0), stat("c", 17, 51.4210526315789, 58.0), stat("c", 18, 10.0, 10.0)]
    tables, _ = run_single(spark, s, [route("c", window="4-6", fare="2000")])
    assert sorted(r.hour for r in tables.route_hourly.collect()) == [16, 17]
    (p,) = payments(spark, s, [route("c", window="4-6", fare="2000")])
    assert (p.target_freq_route, p.paid_seats, p.payment_value) == (25.0, 7, 14000.0)


def test_target_ties_go_to_even(spark):
    for mean, target in ((65.0, 30.0), (75.0, 40.0)):
        (m,) = run_single(spark, [stat("d", 9, mean, 80.0)], [route("d")])[0].merged_hourly.collect()
        assert m.target_freq_route == target


def test_null_member_mean_makes_hour_null_and_target_skips_it(spark):
    s = [stat("e1", 9, None, 50.0), stat("e2", 9, 40.0, 50.0), stat("e1", 10, 60.0, 50.0),
         stat("e2", 10, 60.0, 50.0)]
    r = [route("e1", code2="me"), route("e2", code2="me")]
    merged = sorted(run_single(spark, s, r)[0].merged_hourly.collect(), key=lambda x: x.hour)
    assert merged[0].mean_oaf is None and merged[1].mean_oaf == 60.0
    assert merged[0].target_freq_route == 30.0


def test_fare_nulls(spark):
    s = [stat("f1", 9, 40.0, 50.0), stat("f2", 9, 40.0, 50.0), stat("f1", 10, 40.0, 50.0)]
    r = [route("f1", fare="NA", code2="mf"), route("f2", fare="5,000", code2="mf")]
    (p,) = payments(spark, s, r)
    assert p.max_route_fare is None and p.payment_value is None and p.paid_seats is not None
    s2 = [stat("g", 9, 40.0, 50.0), stat("g", 10, 40.0, 50.0), stat("h", 10, 40.0, 50.0)]
    r2 = [route("g", fare=None, code2="mg"), route("h", fare="3000", code2="mg", window="10-11")]
    rows = payments(spark, s2, r2)
    assert {x.max_route_fare for x in rows} == {3000.0}


def test_seats_negative_and_zero_p75(spark):
    s = [stat("k", 9, 40.0, 10.0), stat("k", 10, 40.0, 0.0)]
    merged = sorted(run_single(spark, s, [route("k")])[0].merged_hourly.collect(), key=lambda x: x.hour)
    assert merged[0].calculated_payments == pytest.approx(-14.0)
    assert merged[1].calculated_payments is None


def test_bad_windows_give_no_rows(spark):
    s = [stat(c, 9, 40.0, 50.0) for c in ("w1", "w2", "w3")]
    r = [route("w1", window="NA"), route("w2", window="9"), route("w3", window="x-y")]
    assert run_single(spark, s, r)[0].route_hourly.count() == 0


def test_null_stratum_is_kept(spark):
    s = [stat("n", 9, 40.0, 50.0), stat("n", 10, 40.0, 50.0)]
    tables, _ = run_single(spark, s, [route("n", strata=None)])
    merged = tables.merged_hourly.collect()
    assert len(merged) == 2 and all(m.strata is None and m.target_freq_route == 20.0 for m in merged)


def test_decisions(spark):
    s = [stat(c, 9, 40.0, 50.0) for c in ("q1", "q2", "q3", "q4", "q5")]
    r = [route("q1", decision="No"), route("q2", decision="no"), route("q3", decision="Yes?"),
         route("q4", decision=None), route("q5", decision="yes ")]
    got = sorted(x.route_code for x in run_single(spark, s, r)[0].route_hourly.collect())
    assert got == ["q2", "q3", "q5"]


def test_members_with_different_windows_share_one_payment(spark):
    s = [stat("m1", h, 40.0, 50.0) for h in (9, 10)] + [stat("m2", h, 40.0, 50.0) for h in (11, 12)]
    r = [route("m1", window="9-11", code2="mm"), route("m2", window="11-1", code2="mm")]
    rows = payments(spark, s, r)
    assert len(rows) == 2
    assert len({(x.paid_seats, x.payment_value) for x in rows}) == 1


def test_stage_strata_lists_stages_without_statistics(spark):
    r = [route("z1", branch="102", strata="B"), route("z2", branch="98", strata="B", stage="98: Beta"),
         route("z3", decision="No", branch="7")]
    got = ps.single_sheet_stage_strata(roster(spark, r)).collect()
    assert [x.branch_code for x in got] == ["102", "98"]


def test_two_sheet_override_and_fare_list(spark):
    stage_rows = [
        ("Park One", "15", "Entebbe", "F", "Working with", "15A", "q", "2pm-6pm"),
        ("Park One", "15", "Entebbe", "F", "Working with", "-15B", "old", "9am-1pm"),
        ("Park One", "16", "Gone", "F", "Dropped", "16A", "q", "2pm-6pm"),
    ]
    route_rows = [
        ("Park One", "Entebbe", "15", "15A", "S15", "ENTE-EXPR", "Express", "4000-5000-6000",
         "include", None, 1.0),
        ("Park One", "Gone", "16", "16A", "S16", "GONE-X", "Gone x", "3000", "include", None, 1.0),
    ]
    s = [stat("ente_expr", h, m, p) for h, m, p in
         ((14, 34.5454545454545, 40.0), (15, 34.5, 54.25), (16, 31.2307692307692, 40.0), (17, 38.125, 44.5))]
    overrides = spark.createDataFrame([("ente_expr", 20.0, "made up")], SCHEMAS["target_overrides"])
    built = ps.two_sheet_round(
        stats(spark, s),
        spark.createDataFrame(stage_rows, SCHEMAS["stage_roster"]),
        spark.createDataFrame(route_rows, SCHEMAS["route_list"]),
        overrides,
    )
    tables, layout = built
    merged = tables.merged_hourly.collect()
    assert {m.target_freq_route for m in merged} == {20.0}
    assert {m.max_route_fare for m in merged} == {6000.0}
    (p,) = ps.payments_from_merged(tables.merged_hourly, layout).collect()
    assert (p.paid_seats, p.tstart, p.tend) == (8, "14:00", "18:00")
    stages = tables.stage_strata.collect()
    assert [(x.branch_code, x.strata) for x in stages] == [("15", "F"), ("16", None)]


def test_conflicting_stage_rows_repeat_routes_and_are_reported(spark):
    from headwaylab.operators import roster as ro

    stage_rows = [
        ("Park One", "21", "Gamma", "C", "Working with", "21A", "q1", "9am-1pm"),
        ("Park One", "21", "Gamma", "C", "Working with", "21B", "q2", "2pm-6pm"),
        ("Park One", "22", "Delta", "C", "Working with", "22A", "q1", "9am-1pm"),
        ("Park One", "22", "Delta", "C", "Working with", "22B", "q2", "9am-1pm"),
    ]
    route_rows = [
        ("Park One", "Gamma", "21", "21A", "S21", "GAM-X", "Gamma x", "3000", "include", None, 1.0),
        ("Park One", "Delta", "22", "22A", "S22", "DEL-X", "Delta x", "3000", "include", None, 1.0),
    ]
    stages = spark.createDataFrame(stage_rows, SCHEMAS["stage_roster"])
    routes = spark.createDataFrame(route_rows, SCHEMAS["route_list"])
    staged = ro.prepare_staged_roster(stages, routes).collect()
    windows = sorted((r.route_code, r.tstart, r.tend) for r in staged)
    assert windows == [("del_x", 9, 13), ("gam_x", 9, 13), ("gam_x", 14, 18)]
    conflicts = [(r.branch_code, r.variants) for r in ro.stage_conflicts(stages).collect()]
    assert conflicts == [("21", 2)]
    s = [stat("gam_x", h, 40.0, 50.0) for h in (9, 14)]
    rh = ps.two_sheet_route_hourly(stats(spark, s), stages, routes).collect()
    assert sorted((r.route_code, r.hour, r.tstart) for r in rh) == [("gam_x", 9, 9), ("gam_x", 14, 14)]

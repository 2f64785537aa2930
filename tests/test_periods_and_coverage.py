"""Period quartiles, shared vehicles and unobserved hours against plain versions."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from headwaylab.operators import departures as dep
from headwaylab.operators.coverage import shared_vehicles, unobserved_hours
from headwaylab.operators.periods import add_days, period_quartiles, stored_days
from headwaylab.operators.roster import prepare_roster
from headwaylab.queries.departures import headway_quartiles_by_period
from headwaylab.sources import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def usable(spark):
    return dep.split_usable(dep.standardise(dep.latest_versions(read_table(spark, data_dir("sf0.001"), "departures"))))[0].persist()


def test_quartiles_of_weeks_and_chosen_periods(spark, usable):
    gaps = dep.headway_gaps(usable)
    values = defaultdict(list)
    for r in gaps.collect():
        values[r["route_code"], r["departed_at"].hour, r["departed_at"].date()].append(r["headway_min"])
    periods = [("2026-03-02", "2026-03-20"), ("2026-03-10", "2026-03-10"), ("2026-03-10", "2026-03-10")]
    weeks = headway_quartiles_by_period(spark, data_dir("sf0.001")).collect()
    assert sum(r["n"] for r in weeks) == gaps.count() and all(r["first_date"].weekday() == 0 for r in weeks)
    chosen = headway_quartiles_by_period(spark, data_dir("sf0.001"), periods).collect()
    assert len({r[:4] for r in chosen}) == len(chosen) and len({r[:2] for r in chosen}) == 2
    for r in weeks + chosen:
        own = [v for (route, hour, day), some in values.items() if (route, hour) == r[2:4] and r["first_date"] <= day <= r["last_date"] for v in some]
        assert r["n"] == len(own)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in own and sum(x <= v for x in own) >= (q - 0.01) * len(own) and sum(x < v for x in own) <= (q + 0.01) * len(own)


def test_a_day_is_replaced_without_touching_others(spark, usable):
    gaps, store = dep.headway_gaps(usable), tempfile.mkdtemp(prefix="days-") + "/store"
    add_days(gaps, store)
    before = {f for f in stored_days(spark, store).inputFiles()}
    add_days(gaps.where("to_date(departed_at) = '2026-03-10'").limit(1), store)
    days = stored_days(spark, store)
    assert before < set(days.inputFiles())
    assert days.where("service_date = '2026-03-10'").agg(F.sum("n")).first()[0] == 1
    assert days.where("service_date <> '2026-03-10'").agg(F.sum("n")).first()[0] == gaps.where("to_date(departed_at) <> '2026-03-10'").count()
    assert period_quartiles(days, days.select(F.col("service_date").alias("first_date"), F.col("service_date").alias("last_date")).limit(0)).count() == 0


def test_vehicles_of_both_arms(spark):
    """Plates and codes are made up."""
    left = spark.createDataFrame([("a", "P1"), ("a", "P1"), ("a", "P2"), ("b", "P1"), ("c", "P2"), ("d", "P2"), ("a", None), ("x", "P3")], "route_code string, vehicle_plate string")
    roster = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2"), ("c", "3"), ("d", None)], "route_code string, branch_code string")
    groups = spark.createDataFrame([("1", "Treatment"), ("2", "Control"), ("3", "Treatment")], "branch_code string, `group` string")
    assert sorted(tuple(r) for r in shared_vehicles(left, roster, groups).collect()) == [("1", 2, 1, 0.5), ("3", 1, 0, 0.0)]


def test_unobserved_hours_equal_a_plain_search(spark, usable):
    roster = prepare_roster(read_table(spark, data_dir("sf0.001"), "route_roster"))
    seen = {(r["route_code"], r["departed_at"].date(), r["departed_at"].hour) for r in usable.collect()}
    hours, routes = defaultdict(set), defaultdict(set)
    for r in roster.collect():
        routes[r["branch_code"]].add(r["route_code"])
        if r["tstart"] is not None and r["tend"] is not None:
            hours[r["branch_code"]] |= {h for h in range(24) if r["tstart"] <= h < r["tend"]}
    expected = set()
    for branch, wanted in hours.items():
        for day in {d for _, d, _ in seen}:
            missing = sorted(h for h in wanted if not any((route, day, h) in seen for route in routes[branch]))
            if missing and branch is not None:
                expected.add((branch, day, len(wanted), tuple(missing)))
    assert {(*r[:3], tuple(r[3])) for r in unobserved_hours(usable, roster).collect()} == expected

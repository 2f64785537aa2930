"""Balanced draws and targets within a budget, against every possible choice."""

import itertools
import statistics

import pytest

from headwaylab.operators.assignment import draw_half, rank_half
from headwaylab.operators.balance import draw_balanced
from headwaylab.operators.budget import choose_within_budget
from headwaylab.queries.payments import round_cost_by_settings, targets_within_budget
from headwaylab.queries.randomisation import balanced_treatment_draw, randomise_from_roster
from tests.conftest import data_dir

UNITS = "code string, strata string, fare double, routes long, same double, unknown double"


def _imbalance(rows, treated):
    total = 0.0
    for i in (2, 3):
        known = [r[i] for r in rows if r[i] is not None]
        values = [statistics.fmean(known) if r[i] is None else r[i] for r in rows]
        groups = [[v for r, v in zip(rows, values) if (r[0] in treated) == side] for side in (True, False)]
        total += ((statistics.fmean(groups[0]) - statistics.fmean(groups[1])) / statistics.pstdev(values)) ** 2
    return total


def test_balanced_draw_is_among_the_best_of_all_draws(spark):
    fares = [5, 9, 4, None, 7, 1, 30, 8, 6, 2, 11]
    rows = [(f"s{i}", "A" if i < 6 else None, None if f is None else float(f), i * i % 7, 3.0, None) for i, f in enumerate(fares)]
    measures = ["fare", "routes", "same", "unknown"]
    marked = draw_balanced(spark.createDataFrame(rows, UNITS), ["strata"], ["code"], measures).collect()
    treated = {r.code for r in marked if r._treated}
    assert len(treated & {f"s{i}" for i in range(6)}) == 3 and len(treated) in (5, 6)
    assert marked[0].imbalance == pytest.approx(_imbalance(rows, treated), abs=1e-7)
    every = [
        _imbalance(rows, {*a, *b}) for a in itertools.combinations([r[0] for r in rows[:6]], 3)
        for n in (2, 3) for b in itertools.combinations([r[0] for r in rows[6:]], n)
    ]
    assert sum(x < marked[0].imbalance - 1e-6 for x in every) <= 0.02 * len(every)
    again = draw_balanced(spark.createDataFrame(rows[::-1], UNITS).repartition(3), ["strata"], ["code"], measures).collect()
    assert {r.code for r in again if r._treated} == treated


def test_balanced_draw_of_none_and_of_one_unit(spark):
    for rows in ([], [("s", "A", 1.0, 1, 1.0, None)]):
        got = draw_balanced(spark.createDataFrame(rows, UNITS), ["strata"], ["code"], ["fare"], draws=5).collect()
        assert [r.imbalance for r in got] == [None] * len(rows)


def test_balanced_draw_of_the_roster(spark):
    got = balanced_treatment_draw(spark, data_dir("sf0.01")).collect()
    plain = randomise_from_roster(spark, data_dir("sf0.01")).collect()
    assert sorted(r.branch_code for r in got) == sorted(r.branch_code for r in plain)
    sizes = {}
    for r in got:
        sizes.setdefault(r.strata, []).append(r.group == "Treatment")
    assert all(abs(2 * sum(s) - len(s)) <= 1 for s in sizes.values())


OPTIONS = "route string, ratio double, payment_value double, saved_minutes double"


@pytest.mark.parametrize("budget", [-1, 0, 10, 23, 37, 60, 1000])
def test_choice_within_budget_against_every_choice(spark, budget):
    rows = [
        ("a", 0.4, 30.0, 9.0), ("a", 0.5, 10.0, 5.0), ("a", 0.6, 5.0, 1.0),
        ("b", 0.4, 20.0, 10.0), ("b", 0.5, 10.0, 5.0), ("b", 0.6, 0.0, 1.0),
        ("c", 0.4, 7.0, 3.0), ("c", 0.5, 7.0, 4.0), ("c", 0.6, -5.0, 30.0),
        ("d", 0.4, None, 8.0), ("d", 0.5, 3.0, None), (None, 0.4, 25.0, 12.0),
    ]
    got = choose_within_budget(spark.createDataFrame(rows, OPTIONS).repartition(4), "route", budget).collect()
    assert sorted(str(r.route) for r in got) == ["None", "a", "b", "c", "d"]
    offers = {}
    for route, ratio, payment, saved in rows:
        offers.setdefault(route, {(None, 0.0, 0.0)})
        if None not in (payment, saved) and payment >= 0:
            offers[route].add((ratio, payment, saved))
    assert all((r.ratio, r.payment_value, r.saved_minutes) in offers[r.route] for r in got)
    assert sum(r.payment_value for r in got) <= max(budget, 0)
    best = max(sum(o[2] for o in way) for way in itertools.product(*offers.values()) if sum(o[1] for o in way) <= max(budget, 0))
    assert sum(r.saved_minutes for r in got) + 12.0 >= best
    if budget == 1000:
        assert sum(r.saved_minutes for r in got) == best


def test_targets_of_a_round_keep_to_the_budget(spark):
    folder = data_dir("sf0.01")
    costs = {(r.route_code_2, r.ratio): r.payment_value for r in round_cost_by_settings(spark, folder).collect() if r.capacity == 14}
    usual = [v for (_, ratio), v in costs.items() if ratio == 0.5 and v is not None and v >= 0]
    got = targets_within_budget(spark, folder).collect()
    assert sorted(r.route_code_2 for r in got) == sorted({code for code, _ in costs})
    assert 0 < sum(r.payment_value for r in got) <= sum(usual) / 2
    assert all(r.ratio is None or r.payment_value == costs[r.route_code_2, r.ratio] for r in got)
    assert all(r.payment_value == 0 for r in targets_within_budget(spark, folder, budget=0).collect())


def test_ranking_whole_strata_treats_the_same_units(spark):
    rows = [(f"s{i}", None if i % 7 == 0 else str(i % 40)) for i in range(500)]
    units = spark.createDataFrame(rows, "code string, strata string")
    treated = [{r.code for r in draw(units, ["strata"], ["code"], 5).collect() if r._treated} for draw in (draw_half, rank_half)]
    assert treated[0] == treated[1] and 230 < len(treated[0]) < 270


def test_draws_are_scored_without_a_join(spark, capsys):
    units = spark.createDataFrame([("s", "A")], "code string, strata string")
    rank_half(units, ["strata"], ["code"]).explain()
    assert "Join" not in capsys.readouterr().out

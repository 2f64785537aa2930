"""Effect of the experiment, settings of a round and text exports."""

import glob
import itertools
import os
import statistics

import pytest

from headwaylab.operators import effects
from headwaylab.operators.payments import Terms
from headwaylab.queries import payments
from headwaylab.queries.effects import arm_headway_comparison, headway_effect_test
from headwaylab.queries.randomisation import randomise_from_roster
from tests.compare import assert_same_rows
from tests.conftest import data_dir

STAGE = "branch_code string, strata string, `group` string, value double"


def _rows(values, treated, stratum):
    return [(f"{stratum}{i}", stratum, "Treatment" if i in treated else "Control", float(v))
            for i, v in enumerate(values)]


def _every_way(strata):
    """Effect of every relabelling that keeps each stratum's number of treated stages."""
    n = sum(len(values) for values, _ in strata)
    for ways in itertools.product(*[itertools.combinations(range(len(v)), len(t)) for v, t in strata]):
        total = 0.0
        for (values, _), chosen in zip(strata, ways):
            t = [v for i, v in enumerate(values) if i in chosen]
            c = [v for i, v in enumerate(values) if i not in chosen]
            total += len(values) * (sum(t) / len(t) - sum(c) / len(c))
        yield total / n


def test_effect_test_against_every_relabelling(spark):
    first, second = ([5, 7, 9, 12, 4, 6], {0, 4, 5}), ([20, 11, 13, 13], {1, 2})
    rows = _rows(*first, "A") + _rows(*second, None)
    alone = _rows([100, 90], {0, 1}, "B")  # no control stage: does not count
    got = effects.effect_test(spark.createDataFrame(rows + alone, STAGE)).first()
    strata = [first, second]
    observed = sum(
        len(v) * (sum(v[i] for i in t) / len(t) - sum(x for i, x in enumerate(v) if i not in t) / (len(v) - len(t)))
        for v, t in strata
    ) / 10
    ways = list(_every_way(strata))
    share = sum(abs(e) >= abs(observed) - 1e-9 for e in ways) / len(ways)
    assert (got.stages, got.treated_stages) == (10, 5)
    assert got.effect == pytest.approx(observed)
    assert got.p_value == pytest.approx(share, abs=0.02)
    again = effects.effect_test(spark.createDataFrame((rows + alone)[::-1], STAGE).repartition(5)).first()
    assert again.p_value == got.p_value


def test_effect_test_without_comparable_strata(spark):
    rows = spark.createDataFrame(_rows([1, 2], {0, 1}, "A"), STAGE)
    assert tuple(effects.effect_test(rows).first()) == (0, 0, None, None)


def test_effect_of_the_published_groups(spark):
    strata = [r for r in arm_headway_comparison(spark, data_dir("sf0.01")).collect() if r.difference is not None]
    got = headway_effect_test(spark, data_dir("sf0.01")).first()
    sizes = [r.treated_stages + r.control_stages for r in strata]
    assert got.stages == sum(sizes)
    if strata:
        assert got.effect == pytest.approx(sum(n * r.difference for n, r in zip(sizes, strata)) / sum(sizes))


def test_balance_has_every_measure_without_stages(spark):
    none = spark.createDataFrame([], "`group` string, fare double, routes long")
    rows = [tuple(r) for r in effects.arm_balance(none, ["fare", "routes"]).collect()]
    assert rows == [("fare", 0, 0, None, None, None), ("routes", 0, 0, None, None, None)]


def test_terms_reach_the_written_tables(spark):
    folder = data_dir("sf0.01")
    larger = Terms(ratio=0.4, capacity=20)
    written = payments.payment_schedule_single_sheet(spark, folder, terms=larger)
    compared = payments.round_cost_by_settings(spark, folder, [larger, larger])
    columns = ["route_code_2", "paid_seats", "payment_value"]
    assert_same_rows(compared.select(*columns).collect(), written.select(*columns).distinct().collect())


def test_restriction_reaches_the_payments(spark):
    folder = data_dir("sf0.01")
    whole = payments.route_hourly_single_sheet(spark, folder)
    stage = whole.groupBy("stage").agg({"route_code": "min", "*": "count"}).orderBy("count(1)", ascending=False).first()
    limited = payments.payment_schedule_single_sheet(spark, folder, [(stage["stage"], stage["min(route_code)"])])
    assert 0 < limited.count() < payments.payment_schedule_single_sheet(spark, folder).count()


def test_relabellings_of_a_stratum_of_several_blocks(spark, capsys):
    """Made-up values with a known spread; the share follows the normal distribution closely."""
    n = effects.BLOCK_STAGES * 5 // 2
    rows = [(f"s{i}", "A", "Treatment" if i % 2 else "Control", i * 7919 % n / n + (i % 2) * 0.02) for i in range(n)]
    tested = effects.effect_test(spark.createDataFrame(rows, STAGE))
    got = tested.first()
    values = [r[3] for r in rows]
    error = 2 * statistics.stdev(values) / n ** 0.5
    assert got.p_value == pytest.approx(2 * (1 - statistics.NormalDist().cdf(abs(got.effect) / error)), abs=0.02)
    tested.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Window [" in line and "_draw" in line]

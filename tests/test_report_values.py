"""Reports on scored rows, against values worked out by hand."""

from __future__ import annotations

import pytest

from paidlens.functions.money import money_sum
from paidlens.operators import evaluation, explain
from paidlens.operators.models import LABEL
from paidlens.plans.modeling import lowest_rows

SCORED = [
    (2021, 1, 10.0, 3.0, 4.0),
    (2021, 1, 30.0, 5.0, 6.0),
    (2021, 2, -5.0, 0.0, 1.0),
    (2022, 1, None, None, 2.0),
    (None, None, 7.25, 2.0, 1.0),
]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORED, f"year int, month int, total_paid double, {LABEL} double, prediction double")


def _by(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_monthly_fit_and_error(scored):
    assert _by(evaluation.monthly_fit_report(scored), "year", "month") == {
        (2021, 1): (4.0, 5.0), (2021, 2): (0.0, 1.0), (2022, 1): (None, 2.0), (None, None): (2.0, 1.0)
    }
    errors = {k: v[2] for k, v in _by(evaluation.monthly_error_pct(scored), "year", "month").items()}
    assert errors == {(2021, 1): 25.0, (2021, 2): None, (2022, 1): None, (None, None): -50.0}


def test_monthly_paid_vs_predicted(scored):
    assert _by(evaluation.monthly_paid_vs_predicted(scored), "year", "month") == {
        (2021, 1): (20.0, 5.0, 2), (2021, 2): (-5.0, 1.0, 1), (2022, 1): (None, 2.0, 1), (None, None): (7.25, 1.0, 1)
    }


def test_seasonal_cycle_pools_years(scored):
    assert _by(evaluation.seasonal_cycle(scored), "month") == {(1,): (20.0, 4.0, 3), (2,): (-5.0, 0.0, 1), (None,): (7.25, 2.0, 1)}


def test_training_cost_carries_notes(spark):
    metrics = spark.createDataFrame([("GBT", 9, 0.5, 0.9), ("LR", 9, 1.5, 0.4)], "model string, n long, rmse double, r2 double")
    table = explain.training_cost(spark, {"GBT": 2.5, "LR": 1.0}, metrics, {"GBT": "best"})
    assert _by(table, "model") == {("GBT",): (2.5, 0.5, 0.9, "best"), ("LR",): (1.0, 1.5, 0.4, "")}


def test_amounts_finer_than_a_cent_are_not_rounded_away(spark):
    amounts = spark.createDataFrame([(0.07,), (-1234567.89,), (None,), (9e9 + 0.01,)], "paid double")
    assert amounts.select(money_sum("paid")).first()[0] == 8998765432.19
    finer = spark.createDataFrame([(10.005,), (0.1,), (-0.0001,)], "paid double")
    assert finer.select(money_sum("paid")).first()[0] == 10.1049


@pytest.mark.parametrize("odd", ["NaN", "Infinity", "-Infinity"])
def test_amounts_that_are_no_numbers_are_named(spark, odd):
    with pytest.raises(Exception, match=f"not a number of dollars: {odd}"):
        spark.createDataFrame([(1.0,), (float(odd),)], "paid double").select(money_sum("paid")).collect()


@pytest.mark.parametrize("n", [0, 1, 7, 50, 99, 500])
def test_lowest_rows_equal_a_full_sort(spark, n):
    rows = [((i * 37 % 50) / 1000, str(i)) for i in range(100)]
    got = lowest_rows(spark.createDataFrame(rows, "u double, key string"), "u", ["key"], n, ranges=200)
    assert sorted(map(tuple, got.collect())) == sorted(rows)[:n]

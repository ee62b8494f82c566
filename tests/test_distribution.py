"""Quantiles: the parallel exact method at several slice counts, and the sketch's rank error."""

from __future__ import annotations

import math

import pytest

from paidlens.operators.distribution import (
    PAID_QUANTILES_BY_YEAR_SQL,
    approx_paid_quantiles_by_year,
    paid_quantiles_by_year,
)
from paidlens.sources.spending import read_spending

from .conftest import assert_matches_sql, duck_for


@pytest.mark.parametrize("partitions", [1, 3, 64])
def test_exact_quantiles_any_slicing(spark, odd_dir, partitions):
    df = paid_quantiles_by_year(read_spending(spark, odd_dir), partitions=partitions)
    assert_matches_sql(df, odd_dir, PAID_QUANTILES_BY_YEAR_SQL)


def test_exact_quantiles_small_example(spark):
    rows = [(f"{2020}-01", float(v)) for v in [5, 1, 2, 2, 3, 4, 10, 7, 8, 9]] + [("2021-01", -1.0), ("n/a", 3.0)]
    df = spark.createDataFrame(rows, "claim_from_month string, total_paid double")
    got = {r["year"]: r for r in paid_quantiles_by_year(df, partitions=4).collect()}
    assert set(got) == {2020, 2021}
    assert (got[2020]["n"], got[2020]["p50"], got[2020]["p90"], got[2020]["p99"]) == (10, 4.0, 9.0, 10.0)
    assert (got[2021]["p50"], got[2021]["p99"]) == (-1.0, -1.0)


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    approx = {r["year"]: r for r in approx_paid_quantiles_by_year(read_spending(spark, medium_dir)).collect()}
    con = duck_for(medium_dir)
    for year, r in approx.items():
        vals = sorted(v for (v,) in con.execute(
            "SELECT total_paid FROM provider_spending WHERE TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) = ? "
            "AND total_paid IS NOT NULL", [year]).fetchall())
        n = len(vals)
        assert r["n"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n

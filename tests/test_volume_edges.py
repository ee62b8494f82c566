"""Anomaly flags, running totals and statistics on rows built by the tests."""

from __future__ import annotations

import pytest

from paidlens.operators.volume import cumulative_records, flag_high_volume, volume_stats


def _months(spark, counts):
    rows = [(2020 + i // 12, i % 12 + 1, n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "year int, month int, num_records long")


def test_only_the_spike_is_flagged(spark):
    df = _months(spark, [10] * 9 + [100])
    stats = volume_stats(df).first()
    assert stats["mean_records"] == pytest.approx(19.0)
    assert stats["stddev_records"] == pytest.approx(28.460499, abs=1e-6)
    flags = [r["is_anomaly"] for r in flag_high_volume(df).orderBy("year", "month").collect()]
    assert flags == [0] * 9 + [1]


@pytest.mark.parametrize("counts", [[7], [5, 5, 5, 5], [1, 2, 3, 4, 100]])
def test_single_equal_or_few_months_flag_nothing(spark, counts):
    flags = [r["is_anomaly"] for r in flag_high_volume(_months(spark, counts)).collect()]
    assert flags == [0] * len(counts)


def test_single_month_has_null_deviation(spark):
    assert volume_stats(_months(spark, [7])).first()["stddev_records"] is None


def test_cumulative_crosses_years_and_skips_absent_months(spark):
    df = spark.createDataFrame([(2020, 11, 3), (2020, 12, 4), (2021, 2, 5)], "year int, month int, num_records long")
    got = [(r["year"], r["month"], r["cumulative_records"]) for r in
           cumulative_records(df).orderBy("year", "month").collect()]
    assert got == [(2020, 11, 3), (2020, 12, 7), (2021, 2, 12)]


def test_cumulative_puts_null_period_first(spark):
    df = spark.createDataFrame([(2020, 1, 3), (None, None, 2)], "year int, month int, num_records long")
    got = {(r["year"], r["month"]): r["cumulative_records"] for r in cumulative_records(df).collect()}
    assert got == {(None, None): 2, (2020, 1): 5}

"""Keyed sampling is layout-independent; native sampling stays within its bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paidlens.operators.sampling import keyed_sample, keyed_split, native_sample, ordered_preview
from paidlens.sources.spending import read_spending

from .conftest import rows_of


def test_keyed_sample_ignores_partitioning(spark, medium_dir):
    df = read_spending(spark, medium_dir)
    a = keyed_split(keyed_sample(df.repartition(3)))
    b = keyed_split(keyed_sample(df.repartition(17, "claim_from_month")))
    assert rows_of(a) == rows_of(b)


def test_equal_keys_share_fate(spark, medium_dir):
    df = keyed_split(keyed_sample(read_spending(spark, medium_dir), fraction=0.5))
    keys = ["billing_provider_npi_num", "hcpcs_code", "claim_from_month"]
    assert df.groupBy(*keys).agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def test_native_sample_within_four_deviations(spark, medium_dir):
    df = read_spending(spark, medium_dir)
    n = df.count()
    k = native_sample(df).count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.0475 * n)


def test_ordered_preview_takes_first_rows_nulls_first(spark):
    # Rows made up for the test.
    rows = [("2", "A", "2020-01", 1, 1, 1.0), ("1", None, "2020-01", 1, 1, 1.0), ("1", "A", "2020-01", 1, 1, None),
            ("1", "A", "2020-01", 1, 1, 2.0), ("1", "A", "2020-01", 1, 1, 2.0), ("3", "B", "2020-01", 1, 1, 1.0)]
    df = spark.createDataFrame(rows, "billing_provider_npi_num string, hcpcs_code string, claim_from_month string, "
                                     "total_unique_beneficiaries long, total_claims long, total_paid double")
    got = [(r["pos"], r["billing_provider_npi_num"], r["hcpcs_code"], r["total_paid"])
           for r in ordered_preview(df, 5).orderBy("pos").collect()]
    assert got == [(1, "1", None, 1.0), (2, "1", "A", None), (3, "1", "A", 2.0), (4, "1", "A", 2.0), (5, "2", "A", 1.0)]


def test_native_sample_keeps_three_to_seven_percent_per_large_year(spark, medium_dir):
    from paidlens.functions import claim_year

    df = read_spending(spark, medium_dir).withColumn("year", claim_year())
    full = {r["year"]: r["count"] for r in df.groupBy("year").count().collect()}
    kept = {r["year"]: r["count"] for r in native_sample(df).groupBy("year").count().collect()}
    for year, n in full.items():
        if n >= 2000:
            assert 0.03 * n <= kept.get(year, 0) <= 0.07 * n


def test_approx_unique_providers_error(spark, medium_dir):
    from paidlens.operators.volume import approx_monthly_unique_providers, monthly_throughput

    df = read_spending(spark, medium_dir)
    exact = {(r["year"], r["month"]): r["unique_providers"] for r in monthly_throughput(df).collect()}
    approx = {(r["year"], r["month"]): (r["approx_unique_providers"], r["num_records"])
              for r in approx_monthly_unique_providers(df).collect()}
    assert set(exact) == set(approx)
    within_10 = 0
    for key, true in exact.items():
        est = approx[key][0]
        assert abs(est - true) <= 0.2 * true
        if true < 100:
            assert abs(est - true) <= 0.05 * true
        within_10 += abs(est - true) <= 0.1 * true
    assert within_10 >= 0.9 * len(exact)


def test_generic_sample_and_split_helpers(spark, medium_dir):
    from paidlens.operators.sampling import sample_rows, sort_by_period, take_rows, train_test_split

    df = read_spending(spark, medium_dir)
    keys = ["billing_provider_npi_num", "hcpcs_code", "claim_from_month"]
    s = sample_rows(df, 0.05, keys=keys)
    train, test = train_test_split(s, keys=keys)
    assert train.count() + test.count() == s.count()
    assert train.join(test, keys, "left_semi").count() == 0
    native_train, native_test = train_test_split(df)
    assert native_train.count() + native_test.count() == df.count()
    assert take_rows(df, 7, ["billing_provider_npi_num"]).count() == 7
    periods = spark.createDataFrame([(2021, 1), (None, None), (2020, 5)], "year int, month int")
    assert [r["year"] for r in sort_by_period(periods).collect()] == [None, 2020, 2021]

"""Column expressions: period parsing, guarded ratios, target, codes and keyed hashing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paidlens.functions import clean_code, keyed_unit, utc_day_start
from paidlens.functions.keyed_hash import keyed_unit_sql
from paidlens.operators.features import add_spending_features

from .conftest import duck_for

# Payment rows made up for the test, one per edge case.
EDGE_ROWS = [
    # case, claim_month, beneficiaries, claims, paid
    ("ordinary", "2020-03", 4, 10, 200.0),
    ("no claims", "2020-04", 2, 0, 50.0),
    ("no beneficiaries", "2020-05", 0, 5, 50.0),
    ("reversal", "2021-01", 2, 4, -80.0),
    ("null payment", "2021-02", 2, 4, None),
    ("null counts", "2021-03", None, None, 9.0),
    ("full date", "2021-12-15", 1, 1, 0.0),
    ("month 13", "2020-13", 1, 1, 0.0),
    ("compact", "202103", 1, 1, 1.0),
    ("text", "n/a", 1, 1, 1.0),
    ("unknown", "UNKNOWN", 1, 1, 1.0),
    ("empty", "", 1, 1, 1.0),
    ("missing", None, 1, 1, 1.0),
]

EXPECTED = {
    # case: year, month, paid_per_claim, paid_per_beneficiary, target, log target
    "ordinary": (2020, 3, 20.0, 50.0, 200.0, 5.303305),
    "no claims": (2020, 4, 0.0, 25.0, 50.0, 3.931826),
    "no beneficiaries": (2020, 5, 10.0, 0.0, 50.0, 3.931826),
    "reversal": (2021, 1, -20.0, -40.0, 0.0, 0.0),
    "null payment": (2021, 2, None, None, None, None),
    "null counts": (2021, 3, 0.0, 0.0, 9.0, 2.302585),
    "full date": (2021, 12, 0.0, 0.0, 0.0, 0.0),
    "month 13": (2020, 13, 0.0, 0.0, 0.0, 0.0),
    "compact": (2021, 3, 1.0, 1.0, 1.0, math.log(2)),
    "text": (None, None, 1.0, 1.0, 1.0, math.log(2)),
    "unknown": (None, None, 1.0, 1.0, 1.0, math.log(2)),
    "empty": (None, None, 1.0, 1.0, 1.0, math.log(2)),
    "missing": (None, None, 1.0, 1.0, 1.0, math.log(2)),
}


def _round(v):
    return None if v is None else round(v, 6)


def test_spending_features_edge_rows(spark):
    df = spark.createDataFrame(
        EDGE_ROWS,
        "case string, claim_from_month string, total_unique_beneficiaries long, total_claims long, total_paid double",
    )
    out = add_spending_features(df).collect()
    assert len(out) == len(EDGE_ROWS)
    for r in out:
        want = EXPECTED[r["case"]]
        got = (r["year"], r["month"], r["paid_per_claim"], r["paid_per_beneficiary"], r["total_paid_target"],
               r["log_total_paid_target"])
        assert got[:2] == want[:2], r["case"]
        assert [_round(x) for x in got[2:]] == [_round(x) for x in want[2:]], r["case"]


def test_clean_code(spark):
    df = spark.createDataFrame([(" a6097 ",), ("A6097",), ("   ",), (None,)], "c string")
    got = [r[0] for r in df.select(clean_code("c")).collect()]
    assert got == ["A6097", "A6097", None, None]


def test_keyed_unit_matches_duckdb(spark, small_dir):
    keys = ["billing_provider_npi_num", "hcpcs_code", "claim_from_month"]
    df = spark.read.parquet(f"{small_dir}/provider_spending.parquet")
    got = sorted(round(r[0], 12) for r in df.select(keyed_unit(keys, "sample")).collect())
    sql = f"SELECT {keyed_unit_sql(keys, 'sample')} FROM provider_spending"
    want = sorted(round(r[0], 12) for r in duck_for(small_dir).execute(sql).fetchall())
    assert got == want
    assert all(0.0 <= v < 1.0 for v in got)


def test_keyed_unit_treats_null_as_empty(spark):
    df = spark.createDataFrame([("1", None, "2020-01"), ("1", "", "2020-01")], "a string, b string, c string")
    a, b = [r[0] for r in df.select(keyed_unit(["a", "b", "c"], "s")).collect()]
    assert a == b


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_utc_day_start_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(1_700_000_000_000_000,)], "us long").select(F.timestamp_micros("us").alias("t"))
        got = df.select(F.unix_micros(utc_day_start("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == (1_700_000_000_000_000 // 86_400_000_000) * 86_400_000_000


def test_strict_parsing_fails_on_text(spark):
    from paidlens.operators.features import parse_period

    good = spark.createDataFrame([("2021-03",), (None,)], "claim_from_month string")
    assert [(r["year"], r["month"]) for r in parse_period(good, strict=True).collect()] == [(2021, 3), (None, None)]
    bad = spark.createDataFrame([("2021-03",), ("n/a",)], "claim_from_month string")
    with pytest.raises(Exception, match="not a whole number"):
        parse_period(bad, strict=True).collect()
    assert [r["year"] for r in parse_period(bad).collect()] == [2021, None]


def test_money_sums_are_exact_and_order_free(spark):
    from paidlens.functions.money import money_avg, money_sum

    # Amounts made up for the test: many small cents that float addition would blur.
    rows = [(0.1,)] * 1000 + [(0.2,)] * 1000 + [(-0.3,)] * 1000 + [(684025436.95,)] + [(None,)]
    df = spark.createDataFrame(rows, "paid double")
    a = df.repartition(7).agg(money_sum("paid"), money_avg("paid")).first()
    b = df.repartition(3).orderBy("paid").agg(money_sum("paid"), money_avg("paid")).first()
    assert a[0] == b[0] == 684025436.95
    assert a[1] == b[1] == 684025436.95 / 3001
    assert spark.createDataFrame([(None,)], "paid double").agg(money_sum("paid"), money_avg("paid")).first() == (
        None, None)

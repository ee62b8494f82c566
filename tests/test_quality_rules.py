"""Latest-row and corrections tie rules, validation order, on rows built by the tests."""

from __future__ import annotations

from datetime import datetime

from paidlens.operators.quality import apply_corrections, latest_row_per_key, validate_and_quarantine

SPENDING = ("billing_provider_npi_num string, servicing_provider_npi_num string, hcpcs_code string, "
            "claim_from_month string, total_unique_beneficiaries long, total_claims long, total_paid double, "
            "loaded_at timestamp")
CORRECTIONS = ("correction_id long, billing_provider_npi_num string, servicing_provider_npi_num string, "
               "hcpcs_code string, claim_from_month string, action string, total_unique_beneficiaries long, "
               "total_claims long, total_paid double, reason string, corrected_at timestamp")
T1, T2, T3 = datetime(2021, 1, 1), datetime(2021, 2, 1), datetime(2021, 3, 1)


def test_latest_row_prefers_later_load_then_larger_values(spark):
    # Provider numbers and amounts are made up for the test.
    rows = [
        ("1", None, "a1 ", "2020-01", 1, 1, 10.0, T1),
        ("1", None, "A1", "2020-01-05", 1, 1, 5.0, T2),      # same key after cleaning, later: wins
        ("2", "9", "B2", "2020-02", 1, 2, 7.0, T1),
        ("2", "9", "B2", "2020-02", 1, 3, 7.0, T1),          # tie on time and paid: more claims wins
        ("3", "9", "C3", "2020-03", 1, 1, None, T1),
        ("3", "9", "C3", "2020-03", 1, 1, 1.0, T1),          # NULL paid ranks lowest
        ("3", "9", "C3", "2020-03", 1, 1, 1.0, T1),          # exact repeat collapses
    ]
    out = {r["billing_provider_npi_num"]: r for r in latest_row_per_key(spark.createDataFrame(rows, SPENDING)).collect()}
    assert len(out) == 3
    assert out["1"]["total_paid"] == 5.0 and out["1"]["hcpcs_code"] == "A1" and out["1"]["month"] == 1
    assert out["2"]["total_claims"] == 3
    assert out["3"]["total_paid"] == 1.0


def test_corrections_rules(spark):
    # Spending rows and corrections made up for the test.
    spending = spark.createDataFrame(
        [
            ("1", None, "A1", "2020-01", 1, 1, 10.0, T2),  # corrected later by an upsert
            ("2", None, "B2", "2020-02", 1, 1, 20.0, T2),  # deleted later
            ("3", None, "C3", "2020-03", 1, 1, 30.0, T3),  # correction is older: feed row stays
            ("4", None, "D4", "2020-04", 1, 1, 40.0, T2),  # correction at the same instant wins
        ],
        SPENDING,
    )
    corrections = spark.createDataFrame(
        [
            (1, "1", None, "A1", "2020-01", "upsert", None, 2, 11.0, None, T3),
            (2, "2", None, "B2", "2020-02", "delete", None, None, None, "dup", T3),
            (3, "3", None, "C3", "2020-03", "upsert", 1, 1, 99.0, None, T1),
            (4, "4", None, "D4", "2020-04", "upsert", 1, 1, 41.0, None, T2),
            (5, "5", None, "E5", "2020-05", "upsert", 1, 1, 50.0, None, T1),  # new key inserted
            (7, "5", None, "E5", "2020-05", "upsert", 1, 1, 52.0, None, T2),  # same instant: larger id wins
            (6, "5", None, "E5", "2020-05", "upsert", 1, 1, 51.0, None, T2),
        ],
        CORRECTIONS,
    )
    merged = {r["billing_provider_npi_num"]: r for r in
              apply_corrections(latest_row_per_key(spending), corrections).collect()}
    assert set(merged) == {"1", "3", "4", "5"}
    assert (merged["1"]["total_paid"], merged["1"]["total_unique_beneficiaries"], merged["1"]["source"]) == (
        11.0, None, "correction")
    assert merged["1"]["updated_at"] == T3
    assert (merged["3"]["total_paid"], merged["3"]["source"]) == (30.0, "feed")
    assert merged["4"]["total_paid"] == 41.0
    assert merged["5"]["total_paid"] == 52.0


def test_validation_reason_order(spark):
    # Rows made up for the test, one per rule.
    rows = [
        ("1", None, None, "2020-13", 1, 1, None, T1),   # bad month first
        ("1", None, "  ", "2020-12", 1, 1, None, T1),   # then missing code
        ("1", None, "A1", "2020-12", 1, 1, None, T1),   # then missing paid
        ("1", None, "A1", "2020-12", None, 0, -5.0, T1),  # suppressed, zero claims, negative: valid
    ]
    got = [(r["valid"], r["reason"]) for r in validate_and_quarantine(spark.createDataFrame(rows, SPENDING)).collect()]
    assert sorted(got, key=repr) == sorted(
        [(False, "bad_month"), (False, "missing_code"), (False, "missing_paid"), (True, None)], key=repr)

"""Small worked examples of the payment history, completion, driver, eligibility and code pair jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from paidlens.operators.code_pairs import codes_billed_together
from paidlens.operators.completion import payment_completion_estimate
from paidlens.operators.drivers import spending_change_drivers
from paidlens.operators.eligibility import payment_eligibility_audit
from paidlens.operators.history import spending_history
from paidlens.sources.spending import CORRECTIONS_SCHEMA, SPENDING_SCHEMA


def at(year, month, day=1):
    return datetime(year, month, day, tzinfo=timezone.utc)


def spend(spark, *rows):
    """Rows of (provider, code, claim month, claims, paid, loaded at)."""
    full = [(p, None, code, month, None, claims, paid, loaded) for p, code, month, claims, paid, loaded in rows]
    return spark.createDataFrame(full, SPENDING_SCHEMA)


def test_history_of_a_restated_corrected_and_deleted_key(spark):
    feed = spend(
        spark, ("p", " a1", "2021-01", 1, 5.0, at(2021, 2)), ("p", "A1", "2021-01", 1, 9.0, at(2021, 2)),
        ("p", "A1", "2021-01", 1, 7.0, at(2021, 3)),
    )
    fixes = [
        (1, "p", None, "A1", "2021-01", "upsert", None, 2, 8.0, None, at(2021, 3)),
        (2, "p", None, "A1", "2021-01", "delete", None, None, None, None, at(2021, 5)),
        (3, "p", None, "A1", "2021-01", "upsert", None, 3, 1.0, None, at(2021, 6)),
    ]
    rows = spending_history(feed, spark.createDataFrame(fixes, CORRECTIONS_SCHEMA)).orderBy("valid_from").collect()
    assert [(r["total_paid"], r["source"]) for r in rows] == [(9.0, "feed"), (8.0, "correction"), (1.0, "correction")]
    assert [r["valid_to"] and r["valid_to"].month for r in rows] == [3, 5, None]


def test_completion_factors(spark):
    # October pays 100, then doubles, then stays; November pays 50, then grows by half; December pays 10.
    rows = spend(
        spark,
        ("p", "A", "2024-10", 1, 100.0, at(2024, 10, 9)), ("p", "A", "2024-10", 1, 100.0, at(2024, 11, 9)),
        ("p", "A", "2024-11", 1, 50.0, at(2024, 11, 9)), ("p", "A", "2024-11", 1, 25.0, at(2024, 12, 9)),
        ("p", "A", "2024-12", 1, 10.0, at(2024, 12, 9)), ("p", "A", "2024-12", 1, 4.0, at(2025, 3, 9)),
        ("p", "A", "2025-01", 1, 4.0, at(2025, 3, 9)), ("p", "A", "n/a", 1, 4.0, at(2025, 3, 9)),
    )
    got = {r["month"]: r for r in payment_completion_estimate(rows).collect()}
    assert {m: (r["age"], r["paid_to_date"], r["paid_final"]) for m, r in got.items()} == {
        10: (2, 200.0, 200.0), 11: (1, 75.0, 75.0), 12: (0, 10.0, 14.0)
    }
    assert got[10]["estimated_paid"] == 200.0 and got[11]["estimated_paid"] == 75.0
    assert got[12]["estimated_paid"] == pytest.approx(10 * 275 / 150)


def test_completion_is_unknown_where_nothing_had_been_paid(spark):
    rows = spend(spark, ("p", "A", "2024-11", 1, 5.0, at(2024, 12, 9)), ("p", "A", "2024-12", 1, 9.0, at(2024, 12, 9)))
    assert {r["month"]: r["estimated_paid"] for r in payment_completion_estimate(rows).collect()} == {11: 5.0, 12: None}
    assert payment_completion_estimate(rows.limit(0)).collect() == []


def test_change_drivers_add_up(spark):
    loaded = at(2022, 2)
    rows = spend(
        spark, ("p", "A", "2020-01", 10, 100.0, loaded), ("p", "a ", "2021-01", 12, 180.0, loaded),
        ("p", "B", "2020-01", 1, 40.0, loaded), ("p", "C", "2021-01", 1, 7.0, loaded), ("p", None, "2021-05", 1, 3.0, loaded),
    )
    codes = spark.createDataFrame([("A", "x"), ("B", "x"), ("C", "y")], "hcpcs_code string, category string")
    got = {(r["category"], r["year"]): tuple(r)[2:] for r in spending_change_drivers(rows, codes).collect()}
    assert got == {
        ("x", 2021): (140.0, 180.0, 20.0, 60.0, -40.0), ("y", 2021): (0.0, 7.0, 0.0, 0.0, 7.0), (None, 2021): (0.0, 3.0, 0.0, 0.0, 3.0)
    }


def test_eligibility_spares_dates_within_the_month(spark):
    loaded = at(2022, 2)
    rows = spend(spark, *[("p", " a", f"2021-0{m}", 1, 10.0, loaded) for m in (1, 2, 3, 4)], ("q", None, "2021-01", 1, 1.0, loaded))
    providers = spark.createDataFrame([("p", date(2021, 2, 28)), ("q", None)], "npi string, enrolled_on date")
    codes = spark.createDataFrame(
        [("A", date(2021, 3, 1), date(2021, 3, 31))], "hcpcs_code string, effective_from date, terminated_on date"
    )
    got = {tuple(r) for r in payment_eligibility_audit(rows, providers, codes).collect()}
    assert got == {
        ("provider_not_enrolled", "p", "A", 1, 10.0, "2021-01", "2021-01"),
        ("code_not_effective", "p", "A", 2, 20.0, "2021-01", "2021-02"),
        ("code_terminated", "p", "A", 1, 10.0, "2021-04", "2021-04"),
    }


def test_code_pairs_count_months_once(spark):
    loaded = at(2022, 2)
    rows = spend(
        spark, ("p", "A", "2021-01", 1, 1.0, loaded), ("p", "a ", "2021-01", 1, 1.0, loaded), ("p", "B", "2021-01", 1, 1.0, loaded),
        ("q", "A", "2021-01", 1, 1.0, loaded), ("q", "C", "2021-02", 1, 1.0, loaded), ("q", " ", "2021-03", 1, 1.0, loaded),
    )
    assert [tuple(r) for r in codes_billed_together(rows).collect()] == [("A", "B", 2, 1, 1, 1.5)]

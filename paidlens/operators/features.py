"""Claim periods and per-row model features of spending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paidlens.functions.features import clamp_at_zero, guarded_ratio, log_target
from paidlens.functions.periods import claim_month, claim_year

# DuckDB expressions for the same period parsing, used by oracle queries.
YEAR_SQL = "TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER)"
MONTH_SQL = "TRY_CAST(substring(claim_from_month, 6, 2) AS INTEGER)"

NUMERIC_FEATURES = [
    "year",
    "month",
    "total_unique_beneficiaries",
    "total_claims",
    "paid_per_claim",
    "paid_per_beneficiary",
]


def parse_period(df: DataFrame, month_col: str = "claim_from_month", strict: bool = False) -> DataFrame:
    """Add integer ``year`` and ``month`` parsed from the claim month text.

    Lenient by default (unparseable text gives NULL); ``strict`` fails the
    job on the first unparseable value.
    """
    return df.withColumns({"year": claim_year(month_col, strict), "month": claim_month(month_col, strict)})


def claim_period_parse(spending: DataFrame) -> DataFrame:
    """Key columns and the claim month text of each row with its parsed year and month."""
    return parse_period(spending).select(
        "billing_provider_npi_num", "hcpcs_code", "claim_from_month", "year", "month"
    )


CLAIM_PERIOD_PARSE_SQL = f"""
SELECT billing_provider_npi_num, hcpcs_code, claim_from_month,
       {YEAR_SQL} AS year, {MONTH_SQL} AS month
FROM provider_spending
"""


def add_spending_features(
    df: DataFrame,
    paid: str = "total_paid",
    claims: str = "total_claims",
    beneficiaries: str = "total_unique_beneficiaries",
) -> DataFrame:
    """Add ratio features, the clamped payment target and its log (the model label)."""
    out = df
    if "year" not in df.columns:
        out = parse_period(out)
    out = out.withColumns(
        {
            "paid_per_claim": guarded_ratio(paid, claims),
            "paid_per_beneficiary": guarded_ratio(paid, beneficiaries),
            "total_paid_target": clamp_at_zero(paid),
        }
    )
    return out.withColumn("log_total_paid_target", log_target("total_paid_target"))


def spending_features(spending: DataFrame) -> DataFrame:
    """Every spending row with its period, ratio features, target and label."""
    return add_spending_features(spending).select(
        "billing_provider_npi_num",
        "hcpcs_code",
        "claim_from_month",
        "year",
        "month",
        "total_unique_beneficiaries",
        "total_claims",
        "total_paid",
        "paid_per_claim",
        "paid_per_beneficiary",
        "total_paid_target",
        "log_total_paid_target",
    )


SPENDING_FEATURES_SQL = f"""
SELECT billing_provider_npi_num, hcpcs_code, claim_from_month,
       {YEAR_SQL} AS year, {MONTH_SQL} AS month,
       total_unique_beneficiaries, total_claims, total_paid,
       CASE WHEN total_claims > 0 THEN total_paid / total_claims ELSE 0.0 END AS paid_per_claim,
       CASE WHEN total_unique_beneficiaries > 0 THEN total_paid / total_unique_beneficiaries ELSE 0.0 END
           AS paid_per_beneficiary,
       CASE WHEN total_paid < 0 THEN 0.0 ELSE total_paid END AS total_paid_target,
       ln(1 + CASE WHEN total_paid < 0 THEN 0.0 ELSE total_paid END) AS log_total_paid_target
FROM provider_spending
"""

LOAD_SPENDING_TABLE_SQL = """
SELECT billing_provider_npi_num, hcpcs_code, claim_from_month, total_unique_beneficiaries, total_claims, total_paid
FROM provider_spending
"""

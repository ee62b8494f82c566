"""Payments for months in which provider or code were not eligible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import dollars, money_sum_sql, money_units
from paidlens.functions.periods import (
    claim_month,
    claim_year,
    clean_code,
    month_label,
    month_ordinal,
    month_start_epoch_days,
    valid_calendar_month,
)
from paidlens.operators.features import MONTH_SQL, YEAR_SQL
from paidlens.operators.joins import broadcast_if_small


def payment_eligibility_audit(spending: DataFrame, providers: DataFrame, codes: DataFrame) -> DataFrame:
    """Per finding, billing provider and code: rows, net payments, first and last claim month.

    Findings are a provider enrolled only after the claim month, a code valid
    only after it, and a code that ended before it. Dates within the month,
    missing dates and unknown providers or codes are no finding; a row with
    several findings counts in each. Spending is reduced to one row per
    provider, code and month before it meets the registry and the catalogue.
    """
    rows = spending.select(
        "billing_provider_npi_num", clean_code().alias("hcpcs_code"), claim_year().alias("year"), claim_month().alias("month"), "total_paid"
    ).where(valid_calendar_month())
    monthly = rows.groupBy("billing_provider_npi_num", "hcpcs_code", "year", "month").agg(
        F.count("*").alias("n"), F.sum(money_units("total_paid")).alias("paid")
    )
    enrolled = broadcast_if_small(providers.select(F.col("npi").alias("billing_provider_npi_num"), "enrolled_on"))
    valid = broadcast_if_small(codes.select("hcpcs_code", "effective_from", "terminated_on"))
    known = monthly.join(enrolled, "billing_provider_npi_num", "left").join(valid, "hcpcs_code", "left")
    start, end = month_start_epoch_days("year", "month"), month_start_epoch_days("year", "month", 1)
    findings = F.array(
        F.when(F.unix_date("enrolled_on") >= end, F.lit("provider_not_enrolled")),
        F.when(F.unix_date("effective_from") >= end, F.lit("code_not_effective")),
        F.when(F.unix_date("terminated_on") < start, F.lit("code_terminated")),
    )
    found = known.withColumn("at", month_ordinal()).withColumn("finding", F.explode(F.array_compact(findings)))
    return found.groupBy("finding", "billing_provider_npi_num", "hcpcs_code").agg(
        F.sum("n").alias("num_records"),
        dollars(F.sum("paid")).alias("total_paid"),
        month_label(F.min("at")).alias("first_month"),
        month_label(F.max("at")).alias("last_month"),
    )


PAYMENT_ELIGIBILITY_AUDIT_SQL = f"""
WITH r AS (
  SELECT billing_provider_npi_num, nullif(upper(trim(hcpcs_code)), '') AS hcpcs_code, total_paid,
         {YEAR_SQL} AS year, {MONTH_SQL} AS month FROM provider_spending
), m AS (SELECT *, make_date(year, month, 1) AS start FROM r WHERE year IS NOT NULL AND month BETWEEN 1 AND 12),
j AS (
  SELECT m.*, enrolled_on, effective_from, terminated_on FROM m
  LEFT JOIN providers ON npi = billing_provider_npi_num LEFT JOIN procedure_codes c ON c.hcpcs_code = m.hcpcs_code
), f AS (
  SELECT 'provider_not_enrolled' AS finding, * FROM j WHERE enrolled_on > last_day(start)
  UNION ALL SELECT 'code_not_effective', * FROM j WHERE effective_from > last_day(start)
  UNION ALL SELECT 'code_terminated', * FROM j WHERE terminated_on < start
)
SELECT finding, billing_provider_npi_num, hcpcs_code, count(*) AS num_records, {money_sum_sql("total_paid")} AS total_paid,
       strftime(min(start), '%Y-%m') AS first_month, strftime(max(start), '%Y-%m') AS last_month
FROM f GROUP BY 1, 2, 3
"""

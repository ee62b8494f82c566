"""Procedure codes that providers bill in the same month more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.periods import claim_month, claim_year, clean_code, valid_calendar_month
from paidlens.operators.features import MONTH_SQL, YEAR_SQL
from paidlens.operators.joins import broadcast_if_small
from paidlens.sources.storage import cut_lineage


def codes_billed_together(spending: DataFrame) -> DataFrame:
    """Per pair of codes that share a provider month: months with each, with both, and their lift.

    Lift compares the months with both codes to what independent billing
    would give. A provider month holds each code once, however many rows name
    it, so a provider's size does not matter: its pairs are bounded by the
    number of codes, and they are counted before they are moved.
    """
    month = ["billing_provider_npi_num", "year", "month"]
    rows = spending.select("billing_provider_npi_num", claim_year().alias("year"), claim_month().alias("month"), clean_code().alias("code"))
    billed = cut_lineage(rows.where(valid_calendar_month() & F.col("code").isNotNull()).distinct())
    all_months = billed.select(*month).distinct().count()
    per_code = cut_lineage(billed.groupBy("code").agg(F.count("*").alias("months")))
    other = billed.select(*month, F.col("code").alias("code_b"))
    pairs = billed.withColumnRenamed("code", "code_a").join(other, month).where("code_a < code_b")
    pairs = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("months_together"))
    for side in ("a", "b"):
        pairs = pairs.join(broadcast_if_small(per_code.toDF(f"code_{side}", f"months_{side}")), f"code_{side}")
    chance = F.col("months_a").cast("double") * F.col("months_b")
    lift = F.col("months_together").cast("double") * all_months / chance
    return pairs.select("code_a", "code_b", "months_a", "months_b", "months_together", lift.alias("lift"))


CODES_BILLED_TOGETHER_SQL = f"""
WITH r AS (
  SELECT DISTINCT billing_provider_npi_num AS npi, {YEAR_SQL} AS year, {MONTH_SQL} AS month, upper(trim(hcpcs_code)) AS code
  FROM provider_spending
), b AS (SELECT * FROM r WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND code <> ''),
c AS (SELECT code, count(*) AS months FROM b GROUP BY 1),
p AS (SELECT x.code AS code_a, y.code AS code_b, count(*) AS together
      FROM b x JOIN b y ON x.npi = y.npi AND x.year = y.year AND x.month = y.month AND x.code < y.code GROUP BY 1, 2)
SELECT code_a, code_b, a.months AS months_a, b.months AS months_b, together AS months_together,
       CAST(together AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT npi, year, month FROM b))
       / (CAST(a.months AS DOUBLE) * b.months) AS lift
FROM p JOIN c a ON a.code = code_a JOIN c b ON b.code = code_b
"""

"""Joins of spending rows with the provider registry and the code catalogue.

Reports that end in an aggregate reduce spending rows to one row per join
key and period *before* joining, so the join sees provider- or code-level
rows, never raw rows of a hot provider. The code catalogue does not grow
with the data and is broadcast after a size check; the provider registry
grows with the data and is broadcast only while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import dollars, money_sum, money_sum_sql, money_units
from paidlens.functions.periods import claim_month, claim_year, clean_code
from paidlens.operators.features import MONTH_SQL, YEAR_SQL
from paidlens.operators.joins import attach_attributes, broadcast_if_small


def provider_attributes(providers: DataFrame) -> DataFrame:
    """Registry attributes keyed by ``npi``: entity type, specialty, trimmed upper-cased state."""
    return providers.select(
        F.col("npi"),
        F.col("entity_type"),
        F.upper(F.trim("state")).alias("state"),
        F.col("specialty"),
    )


def code_categories(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("hcpcs_code").alias("code_key"), "category")


def provider_enrichment(spending: DataFrame, providers: DataFrame, codes: DataFrame) -> DataFrame:
    """Every spending row with registry and catalogue attributes (NULL when unmatched)."""
    prov = provider_attributes(providers).withColumnRenamed("npi", "billing_provider_npi_num")
    cats = broadcast_if_small(code_categories(codes))
    rows = spending.select(
        "billing_provider_npi_num", "hcpcs_code", "claim_from_month", "total_paid",
        clean_code("hcpcs_code").alias("code_key"),
    )
    out = attach_attributes(rows, prov, "billing_provider_npi_num").join(cats, "code_key", "left")
    return out.select(
        "billing_provider_npi_num", "hcpcs_code", "claim_from_month", "total_paid",
        "entity_type", "state", "specialty", "category",
    )


PROVIDER_ENRICHMENT_SQL = """
SELECT s.billing_provider_npi_num, s.hcpcs_code, s.claim_from_month, s.total_paid,
       p.entity_type, upper(trim(p.state)) AS state, p.specialty, c.category
FROM provider_spending s
LEFT JOIN providers p ON s.billing_provider_npi_num = p.npi
LEFT JOIN procedure_codes c ON nullif(upper(trim(s.hcpcs_code)), '') = c.hcpcs_code
"""


def orphan_provider_rows(spending: DataFrame, providers: DataFrame) -> DataFrame:
    """Billing numbers absent from the registry, with their rows and net payments."""
    per_provider = spending.groupBy("billing_provider_npi_num").agg(
        F.count(F.lit(1)).alias("num_records"), money_sum("total_paid").alias("total_paid")
    )
    known = providers.select(F.col("npi").alias("billing_provider_npi_num"))
    return per_provider.join(known, "billing_provider_npi_num", "left_anti")


ORPHAN_PROVIDER_ROWS_SQL = f"""
SELECT billing_provider_npi_num, count(*) AS num_records, {money_sum_sql("total_paid")} AS total_paid
FROM provider_spending s
WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.npi = s.billing_provider_npi_num)
GROUP BY 1
"""


def unknown_service_codes(spending: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleaned codes billed but absent from the catalogue, with volume and distinct providers."""
    rows = spending.select(clean_code("hcpcs_code").alias("hcpcs_code"), "billing_provider_npi_num", "total_paid")
    rows = rows.where(F.col("hcpcs_code").isNotNull())
    known = broadcast_if_small(codes.select("hcpcs_code"))
    unknown = rows.join(known, "hcpcs_code", "left_anti")
    return unknown.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_distinct("billing_provider_npi_num").alias("unique_providers"),
        money_sum("total_paid").alias("total_paid"),
    )


UNKNOWN_SERVICE_CODES_SQL = f"""
WITH r AS (SELECT nullif(upper(trim(hcpcs_code)), '') AS hcpcs_code, billing_provider_npi_num, total_paid
           FROM provider_spending)
SELECT hcpcs_code, count(*) AS num_records, count(DISTINCT billing_provider_npi_num) AS unique_providers,
       {money_sum_sql("total_paid")} AS total_paid
FROM r WHERE hcpcs_code IS NOT NULL AND hcpcs_code NOT IN (SELECT hcpcs_code FROM procedure_codes)
GROUP BY 1
"""


def state_monthly_spending(spending: DataFrame, providers: DataFrame) -> DataFrame:
    """Rows, net payments and distinct billing providers per registry state and claim month.

    Spending is first reduced to one row per (provider, year, month); the
    registry join and the state roll-up run on that much smaller table.
    """
    per_provider = spending.groupBy(
        "billing_provider_npi_num",
        claim_year().alias("year"),
        claim_month().alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(money_units("total_paid")).alias("paid_units"))
    prov = broadcast_if_small(provider_attributes(providers).select("npi", "state"))
    joined = per_provider.join(prov, per_provider["billing_provider_npi_num"] == prov["npi"], "left")
    return joined.groupBy("state", "year", "month").agg(
        F.sum("n").alias("num_records"),
        dollars(F.sum("paid_units")).alias("total_paid"),
        F.count_distinct("billing_provider_npi_num").alias("unique_providers"),
    )


STATE_MONTHLY_SPENDING_SQL = f"""
SELECT upper(trim(p.state)) AS state, {YEAR_SQL} AS year, {MONTH_SQL} AS month, count(*) AS num_records,
       {money_sum_sql("total_paid")} AS total_paid, count(DISTINCT billing_provider_npi_num) AS unique_providers
FROM provider_spending s LEFT JOIN providers p ON s.billing_provider_npi_num = p.npi
GROUP BY 1, 2, 3
"""


def category_annual_spending(spending: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows, claims and net payments per catalogue category and claim year."""
    per_code = spending.groupBy(clean_code("hcpcs_code").alias("code_key"), claim_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_claims").alias("claims"),
        F.sum(money_units("total_paid")).alias("paid_units")
    )
    joined = per_code.join(broadcast_if_small(code_categories(codes)), "code_key", "left")
    return joined.groupBy("category", "year").agg(
        F.sum("n").alias("num_records"),
        F.sum("claims").cast("long").alias("total_claims"),
        dollars(F.sum("paid_units")).alias("total_paid"),
    )


CATEGORY_ANNUAL_SPENDING_SQL = f"""
SELECT c.category, {YEAR_SQL} AS year, count(*) AS num_records, sum(total_claims)::BIGINT AS total_claims,
       {money_sum_sql("total_paid")} AS total_paid
FROM provider_spending s LEFT JOIN procedure_codes c ON nullif(upper(trim(s.hcpcs_code)), '') = c.hcpcs_code
GROUP BY 1, 2
"""


def spending_rollup_state_category_year(spending: DataFrame, providers: DataFrame, codes: DataFrame) -> DataFrame:
    """Net payments at (state, category, year), (state, category), (state) and grand-total levels.

    ``level`` tells rolled-up NULLs (0 = finest, 3 = grand total) from NULL
    values in the data.
    """
    per_key = spending.groupBy(
        "billing_provider_npi_num", clean_code("hcpcs_code").alias("code_key"), claim_year().alias("year")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(money_units("total_paid")).alias("paid_units"))
    prov = broadcast_if_small(provider_attributes(providers).select("npi", "state"))
    cats = broadcast_if_small(code_categories(codes))
    joined = per_key.join(prov, per_key["billing_provider_npi_num"] == prov["npi"], "left").join(
        cats, "code_key", "left"
    )
    level = F.grouping_id("state", "category", "year")
    rolled = joined.rollup("state", "category", "year").agg(
        level.alias("gid"), F.sum("n").alias("num_records"), dollars(F.sum("paid_units")).alias("total_paid")
    )
    # grouping_id bits: state=4, category=2, year=1; a rollup only produces 0, 1, 3, 7.
    lvl = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select("state", "category", "year", lvl.cast("int").alias("level"), "num_records", "total_paid")


SPENDING_ROLLUP_STATE_CATEGORY_YEAR_SQL = f"""
WITH j AS (SELECT upper(trim(p.state)) AS state, c.category, {YEAR_SQL} AS year, s.total_paid
           FROM provider_spending s LEFT JOIN providers p ON s.billing_provider_npi_num = p.npi
           LEFT JOIN procedure_codes c ON nullif(upper(trim(s.hcpcs_code)), '') = c.hcpcs_code)
SELECT state, category, year, 0 AS level, count(*) AS num_records, {money_sum_sql("total_paid")} AS total_paid
FROM j GROUP BY 1, 2, 3
UNION ALL SELECT state, category, NULL, 1, count(*), {money_sum_sql("total_paid")} FROM j GROUP BY 1, 2
UNION ALL SELECT state, NULL, NULL, 2, count(*), {money_sum_sql("total_paid")} FROM j GROUP BY 1
UNION ALL SELECT NULL, NULL, NULL, 3, count(*), {money_sum_sql("total_paid")} FROM j
"""

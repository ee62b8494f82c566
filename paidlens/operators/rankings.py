"""Per-year rankings, growth and activity of providers and codes.

Rankings first aggregate to one row per (year, entity); the ranking window
then runs on aggregates, and Spark's window group limit keeps only the top
rows of each year on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.money import cents_sql, dollars, money_sum, money_sum_sql, money_units
from paidlens.functions.periods import claim_month, claim_year, clean_code, month_label, month_ordinal
from paidlens.operators.features import MONTH_SQL, YEAR_SQL


def _top_by_year(per_entity: DataFrame, entity: str, k: int) -> DataFrame:
    w = Window.partitionBy("year").orderBy(F.col("total_paid").desc(), F.col(entity).asc())
    ranked = per_entity.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "rank", entity, "total_paid", "num_records")


def top_providers_by_year(spending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` billing providers with the largest net payments in each claim year."""
    per = (
        spending.withColumn("year", claim_year())
        .where(F.col("year").isNotNull())
        .groupBy("year", "billing_provider_npi_num")
        .agg(money_sum("total_paid").alias("total_paid"), F.count(F.lit(1)).alias("num_records"))
        .where(F.col("total_paid").isNotNull())
    )
    return _top_by_year(per, "billing_provider_npi_num", k)


TOP_PROVIDERS_BY_YEAR_SQL = f"""
WITH a AS (SELECT {YEAR_SQL} AS year, billing_provider_npi_num, {money_sum_sql("total_paid")} AS total_paid,
                  count(*) AS num_records
           FROM provider_spending WHERE {YEAR_SQL} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_paid DESC, billing_provider_npi_num) AS rank
      FROM a WHERE total_paid IS NOT NULL)
SELECT year, rank::INTEGER AS rank, billing_provider_npi_num, total_paid, num_records FROM r WHERE rank <= 10
"""


def top_codes_by_year(spending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cleaned procedure codes with the largest net payments in each claim year."""
    per = (
        spending.select(claim_year().alias("year"), clean_code("hcpcs_code").alias("hcpcs_code"), "total_paid")
        .where(F.col("year").isNotNull() & F.col("hcpcs_code").isNotNull())
        .groupBy("year", "hcpcs_code")
        .agg(money_sum("total_paid").alias("total_paid"), F.count(F.lit(1)).alias("num_records"))
        .where(F.col("total_paid").isNotNull())
    )
    return _top_by_year(per, "hcpcs_code", k)


TOP_CODES_BY_YEAR_SQL = f"""
WITH a AS (SELECT {YEAR_SQL} AS year, nullif(upper(trim(hcpcs_code)), '') AS hcpcs_code,
                  {money_sum_sql("total_paid")} AS total_paid, count(*) AS num_records
           FROM provider_spending GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_paid DESC, hcpcs_code) AS rank
      FROM a WHERE year IS NOT NULL AND hcpcs_code IS NOT NULL AND total_paid IS NOT NULL)
SELECT year, rank::INTEGER AS rank, hcpcs_code, total_paid, num_records FROM r WHERE rank <= 10
"""


def provider_yoy_growth(spending: DataFrame) -> DataFrame:
    """Each provider's net payments per claim year with the change from the calendar year before."""
    per = (
        spending.withColumn("year", claim_year())
        .where(F.col("year").isNotNull())
        .groupBy("billing_provider_npi_num", "year")
        .agg(money_sum("total_paid").alias("total_paid"))
    )
    # At most one row per provider and year, so the window partitions stay small.
    w = Window.partitionBy("billing_provider_npi_num").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_paid = F.when(prev_year == F.col("year") - 1, F.lag("total_paid").over(w))
    out = per.withColumn("prev_total_paid", prev_paid)
    growth = F.when(
        F.col("total_paid").isNotNull() & F.col("prev_total_paid").isNotNull() & (F.col("prev_total_paid") != 0),
        (F.col("total_paid") - F.col("prev_total_paid")) / F.abs("prev_total_paid") * 100.0,
    )
    return out.select("billing_provider_npi_num", "year", "total_paid", "prev_total_paid", growth.alias("growth_pct"))


PROVIDER_YOY_GROWTH_SQL = f"""
WITH a AS (SELECT billing_provider_npi_num, {YEAR_SQL} AS year, {money_sum_sql("total_paid")} AS total_paid
           FROM provider_spending WHERE {YEAR_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT a.billing_provider_npi_num, a.year, a.total_paid, b.total_paid AS prev_total_paid,
       CASE WHEN a.total_paid IS NOT NULL AND b.total_paid IS NOT NULL AND b.total_paid <> 0
            THEN (a.total_paid - b.total_paid) / abs(b.total_paid) * 100 END AS growth_pct
FROM a LEFT JOIN a b ON a.billing_provider_npi_num = b.billing_provider_npi_num AND b.year = a.year - 1
"""


def provider_activity_span(spending: DataFrame) -> DataFrame:
    """First and last billing month of each provider, active months and gaps in between."""
    df = spending.select("billing_provider_npi_num", claim_year().alias("y"), claim_month().alias("m"))
    df = df.where(F.col("y").isNotNull() & F.col("m").between(1, 12)).withColumn("ord", month_ordinal("y", "m"))
    agg = df.groupBy("billing_provider_npi_num").agg(
        F.min("ord").alias("first_ord"),
        F.max("ord").alias("last_ord"),
        F.count_distinct("ord").cast("int").alias("active_months"),
    )
    span = (F.col("last_ord") - F.col("first_ord") + 1).cast("int")
    return agg.select(
        "billing_provider_npi_num",
        month_label("first_ord").alias("first_month"),
        month_label("last_ord").alias("last_month"),
        "active_months",
        span.alias("span_months"),
        (span - F.col("active_months")).cast("int").alias("gap_months"),
    )


PROVIDER_ACTIVITY_SPAN_SQL = f"""
WITH p AS (SELECT billing_provider_npi_num, {YEAR_SQL} AS y, {MONTH_SQL} AS m FROM provider_spending),
o AS (SELECT billing_provider_npi_num, y * 12 + m - 1 AS ord FROM p WHERE y IS NOT NULL AND m BETWEEN 1 AND 12),
a AS (SELECT billing_provider_npi_num, min(ord) AS f, max(ord) AS l, count(DISTINCT ord) AS act FROM o GROUP BY 1)
SELECT billing_provider_npi_num,
       printf('%04d-%02d', f // 12, f % 12 + 1) AS first_month,
       printf('%04d-%02d', l // 12, l % 12 + 1) AS last_month,
       act::INTEGER AS active_months, (l - f + 1)::INTEGER AS span_months, (l - f + 1 - act)::INTEGER AS gap_months
FROM a
"""


def servicing_network_size(spending: DataFrame) -> DataFrame:
    """Per billing provider: rows, distinct other servicing providers, self-served and unattributed rows."""
    bill, serv = F.col("billing_provider_npi_num"), F.col("servicing_provider_npi_num")
    return spending.groupBy("billing_provider_npi_num").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_distinct(F.when(serv != bill, serv)).alias("servicing_providers"),
        F.count(F.when(serv == bill, 1)).alias("self_rows"),
        F.count(F.when(serv.isNull(), 1)).alias("unattributed_rows"),
    )


SERVICING_NETWORK_SIZE_SQL = """
SELECT billing_provider_npi_num, count(*) AS num_records,
       count(DISTINCT CASE WHEN servicing_provider_npi_num <> billing_provider_npi_num
                           THEN servicing_provider_npi_num END) AS servicing_providers,
       count(*) FILTER (WHERE servicing_provider_npi_num = billing_provider_npi_num) AS self_rows,
       count(*) FILTER (WHERE servicing_provider_npi_num IS NULL) AS unattributed_rows
FROM provider_spending GROUP BY 1
"""


def provider_churn_by_year(spending: DataFrame) -> DataFrame:
    """Per claim year: providers that start, continue and stop billing, and the payments they carry.

    A provider is *new* in a year it bills without having billed the calendar
    year before, *continuing* when it billed both years, and *stopped* in a
    year it does not bill after billing the year before (its payments are
    those of the year before). Only years present in the data are reported.
    Works on one row per (provider, year), joined with itself shifted by one
    year.
    """
    per = (
        spending.withColumn("year", claim_year())
        .where(F.col("year").isNotNull())
        .groupBy("billing_provider_npi_num", "year")
        .agg(F.sum(money_units("total_paid")).alias("paid"))
    )
    prev = per.select("billing_provider_npi_num", (F.col("year") + 1).alias("year"), F.col("paid").alias("prev_paid"),
                      F.lit(True).alias("billed_before"))
    cur = per.withColumn("billed_now", F.lit(True))
    both = cur.join(prev, ["billing_provider_npi_num", "year"], "full_outer")
    years = per.select("year").distinct()
    both = both.join(years, "year")
    now, before = F.col("billed_now").isNotNull(), F.col("billed_before").isNotNull()
    return both.groupBy("year").agg(
        F.count(F.when(now & ~before, 1)).alias("new_providers"),
        dollars(F.sum(F.when(now & ~before, F.col("paid")))).alias("new_paid"),
        F.count(F.when(now & before, 1)).alias("continuing_providers"),
        dollars(F.sum(F.when(now & before, F.col("paid")))).alias("continuing_paid"),
        F.count(F.when(~now & before, 1)).alias("stopped_providers"),
        dollars(F.sum(F.when(~now & before, F.col("prev_paid")))).alias("stopped_prev_paid"),
    )


PROVIDER_CHURN_BY_YEAR_SQL = f"""
WITH p AS (SELECT billing_provider_npi_num AS prov, {YEAR_SQL} AS year, sum({cents_sql("total_paid")}) AS paid
           FROM provider_spending WHERE {YEAR_SQL} IS NOT NULL GROUP BY 1, 2),
y AS (SELECT DISTINCT year FROM p),
j AS (SELECT coalesce(c.year, b.year + 1) AS year, c.prov IS NOT NULL AS now, b.prov IS NOT NULL AS before,
             c.paid, b.paid AS prev_paid
      FROM p c FULL OUTER JOIN p b ON c.prov = b.prov AND c.year = b.year + 1)
SELECT j.year,
       count(*) FILTER (WHERE now AND NOT before) AS new_providers,
       CAST(sum(paid) FILTER (WHERE now AND NOT before) AS DOUBLE) / 100 AS new_paid,
       count(*) FILTER (WHERE now AND before) AS continuing_providers,
       CAST(sum(paid) FILTER (WHERE now AND before) AS DOUBLE) / 100 AS continuing_paid,
       count(*) FILTER (WHERE NOT now AND before) AS stopped_providers,
       CAST(sum(prev_paid) FILTER (WHERE NOT now AND before) AS DOUBLE) / 100 AS stopped_prev_paid
FROM j JOIN y ON j.year = y.year
GROUP BY j.year
"""

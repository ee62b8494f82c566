"""Prices compared with what the same provider last charged for the same code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.money import dollars, money_units
from paidlens.functions.periods import clean_code, month_label, month_ordinal, valid_calendar_month
from paidlens.operators.features import MONTH_SQL, YEAR_SQL, parse_period

SERIES = ["billing_provider_npi_num", "hcpcs_code"]


def price_since_last_bill(spending: DataFrame) -> DataFrame:
    """Per row with claims and a payment: its price, and the provider's price for the code in the latest earlier month.

    Rows are first summed by provider, code and month, before anything is
    moved. Each month then looks one month back, over at most as many months
    as the feed covers, and its rows pick the answer up, so no provider has to
    be sorted row by row.
    """
    rows = parse_period(spending).withColumn("hcpcs_code", clean_code())
    rows = rows.where(valid_calendar_month() & F.col("hcpcs_code").isNotNull() & F.col("total_paid").isNotNull())
    rows = rows.where("total_claims > 0").withColumn("ordinal", month_ordinal())
    months = rows.groupBy(*SERIES, "ordinal").agg(F.sum(money_units("total_paid")).alias("paid"), F.sum("total_claims").alias("claims"))
    order = Window.partitionBy(*SERIES).orderBy("ordinal")
    before = F.lag(F.struct("ordinal", (dollars("paid") / F.col("claims")).alias("price"))).over(order)
    months = months.select(*SERIES, "ordinal", before.alias("before"))
    price, previous = F.col("total_paid") / F.col("total_claims"), F.col("before.price")
    return rows.join(months, [*SERIES, "ordinal"]).select(
        *SERIES,
        "year",
        "month",
        price.alias("price"),
        F.when(F.col("before").isNotNull(), month_label("before.ordinal")).alias("prev_month"),
        previous.alias("prev_price"),
        (F.try_divide(price - previous, F.abs(previous)) * 100).alias("change_pct"),
    )


PRICE_SINCE_LAST_BILL_SQL = f"""
WITH r AS (
  SELECT billing_provider_npi_num, upper(trim(hcpcs_code)) AS hcpcs_code, {YEAR_SQL} AS year, {MONTH_SQL} AS month,
         total_paid, total_claims FROM provider_spending
), u AS (SELECT *, year * 12 + month - 1 AS ordinal FROM r
         WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND hcpcs_code <> '' AND total_claims > 0 AND total_paid IS NOT NULL),
m AS (SELECT billing_provider_npi_num, hcpcs_code, ordinal,
             CAST(sum(CAST(round(total_paid * 100) AS BIGINT)) AS DOUBLE) / 100 / sum(total_claims) AS price
      FROM u GROUP BY 1, 2, 3)
SELECT u.billing_provider_npi_num, u.hcpcs_code, year, month, total_paid / total_claims AS price,
       printf('%04d-%02d', CAST(m.ordinal // 12 AS INTEGER), CAST(m.ordinal % 12 + 1 AS INTEGER)) AS prev_month,
       m.price AS prev_price,
       CASE WHEN m.price <> 0 THEN (total_paid / total_claims - m.price) / abs(m.price) * 100 END AS change_pct
FROM u ASOF LEFT JOIN m ON u.billing_provider_npi_num = m.billing_provider_npi_num
  AND u.hcpcs_code = m.hcpcs_code AND u.ordinal > m.ordinal
"""

"""Why a category's payments changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import cents_sql, dollars, money_units
from paidlens.functions.periods import claim_year, clean_code
from paidlens.operators.dimensions import code_categories
from paidlens.operators.features import YEAR_SQL
from paidlens.operators.joins import broadcast_if_small
from paidlens.sources.storage import cut_lineage


def spending_change_drivers(spending: DataFrame, codes: DataFrame) -> DataFrame:
    """Per category and year, the change in payments since the year before, split into three effects.

    ``volume_effect`` is more or fewer claims at last year's price,
    ``price_effect`` this year's claims at the change in price, both over codes
    with claims in both years. ``entry_exit_effect`` is the change of all other
    codes. The three sum to ``paid`` less ``prev_paid``.
    """
    yearly = spending.groupBy(clean_code().alias("code_key"), claim_year().alias("year")).agg(
        F.coalesce(F.sum(money_units("total_paid")), F.lit(0)).alias("paid"),
        F.coalesce(F.sum("total_claims"), F.lit(0)).alias("claims"),
    )
    yearly = cut_lineage(yearly.where(F.col("year").isNotNull()))
    # Each code's year counts once as the current year and once as the year before the next.
    now = yearly.select("code_key", "year", F.struct("paid", "claims").alias("now"), F.lit(None).alias("prev"))
    before = yearly.select("code_key", (F.col("year") + 1).alias("year"), F.lit(None).alias("now"), F.struct("paid", "claims").alias("prev"))
    sides = {f"{side}_{m}": F.coalesce(F.sum(f"{side}.{m}"), F.lit(0)) for side in ("now", "prev") for m in ("paid", "claims")}
    per_code = now.union(before).groupBy("code_key", "year").agg(*[total.alias(name) for name, total in sides.items()])
    years = yearly.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    per_code = per_code.join(compared, "year", "left_semi").join(broadcast_if_small(code_categories(codes)), "code_key", "left")

    paid, claims, prev_paid, prev_claims = (F.col(c) for c in ("now_paid", "now_claims", "prev_paid", "prev_claims"))
    both = (claims > 0) & (prev_claims > 0)
    volume = (claims - prev_claims) * F.try_divide(prev_paid.cast("double"), prev_claims)
    price = (F.try_divide(paid.cast("double"), claims) - F.try_divide(prev_paid.cast("double"), prev_claims)) * claims

    def effect(value):
        return F.coalesce(dollars(F.sum(value)), F.lit(0.0))

    return per_code.groupBy("category", "year").agg(
        effect(prev_paid).alias("prev_paid"),
        effect(paid).alias("paid"),
        effect(F.when(both, volume)).alias("volume_effect"),
        effect(F.when(both, price)).alias("price_effect"),
        effect(F.when(~both, paid - prev_paid)).alias("entry_exit_effect"),
    )


SPENDING_CHANGE_DRIVERS_SQL = f"""
WITH y AS (
  SELECT nullif(upper(trim(hcpcs_code)), '') AS code, {YEAR_SQL} AS year,
         coalesce(sum({cents_sql("total_paid")}), 0)::DOUBLE AS paid, coalesce(sum(total_claims), 0)::DOUBLE AS claims
  FROM provider_spending WHERE {YEAR_SQL} IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT coalesce(n.code, b.code) AS code, coalesce(n.year, b.year + 1) AS year, coalesce(n.paid, 0) AS p1,
         coalesce(n.claims, 0) AS q1, coalesce(b.paid, 0) AS p0, coalesce(b.claims, 0) AS q0
  FROM y n FULL JOIN y b ON n.code IS NOT DISTINCT FROM b.code AND n.year = b.year + 1
)
SELECT category, year, sum(p0) / 100 AS prev_paid, sum(p1) / 100 AS paid,
       coalesce(sum((q1 - q0) * (p0 / q0)) FILTER (WHERE q1 > 0 AND q0 > 0), 0) / 100 AS volume_effect,
       coalesce(sum((p1 / q1 - p0 / q0) * q1) FILTER (WHERE q1 > 0 AND q0 > 0), 0) / 100 AS price_effect,
       coalesce(sum(p1 - p0) FILTER (WHERE NOT (q1 > 0 AND q0 > 0)), 0) / 100 AS entry_exit_effect
FROM pairs LEFT JOIN procedure_codes c ON pairs.code = c.hcpcs_code
WHERE year IN (SELECT year FROM y) AND year - 1 IN (SELECT year FROM y)
GROUP BY ALL
"""

"""What recent claim months will cost once late payments have arrived.

Payments of a claim month arrive over many months. How much older months
still grew at each age gives one factor per age, and the factors ahead of a
month carry what it has paid so far to its expected total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import cents_sql, dollars, money_units
from paidlens.functions.periods import claim_month, claim_year, month_ordinal, utc_date
from paidlens.operators.features import MONTH_SQL, YEAR_SQL
from paidlens.sources.storage import cut_lineage


def payment_completion_estimate(spending: DataFrame, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    """Per claim month: paid by the end of ``last_year``, the estimated total and the total to date.

    ``factor(k)`` is the growth from lag k to k + 1, in months, summed over all
    claim months old enough to show it. Where a factor is undefined, because
    nothing was paid by lag k, the estimate is NULL. Rows without a load time
    count only in ``paid_final``.

    The fact table is reduced to one row per claim month and lag; the number
    of those depends on the years alone.
    """
    loaded = utc_date("loaded_at")
    lag = F.year(loaded) * 12 + F.month(loaded) - 1 - month_ordinal()
    rows = spending.select(claim_year().alias("year"), claim_month().alias("month"), "loaded_at", "total_paid")
    rows = rows.where(F.col("year").between(first_year, last_year) & F.col("month").between(1, 12))
    age = F.lit(last_year * 12 + 11) - month_ordinal()
    late = F.when(F.col("loaded_at").isNotNull(), F.greatest(lag, F.lit(0)))
    cells = rows.groupBy("year", "month", age.cast("int").alias("age"), late.alias("lag"))
    cells = cut_lineage(cells.agg(F.coalesce(F.sum(money_units("total_paid")), F.lit(0)).alias("paid")))

    # A payment of lag l is part of C(m, k) for every k from l on.
    reached = cells.where("lag <= age AND age > 0").withColumn("k", F.explode(F.expr("sequence(greatest(lag - 1, 0), age - 1)")))
    growth = reached.groupBy("k").agg(F.sum("paid").alias("after"), F.sum(F.when(F.col("lag") <= F.col("k"), F.col("paid"))).alias("before"))
    factors = growth.select("k", F.try_divide(F.col("after").cast("double"), F.col("before")).alias("factor"))

    months = cells.groupBy("year", "month", "age").agg(
        F.coalesce(dollars(F.sum(F.when(F.col("lag") <= F.col("age"), F.col("paid")))), F.lit(0.0)).alias("paid_to_date"),
        dollars(F.sum("paid")).alias("paid_final"),
    )
    oldest = cells.agg(F.max("age")).first()[0] or 0
    ahead = months.withColumn("k", F.explode_outer(F.when(F.col("age") < oldest, F.sequence("age", F.lit(oldest - 1)))))
    steps = F.array_sort(F.collect_list(F.when(F.col("k").isNotNull(), F.struct("k", "factor"))))
    joined = ahead.join(factors, "k", "left").groupBy("year", "month", "age", "paid_to_date", "paid_final").agg(steps.alias("steps"))
    estimate = F.aggregate("steps", F.col("paid_to_date"), lambda total, step: total * step["factor"])
    return joined.select("year", "month", "age", "paid_to_date", estimate.alias("estimated_paid"), "paid_final")


PAYMENT_COMPLETION_ESTIMATE_SQL = f"""
WITH r AS (
  SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, coalesce({cents_sql("total_paid")}, 0) AS paid,
         year(loaded_at AT TIME ZONE 'UTC') * 12 + month(loaded_at AT TIME ZONE 'UTC') AS loaded FROM provider_spending
), p AS (
  SELECT *, (2024 - year) * 12 + 12 - month AS age, greatest(loaded - year * 12 - month, 0) AS lag
  FROM r WHERE year BETWEEN 2018 AND 2024 AND month BETWEEN 1 AND 12
), m AS (
  SELECT year, month, age, sum(paid) AS final, coalesce(sum(paid) FILTER (WHERE lag <= age), 0) AS to_date FROM p GROUP BY ALL
), f AS (
  SELECT k, CAST(sum(paid) FILTER (WHERE lag <= k + 1) AS DOUBLE)
            / nullif(CAST(coalesce(sum(paid) FILTER (WHERE lag <= k), 0) AS DOUBLE), 0) AS factor
  FROM range((SELECT max(age) FROM m)) ks(k) JOIN p ON p.age > k GROUP BY k
)
SELECT year, month, CAST(age AS INTEGER) AS age, CAST(to_date AS DOUBLE) / 100 AS paid_to_date,
       CASE WHEN (SELECT bool_and(factor IS NOT NULL) FROM f WHERE k >= age) IS DISTINCT FROM false
            THEN list_reduce(list_prepend(CAST(to_date AS DOUBLE) / 100,
                   coalesce((SELECT list(factor ORDER BY k) FROM f WHERE k >= age), CAST([] AS DOUBLE[]))), lambda a, b: a * b)
       END AS estimated_paid,
       CAST(final AS DOUBLE) / 100 AS paid_final
FROM m
"""

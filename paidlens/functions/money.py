"""Exact money arithmetic: payments are summed as whole ten-thousandths of a dollar.

Summing doubles gives results that depend on the order of addition (and so on
partitioning and cluster size) and lose cents over billions of rows; summing
whole units as longs is exact, associative and as fast. The unit leaves room
for amounts finer than a cent, and for totals up to 900 trillion dollars;
beyond that the sum fails rather than wraps. Results are converted back to
dollars at the end. The ``*_sql`` forms state the same for DuckDB over tables
whose amounts are whole cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_DOLLAR = 10_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_units(amount: str | Column) -> Column:
    """A dollar amount in whole units (long), the nearest one; NULL stays NULL, NaN or infinity fails the job."""
    exact = _col(amount).cast("double") * UNITS_PER_DOLLAR
    odd = F.raise_error(F.concat(F.lit("payment is not a number of dollars: "), _col(amount).cast("string")))
    return F.when(F.isnan(exact) | (F.abs(exact) == float("inf")), odd.cast("long")).otherwise(F.round(exact).cast("long"))


def dollars(units: str | Column) -> Column:
    """Whole units back to dollars (double)."""
    return _col(units).cast("double") / F.lit(UNITS_PER_DOLLAR)


def money_sum(amount: str | Column) -> Column:
    """Exact sum of an amount column in dollars; NULL when it has no values."""
    return dollars(F.sum(money_units(amount)))


def money_mean(units_total: str | Column, count: str | Column) -> Column:
    """Mean in dollars from a total in units and a count of amounts; NULL when the count is 0."""
    return F.try_divide(_col(units_total).cast("double"), _col(count)) / F.lit(UNITS_PER_DOLLAR)


def money_avg(amount: str | Column) -> Column:
    """Exact-sum mean of an amount column in dollars; NULL when it has no values."""
    return money_mean(F.sum(money_units(amount)), F.count(_col(amount)))


def cents_sql(amount: str) -> str:
    return f"CAST(round({amount} * 100) AS BIGINT)"


def money_sum_sql(amount: str, where: str | None = None) -> str:
    filt = f" FILTER (WHERE {where})" if where else ""
    return f"(CAST(sum({cents_sql(amount)}){filt} AS DOUBLE) / 100)"


def money_avg_sql(amount: str) -> str:
    return f"(CAST(sum({cents_sql(amount)}) AS DOUBLE) / count({amount}) / 100)"

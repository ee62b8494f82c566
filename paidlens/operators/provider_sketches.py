"""Distinct billing providers of any period, from one small stored sketch per claim month.

Distinct counts of single months cannot be added up, since most providers
bill in many months. Sketches can be merged, so any period is answered
without going back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.periods import month_label, month_ordinal, valid_calendar_month
from paidlens.operators.features import parse_period

# 2**14 registers: estimates are off by about 0.8%, and a sketch takes at most 16 KB.
SKETCH_SIZE = 14


def monthly_provider_sketches(spending: DataFrame) -> DataFrame:
    """(claim_month, providers): one sketch of the billing providers per claim month 'YYYY-MM'.

    Rows without a valid claim month are left out. Sketches of separate loads
    may be merged with ``hll_union_agg``; repeated rows change nothing.
    """
    rows = parse_period(spending).where(valid_calendar_month())
    month = month_label(month_ordinal()).alias("claim_month")
    return rows.groupBy(month).agg(F.hll_sketch_agg("billing_provider_npi_num", SKETCH_SIZE).alias("providers"))


def providers_in_period(sketches: DataFrame, first_month: str, last_month: str) -> int:
    """About how many different providers billed from one claim month to another, both included."""
    period = sketches.where(F.col("claim_month").between(first_month, last_month))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("providers")), F.lit(0))).first()[0]


def providers_in_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct providers for every pair of claim months, the first not after the last.

    For each first month the sketches are merged one month at a time, so all
    periods take one pass over months times months rows.
    """
    until = Window.orderBy("claim_month")  # one row per claim month
    periods = sketches.withColumn("months", F.collect_list("claim_month").over(until))
    periods = periods.select("claim_month", "providers", F.explode("months").alias("first_month"))
    growing = Window.partitionBy("first_month").orderBy("claim_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = periods.withColumn("merged", F.hll_union_agg("providers").over(growing))
    return merged.select(
        "first_month", F.col("claim_month").alias("last_month"), F.hll_sketch_estimate("merged").alias("approx_unique_providers")
    )

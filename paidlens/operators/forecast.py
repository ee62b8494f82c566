"""Forecasts of each service category's monthly payments for the year ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import dollars, money_units
from paidlens.functions.periods import claim_month, claim_year, clean_code
from paidlens.operators.dimensions import code_categories
from paidlens.operators.joins import broadcast_if_small
from paidlens.sources.storage import cut_lineage


def category_months(spending: DataFrame, codes: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(category, year, month, paid) for every month of every category with rows; months without payments have 0."""
    rows = spending.select(clean_code().alias("code_key"), claim_year().alias("year"), claim_month().alias("month"), "total_paid")
    rows = rows.where(F.col("year").between(first_year, last_year) & F.col("month").between(1, 12))
    per_code = rows.groupBy("code_key", "year", "month").agg(F.sum(money_units("total_paid")).alias("units"))
    named = per_code.join(broadcast_if_small(code_categories(codes)), "code_key").where("category IS NOT NULL")
    sums = cut_lineage(named.groupBy("category", "year", "month").agg(dollars(F.coalesce(F.sum("units"), F.lit(0))).alias("paid")))
    year, month = F.sequence(F.lit(first_year), F.lit(last_year)), F.sequence(F.lit(1), F.lit(12))
    every = sums.select("category").distinct().withColumn("year", F.explode(year)).withColumn("month", F.explode(month))
    filled = every.join(sums, ["category", "year", "month"], "left")
    return filled.select("category", "year", "month", F.coalesce("paid", F.lit(0.0)).alias("paid"))


def forecast_year(months: DataFrame, year: int) -> DataFrame:
    """(category, year, month, predicted_paid) of one year, from the months of earlier years only.

    A category's level is the median of its last twelve months after taking
    out the season; a calendar month's season is the median, over the years,
    of its payments against the typical month of its year, all categories
    together. Medians keep single months with a backlog from moving either.
    """
    known = months.where(F.col("year") < year)
    total = known.groupBy("year", "month").agg(F.sum("paid").alias("paid"))
    typical = total.groupBy("year").agg(F.median("paid").alias("typical"))
    season = total.join(typical, "year").groupBy("month").agg(F.median(F.when(F.col("typical") > 0, F.col("paid") / F.col("typical"))).alias("season"))
    season = season.select("month", F.when(F.col("season") > 0, F.col("season")).otherwise(1.0).alias("season"))
    last = known.where(F.col("year") == year - 1).join(season, "month")
    level = last.groupBy("category").agg(F.median(F.col("paid") / F.col("season")).alias("level"))
    return level.join(last.select("category", "month", "season"), "category").select(
        "category", F.lit(year).alias("year"), "month", (F.col("level") * F.col("season")).alias("predicted_paid")
    )


def category_spending_forecast(spending: DataFrame, codes: DataFrame, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    """Per category and month of the last known year and the next: payments, where known, and the forecast.

    The last known year is forecast from the years before it, to show how far
    off the method is.
    """
    months = cut_lineage(category_months(spending, codes, first_year, last_year))
    forecasts = forecast_year(months, last_year).union(forecast_year(months, last_year + 1))
    joined = forecasts.join(months, ["category", "year", "month"], "left")
    return joined.select("category", "year", "month", "paid", "predicted_paid")

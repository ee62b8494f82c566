"""The published table with its reconciliation, and the forecast of the coming year."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paidlens.operators import forecast
from paidlens.plans import jobs, publishing
from paidlens.sources.spending import read_procedure_codes, read_spending
from paidlens.sources.storage import data_tag, job_dir

from .conftest import assert_matches_sql, rows_of


def test_every_row_and_dollar_is_accounted_for(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        report = jobs.run_published_spending_build(spark, folder)
        assert_matches_sql(report, folder, publishing.PUBLISHED_SPENDING_SQL)
        changes = report.withColumn("sign", F.when(F.col("step") == "published", -1).otherwise(1)).groupBy("year")
        off = changes.agg(F.sum(F.col("sign") * F.col("num_records")).alias("rows"), F.sum(F.col("sign") * F.col("total_paid")).alias("paid"))
        assert all(r["rows"] == 0 and abs(r["paid"]) < 0.005 for r in off.collect())
        tables = job_dir(spark, "tables", data_tag(folder), "published_spending")
        published = rows_of(spark.read.parquet(f"{tables}/published"))
        counts = {r[0]: r[1] for r in report.groupBy("step").agg(F.sum("num_records")).collect()}
        assert counts["published"] == len(published) and counts["quarantined"] == -spark.read.parquet(f"{tables}/quarantined").count()
        jobs.run_published_spending_build(spark, folder)
        assert rows_of(spark.read.parquet(f"{tables}/published")) == published


def test_forecast_beats_repeating_last_year(spark, small_dir, medium_dir, odd_dir):
    for folder in (small_dir, medium_dir, odd_dir):
        rows = jobs.run_category_spending_forecast(spark, folder).collect()
        months = forecast.category_months(read_spending(spark, folder), read_procedure_codes(spark, folder), 2018, 2024)
        known = {(r["category"], r["year"], r["month"]): r["paid"] for r in months.collect()}
        tested, ahead = [r for r in rows if r["year"] == 2024], [r for r in rows if r["year"] == 2025]
        assert len(tested) == len(ahead) == 12 * len({r["category"] for r in rows}) and all(math.isfinite(r["predicted_paid"]) for r in rows)
        assert all(r["paid"] == known[r["category"], 2024, r["month"]] for r in tested) and all(r["paid"] is None for r in ahead)
        error = sum(abs(r["paid"] - r["predicted_paid"]) for r in tested)
        assert error < sum(abs(r["paid"] - known[r["category"], 2023, r["month"]]) for r in tested)
        assert 0.5 < sum(r["predicted_paid"] for r in ahead) / sum(r["paid"] for r in tested) < 2


def test_forecast_uses_earlier_years_only(spark):
    """Made-up payments with a season and one backlog month."""
    season = [10, 10, 10, 10, 10, 10, 10, 10, 10, 10, 10, 20]
    rows = [("a", y, m + 1, float(season[m] * (5 if (y, m) == (2022, 3) else 1))) for y in range(2020, 2025) for m in range(12)]
    months = spark.createDataFrame(rows, "category string, year int, month int, paid double")
    changed = months.withColumn("paid", F.when(F.col("year") == 2024, -7.0).otherwise(F.col("paid")))
    for table in (months, changed):
        got = {r["month"]: r["predicted_paid"] for r in forecast.forecast_year(table, 2024).collect()}
        assert got == {m + 1: pytest.approx(season[m]) for m in range(12)}

"""The diagnostics job: performance, error, importance, cost, residual and seasonal reports.

All reports come from one modelling run, so the four models are fitted once
and every number is measured, none typed in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.operators.evaluation import (
    monthly_error_pct,
    monthly_fit_report,
    monthly_paid_vs_predicted,
    residuals,
    score,
    seasonal_cycle,
)
from paidlens.operators.explain import importance_matrix, training_cost
from paidlens.plans.modeling import ModelingRun
from paidlens.sources.reports import write_csv_reports

PERIOD = ["year", "month"]


def diagnostic_tables(run: ModelingRun, notes: Mapping[str, str] | None = None) -> dict[str, tuple[DataFrame, list[str], bool]]:
    """Report name -> (table, sort columns, single file)."""
    spark = run.data.sample.sparkSession
    test = run.data.test
    gbt = score(run.models["GBT"], test, "GBT")
    rf = score(run.models["RandomForest"], test, "RandomForest")
    lr = score(run.models["LinearRegression"], test, "LinearRegression")
    trees = {k: v for k, v in run.models.items() if k != "LinearRegression"}
    matrix = importance_matrix(spark, run.models["LinearRegression"], trees, run.data.names)
    return {
        "dashboard2_performance.csv": (monthly_fit_report(gbt), PERIOD, True),
        "dashboard3_insights.csv": (monthly_error_pct(gbt), PERIOD, True),
        "monthly_paid_vs_predicted.csv": (monthly_paid_vs_predicted(rf), PERIOD, True),
        "feature_importance.csv": (matrix.orderBy("slot").drop("slot"), [], True),
        "dashboard4_scalability.csv": (training_cost(spark, run.seconds, run.metrics(), notes), [], True),
        "residuals.csv": (residuals(lr), [], False),
        "seasonal_cycle.csv": (seasonal_cycle(run.data.sample.where(F.col("split") == "test")), ["month"], True),
    }


def model_diagnostic_reports(run: ModelingRun, out_dir: str, notes: Mapping[str, str] | None = None) -> DataFrame:
    """Write every diagnostic report under ``out_dir``; return (report, path, num_rows) per report."""
    spark = run.data.sample.sparkSession
    tables = diagnostic_tables(run, notes)
    paths = write_csv_reports({f"{out_dir}/{name}": spec for name, spec in tables.items()})
    counts = [(name, path, spark.read.option("header", True).csv(path).count()) for name, path in zip(tables, paths)]
    return spark.createDataFrame(counts, "report string, path string, num_rows long").withColumn(
        "num_rows", F.col("num_rows").cast("long")
    )

"""The export job: from a published spending file to all dashboard reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from paidlens.plans.diagnostics import diagnostic_tables
from paidlens.plans.modeling import prepare_modeling_data, train_models
from paidlens.plans.reporting import REPORT_FILES, monthly_aggregate, volume_tables
from paidlens.sources.reports import write_csv_reports
from paidlens.sources.spending import spending_rows
from paidlens.sources.storage import cut_lineage

DASHBOARDS = [
    *REPORT_FILES.values(),
    "dashboard2_performance.csv",
    "dashboard3_insights.csv",
    "dashboard4_scalability.csv",
    "feature_importance.csv",
    "residuals.csv",
    "seasonal_cycle.csv",
]


def export_dashboards(published: DataFrame, out_dir: str, notes: Mapping[str, str] | None = None) -> DataFrame:
    """Write the eleven dashboard reports below ``out_dir``; return each report and its rows.

    ``published`` needs the six role columns of the spending feed, in upper or
    lower case; other columns are not used. Each report is a folder
    ``<report>.csv`` of CSV with a header and replaces that of an earlier run.
    ``notes`` gives a remark per model for the cost report.
    """
    spark, spending = published.sparkSession, spending_rows(published)
    run = train_models(prepare_modeling_data(spending))
    tables = volume_tables(cut_lineage(monthly_aggregate(spending))) | diagnostic_tables(run, notes)
    paths = {name.removesuffix(".csv"): f"{out_dir.rstrip('/')}/{name}" for name in DASHBOARDS}
    write_csv_reports({path: tables[f"{report}.csv"] for report, path in paths.items()})
    run.data.release()
    counts = [(report, spark.read.option("header", True).csv(path).count()) for report, path in paths.items()]
    return spark.createDataFrame(counts, "report string, num_records long")

"""The monthly reporting job: one aggregation of the fact table feeds five CSV reports.

The fact table is scanned once into a per-month aggregate (rows, exact
distinct providers, exact payment sum and count). Every report, including the
annual one, is derived from that aggregate, whose size is the number of
distinct claim months, so the anomaly statistics and the running total
never touch raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import dollars, money_mean, money_units
from paidlens.operators.features import parse_period
from paidlens.operators.volume import cumulative_records, flag_high_volume
from paidlens.sources.reports import write_csv_reports
from paidlens.sources.storage import cut_lineage

PERIOD = ["year", "month"]

REPORT_FILES = {
    "monthly_record_counts": "dashboard1_data_quality.csv",
    "monthly_throughput": "throughput_monthly.csv",
    "volume_anomalies": "anomalies_high_volume.csv",
    "cumulative_records": "cumulative_footprint.csv",
    "annual_volume": "annual_volume.csv",
}


def monthly_aggregate(spending: DataFrame) -> DataFrame:
    return parse_period(spending).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_distinct("billing_provider_npi_num").alias("unique_providers"),
        F.sum(money_units("total_paid")).alias("paid_units"),
        F.count("total_paid").alias("n_paid"),
    )


def volume_tables(monthly: DataFrame, k: float = 2.0) -> dict[str, tuple[DataFrame, list[str], bool]]:
    """Report file -> (table, sort columns, single file), all from the monthly aggregate."""
    throughput = monthly_rows(monthly)
    annual = monthly.groupBy("year").agg(
        F.sum("num_records").alias("num_records"),
        dollars(F.sum("paid_units")).alias("total_paid"),
        money_mean(F.sum("paid_units"), F.sum("n_paid")).alias("avg_paid"),
    )
    tables = {
        "monthly_record_counts": throughput.select(*PERIOD, "num_records"),
        "monthly_throughput": throughput,
        "volume_anomalies": flag_high_volume(throughput, k),
        "cumulative_records": cumulative_records(throughput),
        "annual_volume": annual,
    }
    return {REPORT_FILES[name]: (t, [c for c in PERIOD if c in t.columns], True) for name, t in tables.items()}


def monthly_rows(monthly: DataFrame) -> DataFrame:
    """The throughput report: rows, distinct providers and mean payment per month."""
    return monthly.select(*PERIOD, "num_records", "unique_providers", money_mean("paid_units", "n_paid").alias("avg_paid"))


def monthly_volume_reports(spending: DataFrame, out_dir: str, k: float = 2.0) -> DataFrame:
    """Write the five volume reports under ``out_dir`` and return the combined monthly table.

    Each report is one CSV file with a header, replaced on rerun.
    """
    monthly = cut_lineage(monthly_aggregate(spending))
    write_csv_reports({f"{out_dir}/{name}": spec for name, spec in volume_tables(monthly, k).items()})
    combined = cumulative_records(flag_high_volume(monthly_rows(monthly), k))
    return combined.select(*PERIOD, "num_records", "unique_providers", "avg_paid", "is_anomaly", "cumulative_records")

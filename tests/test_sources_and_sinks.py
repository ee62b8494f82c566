"""Role checks on load, the CSV report sink and the reporting job's files."""

from __future__ import annotations

import glob
import os

import pytest

from paidlens.operators.volume import monthly_throughput
from paidlens.plans.reporting import REPORT_FILES, monthly_volume_reports
from paidlens.sources.reports import write_csv_report
from paidlens.sources.spending import SchemaCheckError, load_spending_table, read_spending

from .conftest import rows_of


def test_load_fails_on_missing_role(spark, tmp_path, small_dir):
    df = spark.read.parquet(f"{small_dir}/provider_spending.parquet").drop("total_claims")
    df.write.parquet(str(tmp_path / "t"))
    with pytest.raises(SchemaCheckError, match="total_claims"):
        load_spending_table(spark, str(tmp_path / "t"))


def test_load_fails_on_text_count(spark, tmp_path, small_dir):
    df = spark.read.parquet(f"{small_dir}/provider_spending.parquet")
    df.withColumn("total_claims", df["total_claims"].cast("string")).write.parquet(str(tmp_path / "t"))
    with pytest.raises(SchemaCheckError, match="cannot be read as bigint"):
        load_spending_table(spark, str(tmp_path / "t"))


def test_load_reads_other_names_and_widens_ints(spark, tmp_path, small_dir):
    df = spark.read.parquet(f"{small_dir}/provider_spending.parquet")
    renamed = df.withColumnRenamed("hcpcs_code", "HCPCS_CODE").withColumn("total_claims", df["total_claims"].cast("int"))
    renamed.write.parquet(str(tmp_path / "t"))
    out = load_spending_table(spark, str(tmp_path / "t"), names={"hcpcs_code": "HCPCS_CODE"})
    assert out.count() == df.count()
    assert dict(out.dtypes)["total_claims"] == "bigint"


def test_csv_report_round_trip(spark, tmp_path, small_dir):
    report = monthly_throughput(read_spending(spark, small_dir))
    path = write_csv_report(report, str(tmp_path / "r.csv"), ["year", "month"])
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    back = spark.read.schema(report.schema).option("header", True).csv(path)
    assert rows_of(back) == rows_of(report)
    years = [r["year"] for r in back.collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])


def test_volume_reports_written_once_each_and_replaced(spark, tmp_path, small_dir):
    spending = read_spending(spark, small_dir)
    out = str(tmp_path / "reports")
    first = rows_of(monthly_volume_reports(spending, out))
    second = rows_of(monthly_volume_reports(spending, out))
    assert first == second
    for name in REPORT_FILES.values():
        assert len(glob.glob(os.path.join(out, name, "part-*"))) == 1
    last = max(first, key=lambda r: r[-1])
    assert last[-1] == spending.count()

"""The export of all dashboards, and the screening of arriving payments."""

from __future__ import annotations

import os

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from paidlens.plans.dashboards import DASHBOARDS, export_dashboards
from paidlens.sources.spending import SPENDING_ROLES, read_spending
from paidlens.streaming import screening
from paidlens.streaming.sources import spending_stream
from paidlens.streaming.tables import read_appended

from .conftest import rows_of


def test_exports_every_report_from_six_upper_case_columns(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/provider_spending.parquet")
    published = rows.select(*[F.col(c).alias(c.upper()) for c in SPENDING_ROLES])
    for _ in range(2):  # the second run replaces the reports of the first
        written = {r["report"]: r["num_records"] for r in export_dashboards(published, str(tmp_path)).collect()}
    assert len(written) == 11 and sorted(os.listdir(tmp_path)) == sorted(DASHBOARDS)
    for report, count in written.items():
        assert spark.read.option("header", True).csv(f"{tmp_path}/{report}.csv").count() == count > 0
    monthly = spark.read.option("header", True).csv(f"{tmp_path}/dashboard1_data_quality.csv")
    assert monthly.agg(F.sum(F.col("num_records").cast("long"))).first()[0] == rows.count()


def test_screening_goes_on_with_the_saved_model(spark, small_dir, tmp_path):
    spending = read_spending(spark, small_dir)
    (tmp_path / "inbox").mkdir()
    arrived = spending.where("loaded_at >= '2024-01-01'")
    model_dir, table = f"{tmp_path}/model", f"{tmp_path}/table"
    assert not screening.has_payment_model(spark, model_dir)
    screening.save_payment_model(spending.where("loaded_at < '2024-01-01'"), model_dir)
    assert screening.has_payment_model(spark, model_dir)
    for part in arrived.randomSplit([0.5, 0.5], seed=1):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox/provider_spending.parquet")
        for _ in range(2):  # a restart without new files adds nothing
            stream = spending_stream(spark, f"{tmp_path}/inbox")
            screening.screen_payments(stream, model_dir, table, f"{tmp_path}/progress").awaitTermination()
    scored = read_appended(spark, table, screening.SCREENED_SCHEMA)
    assert rows_of(scored.select(screening.OWN_COLUMNS)) == rows_of(screening.usable_rows(arrived).select(screening.OWN_COLUMNS))
    error, spread = scored.agg(F.sqrt(F.avg(F.col("residual") ** 2)), F.stddev_samp(screening.LABEL)).first()
    assert error < spread
    assert scored.where((F.abs("z") > 3) != (F.col("is_outlier") == 1)).isEmpty()


def test_screening_model_stays_narrow_with_many_codes(spark, tmp_path):
    code, month = F.format_string("C%03d", F.col("id") % 200), F.format_string("2023-%02d", F.col("id") % 12 + 1)
    paid = F.when(F.col("id") % 200 == 77, 50_000.0).otherwise(10.0)
    rows = spark.range(40_000).select(  # enough that each tree sees every code
        F.lit("1").alias("billing_provider_npi_num"), code.alias("hcpcs_code"), month.alias("claim_from_month"),
        F.lit("2023-12-31").cast("timestamp").alias("loaded_at"), F.lit(3).cast("long").alias("total_unique_beneficiaries"),
        F.lit(5).cast("long").alias("total_claims"), paid.alias("total_paid"),
    )
    model_dir = f"{tmp_path}/model"
    screening.save_payment_model(rows, model_dir)
    trees = GBTRegressionModel.load(f"{model_dir}/trees")
    assert trees.numFeatures == len(screening.INPUTS) + 7  # 201 values in groups of 31
    codes = screening.StringIndexerModel.load(f"{model_dir}/codes")
    asked = screening.usable_rows(rows.unionByName(rows.limit(1).withColumn("hcpcs_code", F.lit(None).cast("string"))))
    scored = trees.transform(screening.with_features(asked, codes, trees.getMaxBins()))
    dear = {r["hcpcs_code"] for r in scored.where("prediction > 9").select("hcpcs_code").distinct().collect()}
    assert dear == {"C077"}  # one code among many is told apart

"""Scoring, test metrics and the monthly and residual reports on scored rows.

Metrics are computed in one aggregation per model: RMSE from the mean
squared error and R² as ``1 - MSE / var_pop(label)``, which equals
``1 - SSE / SST`` about the test mean and is NULL for a constant label.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.functions.money import money_avg
from paidlens.operators.models import LABEL

SCORED_COLUMNS = [
    "billing_provider_npi_num",
    "hcpcs_code",
    "claim_from_month",
    "year",
    "month",
    "total_paid",
    LABEL,
]


def score(model: Model, rows: DataFrame, name: str, keep: list[str] | None = None) -> DataFrame:
    """Append the model's log-scale prediction (not clamped) and its name to every row."""
    keep = keep or SCORED_COLUMNS
    return model.transform(rows).select(F.lit(name).alias("model"), *keep, F.col("prediction").cast("double"))


def score_all(models: Mapping[str, Model], rows: DataFrame) -> DataFrame:
    """One row per test row and model, all models stacked."""
    out = None
    for name, m in models.items():
        s = score(m, rows, name)
        out = s if out is None else out.unionByName(s)
    return out


def regression_metrics(scored: DataFrame, by: str | None = "model", label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """n, RMSE and R² (about the mean label) over rows with a non-NULL label, per ``by`` group."""
    rows = scored.where(F.col(label).isNotNull())
    err2 = F.pow(F.col(label) - F.col(prediction), 2)
    mse = F.avg(err2)
    var = F.var_pop(label)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.when(var > 0, 1 - mse / var).alias("r2"),
    ]
    return rows.groupBy(by).agg(*aggs) if by else rows.agg(*aggs)


def monthly_fit_report(scored: DataFrame) -> DataFrame:
    """Mean actual and mean predicted log payment per claim month of the scored rows."""
    return scored.groupBy("year", "month").agg(
        F.avg(LABEL).alias("avg_actual"), F.avg("prediction").alias("avg_predicted")
    )


def monthly_error_pct(scored: DataFrame) -> DataFrame:
    """Monthly fit report plus the signed gap of the means in percent (NULL when the mean label is 0)."""
    m = monthly_fit_report(scored)
    pct = F.when(F.col("avg_actual") != 0,
                 (F.col("avg_predicted") - F.col("avg_actual")) / F.col("avg_actual") * 100.0)
    return m.withColumn("error_pct", pct)


def monthly_paid_vs_predicted(scored: DataFrame, with_dollar_prediction: bool = False) -> DataFrame:
    """Mean dollar payment, mean log prediction and rows per claim month (two scales, as reported).

    ``with_dollar_prediction`` adds ``avg_predicted_paid`` = mean of
    e^prediction - 1, on the payment's scale; back-transforming a log
    prediction tends to underestimate the mean payment.
    """
    aggs = [
        money_avg("total_paid").alias("avg_actual"),
        F.avg("prediction").alias("avg_predicted"),
        F.count(F.lit(1)).alias("num_records"),
    ]
    if with_dollar_prediction:
        aggs.append(F.avg(F.expm1("prediction")).alias("avg_predicted_paid"))
    return scored.groupBy("year", "month").agg(*aggs)


def seasonal_cycle(rows: DataFrame) -> DataFrame:
    """All years pooled by calendar month: mean payment, mean log payment and rows."""
    return rows.groupBy("month").agg(
        money_avg("total_paid").alias("avg_paid"),
        F.avg(LABEL).alias("avg_log_actual"),
        F.count(F.lit(1)).alias("month_count"),
    )


def residuals(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row: label, prediction and residual = label - prediction."""
    keep = keep or ["year", "month", "hcpcs_code"]
    return scored.select(*keep, LABEL, "prediction", (F.col(LABEL) - F.col("prediction")).alias("residual"))


def residual_outliers(res: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose residual lies more than ``k`` sample deviations from the mean residual.

    The two statistics come from one distributed aggregate and enter the
    filter as literals.
    """
    stats = res.agg(F.avg("residual").alias("mean_r"), F.stddev_samp("residual").alias("sd_r")).first()
    mean_r, sd_r = stats["mean_r"], stats["sd_r"]
    if sd_r is None or sd_r == 0:
        return res.withColumn("z", F.lit(None).cast("double")).where(F.lit(False))
    z = (F.col("residual") - F.lit(mean_r)) / F.lit(sd_r)
    return res.withColumn("z", z).where(F.abs("z") > k)


def residuals_by_code(res: DataFrame) -> DataFrame:
    """Per stored code: test rows, mean residual and RMSE."""
    return res.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.pow("residual", 2))).alias("rmse"),
    )

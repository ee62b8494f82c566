"""Screening of arriving payments against what code and volume suggest.

Boosted trees are fitted on earlier loads, without any feature computed from
the payment, and saved with the mean and deviation of their residuals. The
stream is scored with the model as read back, so a restarted job goes on
with the same one.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paidlens.operators.encoding import code_groups, code_indexer, with_grouped_codes
from paidlens.operators.features import add_spending_features
from paidlens.operators.models import LABEL, gradient_boosted_trees
from paidlens.plans.modeling import BOOSTING_READS, TASK_BYTES, sample_partitions
from paidlens.sources.storage import cut_lineage, exists, stored
from paidlens.streaming.tables import append_batch

INPUTS = ["year", "month", "total_unique_beneficiaries", "total_claims"]
OWN_COLUMNS = [
    "billing_provider_npi_num", "hcpcs_code", "claim_from_month", "loaded_at", "total_unique_beneficiaries",
    "total_claims", "total_paid",
]
RESIDUAL_SCHEMA = "mean double, deviation double"
SCREENED_SCHEMA = T.StructType(
    [
        T.StructField("billing_provider_npi_num", T.StringType()),
        T.StructField("hcpcs_code", T.StringType()),
        T.StructField("claim_from_month", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("total_unique_beneficiaries", T.LongType()),
        T.StructField("total_claims", T.LongType()),
        T.StructField("total_paid", T.DoubleType()),
        T.StructField(LABEL, T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("residual", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("is_outlier", T.IntegerType()),
    ]
)


def usable_rows(spending: DataFrame) -> DataFrame:
    """Rows with all inputs of the model and a label."""
    rows = add_spending_features(spending).select(*OWN_COLUMNS, "year", "month", LABEL)
    return rows.dropna(subset=[*INPUTS, LABEL])


def with_features(rows: DataFrame, codes: StringIndexerModel, bins: int) -> DataFrame:
    """The rows with the model's inputs as one vector; a missing code and an unseen one share a value."""
    return with_grouped_codes(codes.transform(rows), INPUTS, len(codes.labels) + 1, bins)


def save_payment_model(spending: DataFrame, model_dir: str) -> None:
    """Fit the model on all usable rows and save it, then the mean and deviation of its residuals.

    Codes enter as exact text, in groups that fit the trees' bins: with one
    indicator per code each row would be thousands of numbers wide. The
    residual table is written last and marks the model complete.
    """
    rows = stored(usable_rows(spending).select("hcpcs_code", *INPUTS, LABEL), "payments")
    total = rows.count()
    estimator = gradient_boosted_trees()
    bins = max(2, min(estimator.getMaxBins(), total))  # a slot may not have more categories than there are rows
    codes = code_indexer().fit(rows)
    slots = len(INPUTS) + code_groups(len(codes.labels) + 1, bins)
    least = int(spending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = sample_partitions(total, slots, least, TASK_BYTES // BOOSTING_READS)
    train = cut_lineage(with_features(rows.repartition(partitions), codes, bins).select(LABEL, "features"))
    trees = estimator.setMaxBins(bins).fit(train)
    codes.write().overwrite().save(f"{model_dir}/codes")
    trees.write().overwrite().save(f"{model_dir}/trees")
    residual = F.col(LABEL) - F.col("prediction")
    spread = trees.transform(train).agg(F.avg(residual).alias("mean"), F.stddev_samp(residual).alias("deviation"))
    spread.write.mode("overwrite").parquet(f"{model_dir}/spread")


def has_payment_model(spark: SparkSession, model_dir: str) -> bool:
    """Whether a complete model has been saved: the mark of a finished write is there."""
    return exists(spark, f"{model_dir}/spread/_SUCCESS")


def screen_payments(stream: DataFrame, model_dir: str, out_dir: str, checkpoint: str, limit: float = 3.0,
                    available_now: bool = True) -> StreamingQuery:
    """Score arriving rows with the saved model and append them to a table; returns the running query.

    ``z`` is the residual's distance from the mean training residual in sample
    deviations; rows beyond ``limit`` are outliers. Rows without a label or an
    input are passed over. A replayed batch replaces its earlier attempt.
    """
    spark = stream.sparkSession
    codes, trees = StringIndexerModel.load(f"{model_dir}/codes"), GBTRegressionModel.load(f"{model_dir}/trees")
    spread = spark.read.schema(RESIDUAL_SCHEMA).parquet(f"{model_dir}/spread").first()

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = trees.transform(with_features(usable_rows(batch), codes, trees.getMaxBins()))
        scored = scored.withColumn("residual", F.col(LABEL) - F.col("prediction"))
        z = F.try_divide(F.col("residual") - F.lit(spread["mean"]), F.lit(spread["deviation"]))
        outlier = F.coalesce(F.abs("z") > limit, F.lit(False)).cast("int")
        scored = scored.withColumn("z", z).withColumn("is_outlier", outlier)
        append_batch(scored.select(*SCREENED_SCHEMA.fieldNames()), out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

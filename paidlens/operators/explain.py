"""Model explanation and comparison tables built from fitted models.

Coefficients and importances are model-sized (one value per feature slot),
so they are read on the driver and returned as small DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_coefficients(spark: SparkSession, model: Model, names: Sequence[str], codes: Sequence[str | None],
                     k: int = 10) -> DataFrame:
    """The ``k`` slots with the largest absolute coefficient, sign kept, ties by slot position."""
    coef = model.coefficients.toArray().tolist()
    rows = [(i, names[i], codes[i], float(c), abs(float(c))) for i, c in enumerate(coef)]
    schema = "slot int, feature string, hcpcs_code string, coefficient double, abs_coefficient double"
    df = spark.createDataFrame(rows, schema)
    w = Window.orderBy(F.col("abs_coefficient").desc(), F.col("slot").asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "hcpcs_code", "coefficient", "abs_coefficient")


def importance_rows(models: Mapping[str, Model]) -> list[tuple[str, int, float]]:
    out = []
    for name, m in models.items():
        for i, v in enumerate(m.featureImportances.toArray().tolist()):
            out.append((name, i, float(v)))
    return out


def top_importances(spark: SparkSession, models: Mapping[str, Model], names: Sequence[str],
                    k: int = 10) -> DataFrame:
    """Top ``k`` slots by normalised impurity importance per tree model, ties by slot position."""
    rows = [(m, s, names[s], v) for m, s, v in importance_rows(models)]
    df = spark.createDataFrame(rows, "model string, slot int, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("slot").asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("model", "rank", "feature", "importance")


def importance_matrix(spark: SparkSession, linear: Model, trees: Mapping[str, Model],
                      names: Sequence[str], tree_order: Sequence[str] = ("DecisionTree", "RandomForest", "GBT"),
                      ) -> DataFrame:
    """One row per slot: |linear coefficient| (not normalised) and each tree model's importance."""
    coef = [abs(float(c)) for c in linear.coefficients.toArray().tolist()]
    imps = {n: trees[n].featureImportances.toArray().tolist() for n in tree_order}
    rows = [(i, names[i], coef[i], *[float(imps[n][i]) for n in tree_order]) for i in range(len(names))]
    fields = [T.StructField("slot", T.IntegerType()), T.StructField("Feature", T.StringType()),
              T.StructField("LinearRegression_abs_coef", T.DoubleType())]
    fields += [T.StructField(n, T.DoubleType()) for n in tree_order]
    return spark.createDataFrame(rows, T.StructType(fields))


def training_cost(spark: SparkSession, seconds: Mapping[str, float], metrics: DataFrame,
                  notes: Mapping[str, str] | None = None) -> DataFrame:
    """Measured fit seconds, test RMSE and R² per model, with caller-supplied notes."""
    notes = notes or {}
    timing = spark.createDataFrame(
        [(m, float(s), notes.get(m, "")) for m, s in seconds.items()],
        "model string, training_time_seconds double, notes string",
    )
    return timing.join(metrics.select("model", "rmse", "r2"), "model", "left").select(
        "model", "training_time_seconds", "rmse", "r2", "notes"
    )

"""Procedure-code encoding and feature vectors.

The feature vector has K + 7 slots: six numeric features, then one indicator
per code (numbered by descending frequency, ties by code) and a last slot
for a missing or unseen code. The stages are Spark ML transformers: the
code index is fitted on every spending row and the slot deviations on every
assembled row. ``fit_feature_model`` fits them as a Pipeline (two passes,
the second building every K + 7 vector); ``fit_feature_model_one_pass``
derives the same stages from one rollup aggregation and is what the jobs
use. Only the K code labels and K + 7 deviations reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    Interaction,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.operators.features import NUMERIC_FEATURES, add_spending_features

CODE = "hcpcs_code"

# So many bytes of dense vectors are built in one task.
VECTOR_BYTES = 512 * 2**20


def code_index_table(spending: DataFrame, code: str = CODE) -> DataFrame:
    """One row per distinct non-NULL code (exact text): its index by descending count, ties by code.

    The window runs over the per-code aggregate, whose size is the number of
    distinct codes, not rows.
    """
    counts = spending.where(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("num_records"))
    w = Window.orderBy(F.col("num_records").desc(), F.col(code).asc())
    return counts.select(code, (F.row_number().over(w) - 1).cast("int").alias("code_index"), "num_records")


SERVICE_CODE_INDEX_SQL = """
SELECT hcpcs_code, (row_number() OVER (ORDER BY count(*) DESC, hcpcs_code) - 1)::INTEGER AS code_index,
       count(*) AS num_records
FROM provider_spending WHERE hcpcs_code IS NOT NULL GROUP BY hcpcs_code
"""


def complete_numeric(numeric: Sequence[str] = NUMERIC_FEATURES) -> F.Column:
    """True when every numeric feature is present and not NaN: the rows the assembler keeps."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def code_indexer(code: str = CODE, out: str = "hcpcs_index") -> StringIndexer:
    """Index codes by descending frequency (ties by code); NULL and unseen codes get K."""
    return StringIndexer(inputCol=code, outputCol=out, handleInvalid="keep", stringOrderType="frequencyDesc")


def code_one_hot(index_col: str = "hcpcs_index", out: str = "hcpcs_encoded") -> OneHotEncoder:
    """Indicator vector of width K + 1; the last slot marks a NULL or unseen code."""
    return OneHotEncoder(inputCols=[index_col], outputCols=[out], handleInvalid="keep", dropLast=True)


def code_groups(codes: int, bins: int = 32) -> int:
    """How many groups of at most ``bins`` - 1 codes hold all ``codes``."""
    return math.ceil(codes / (bins - 1))


def with_grouped_codes(rows: DataFrame, numeric: Sequence[str], codes: int, bins: int = 32,
                       index_col: str = "hcpcs_index") -> DataFrame:
    """Add ``features``: the numeric columns, then one slot per group of codes.

    A slot holds the place of the row's code within the group, counted from 1,
    and 0 for the codes of all other groups. Trees then keep a bin per group
    and row instead of one per code, and can still split off any single code.
    """
    size, groups = bins - 1, code_groups(codes, bins)
    placed = rows.withColumns({"code_group": F.floor(F.col(index_col) / size).cast("double"), "code_place": F.col(index_col) % size + 1})
    placed = placed.withMetadata("code_group", {"ml_attr": {"type": "nominal", "num_vals": groups}})
    stages = [
        OneHotEncoder(inputCols=["code_group"], outputCols=["group_slot"], dropLast=False),
        Interaction(inputCols=["code_place", "group_slot"], outputCol="code_places"),
        VectorAssembler(inputCols=[*numeric, "code_places"], outputCol="features"),
    ]
    kinds = {
        "numeric": [{"idx": i} for i in range(len(numeric))],
        "nominal": [{"idx": len(numeric) + i, "num_vals": bins} for i in range(groups)],
    }
    about = {"ml_attr": {"attrs": kinds, "num_attrs": len(numeric) + groups}}
    built = Pipeline(stages=stages).fit(placed).transform(placed)
    return built.withMetadata("features", about).drop("code_group", "code_place", "group_slot", "code_places")


def feature_stages(numeric: Sequence[str] = NUMERIC_FEATURES, code: str = CODE) -> list:
    """Index, one-hot, assemble (dropping rows with a NULL or NaN input) and scale."""
    return [
        code_indexer(code),
        code_one_hot(),
        VectorAssembler(inputCols=[*numeric, "hcpcs_encoded"], outputCol="raw_features", handleInvalid="skip"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
    ]


def fit_feature_model(features_df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> PipelineModel:
    """Fit the code index on all rows and the scaler on all assembled rows."""
    return Pipeline(stages=feature_stages(numeric)).fit(features_df)


def fit_feature_model_one_pass(features_df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                               code: str = CODE) -> PipelineModel:
    """The same stages as :func:`fit_feature_model`, fitted from one aggregation.

    A rollup over the code gives, in a single scan: each code's row count
    (the index), each code's count among assembled rows (an indicator slot's
    sample deviation is sqrt(c (N - c) / (N (N - 1))) for c of N rows), and the
    sample deviations of the numeric slots over assembled rows. No K + 7 wide
    vector is built for the fit; only K codes and K + 7 numbers reach the
    driver. Scaling multiplies by 1 / deviation (0 for a constant slot).
    """
    ok = complete_numeric(numeric)
    aggs = [
        F.grouping_id(code).alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, 1)).alias("complete"),
    ]
    aggs += [F.stddev_samp(F.when(ok, F.col(c).cast("double"))).alias(f"sd_{i}") for i, c in enumerate(numeric)]
    stats = features_df.rollup(code).agg(*aggs).collect()
    per_code = [r for r in stats if r["gid"] == 0]
    total = next(r for r in stats if r["gid"] == 1)
    ranked = sorted((r for r in per_code if r[code] is not None), key=lambda r: (-r["rows"], r[code]))
    labels = [r[code] for r in ranked]
    n = total["complete"]
    null_complete = sum(r["complete"] for r in per_code if r[code] is None)

    def indicator_sd(c: int) -> float:
        return math.sqrt(c * (n - c) / (n * (n - 1))) if n > 1 else 0.0

    sds = [total[f"sd_{i}"] or 0.0 for i in range(len(numeric))]
    sds += [indicator_sd(r["complete"]) for r in ranked] + [indicator_sd(null_complete)]
    inverse = Vectors.dense([1.0 / s if s > 0 else 0.0 for s in sds])
    indexer = StringIndexerModel.from_labels(labels, inputCol=code, outputCol="hcpcs_index", handleInvalid="keep")
    encoder = code_one_hot().fit(indexer.transform(features_df.limit(0)))
    assembler = VectorAssembler(inputCols=[*numeric, "hcpcs_encoded"], outputCol="raw_features", handleInvalid="skip")
    scaler = ElementwiseProduct(scalingVec=inverse, inputCol="raw_features", outputCol="features")
    return PipelineModel(stages=[indexer, encoder, assembler, scaler])


def code_labels(model: PipelineModel) -> list[str]:
    """Codes in index order (index i -> labels[i]); index K means NULL or unseen."""
    return list(model.stages[0].labels)


def slot_names(labels: Sequence[str], numeric: Sequence[str] = NUMERIC_FEATURES) -> list[str]:
    """Names of the K + 7 slots: the numeric features, then ``hcpcs_encoded_0..K``."""
    return [*numeric, *[f"hcpcs_encoded_{i}" for i in range(len(labels) + 1)]]


def slot_codes(labels: Sequence[str], numeric: Sequence[str] = NUMERIC_FEATURES) -> list[str | None]:
    """The code of each indicator slot, NULL for numeric slots and the missing-code slot."""
    return [*([None] * len(numeric)), *labels, None]


def one_hot_rows(spending: DataFrame, index_model) -> DataFrame:
    """Per spending row: the code unchanged, its hot slot and the width K + 1."""
    k = len(index_model.labels)
    indexed = index_model.transform(spending.select(CODE))
    return indexed.select(CODE, F.col("hcpcs_index").cast("int").alias("hot_slot"), F.lit(k + 1).alias("width"))


class MissingFeatureInput(ValueError):
    """Rows hold NULL or NaN numeric inputs where every input is required."""


def numeric_inputs(spending: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, strict: bool = False) -> DataFrame:
    """Every row with its numeric features as an array and the number of missing inputs.

    ``features`` is NULL as a whole where an input is NULL or NaN. In
    ``strict`` mode such rows raise :class:`MissingFeatureInput`, which says
    how many there are.
    """
    feats = add_spending_features(spending)
    values = [F.col(c).cast("double") for c in numeric]
    gaps = sum((F.when(v.isNull() | F.isnan(v), 1).otherwise(0) for v in values), F.lit(0))
    rows = feats.withColumn("missing_inputs", gaps.cast("int"))
    if strict and (missing := rows.where("missing_inputs > 0").count()):
        raise MissingFeatureInput(f"{missing} rows have a NULL or NaN numeric input among {list(numeric)}")
    return rows.withColumn("features", F.when(F.col("missing_inputs") == 0, F.array(*values)))


def spread_for_vectors(spending: DataFrame, slots: int, task_bytes: int = VECTOR_BYTES) -> DataFrame:
    """The same rows, dealt evenly over tasks that each build at most about ``task_bytes`` of dense vectors.

    A small file of spending rows becomes thousands of times larger as
    vectors, so its own splits are far too few. The few distinct numbers of a
    small share also fit a Parquet dictionary, so that zeros take hardly any
    space once written.
    """
    return spending.repartition(max(1, math.ceil(spending.count() * slots * 8 / task_bytes)))


def as_array(vec_col: str) -> F.Column:
    return vector_to_array(F.col(vec_col), "float64")


SERVICE_CODE_ONE_HOT_SQL = f"""
WITH idx AS ({SERVICE_CODE_INDEX_SQL}), k AS (SELECT count(*) AS k FROM idx)
SELECT s.hcpcs_code, coalesce(i.code_index, k.k)::INTEGER AS hot_slot, (k.k + 1)::INTEGER AS width
FROM provider_spending s LEFT JOIN idx i ON s.hcpcs_code = i.hcpcs_code CROSS JOIN k
"""

"""The modelling job: features, encoding, scaling, keyed sample and split, four fits.

Plan of one run:

1. Add period, ratio, target and label columns (projections, no shuffle).
2. Fit the code index on every spending row and the slot deviations on
   every assembled row, both from one rollup aggregation (only K labels and
   K + 7 deviations reach the driver).
3. Keep the keyed 5% sample (a filter inside the scan stage), split it 80/20
   by a second keyed hash, and transform only the sampled rows.
4. Hash-partition the sample by its key, sort within partitions and
   checkpoint it to the shared folder: every fit then reads the same rows in
   the same order (tree training is repeatable) and an executor loss never
   replays the full-table scan. The checkpointed sample is also kept in
   memory for the fits' repeated passes. The number of partitions grows with
   the sample, since tree training holds every slot of a partition's rows.
5. Fit the four regressors on the training part; score the test part.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidlens.operators.encoding import (
    code_labels,
    complete_numeric,
    fit_feature_model_one_pass,
    slot_codes,
    slot_names,
)
from paidlens.operators.evaluation import regression_metrics, score, score_all
from paidlens.operators.features import NUMERIC_FEATURES, add_spending_features
from paidlens.operators.models import (
    LABEL,
    decision_tree,
    default_estimators,
    fit_all,
    fit_timed,
    linear_regression,
    num_trees,
    random_forest,
    tree_depth,
)
from paidlens.operators.sampling import SAMPLE_KEY, keyed_fold, keyed_sample, keyed_split
from paidlens.sources.storage import cut_lineage, stored

SAMPLE_COLUMNS = [
    *SAMPLE_KEY,
    "year",
    "month",
    "total_unique_beneficiaries",
    "total_claims",
    "total_paid",
    "paid_per_claim",
    "paid_per_beneficiary",
    LABEL,
    "u",
    "split",
    "raw_features",
    "features",
]

# Tree training holds a row as one 4-byte bin per slot; a task gets at most so much of it.
TASK_BYTES = 512 * 2**20

# Boosting reads about three times the bins of its partition in one task.
BOOSTING_READS = 3


@dataclass
class ModelingData:
    """Fitted feature stages and the checkpointed, split keyed sample."""

    feature_model: PipelineModel
    labels: list[str]
    sample: DataFrame
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))

    def release(self) -> None:
        """Drop the in-memory copy of the sample (the checkpoint stays)."""
        self.sample.unpersist()

    @property
    def names(self) -> list[str]:
        return slot_names(self.labels, self.numeric)

    @property
    def codes(self) -> list[str | None]:
        return slot_codes(self.labels, self.numeric)

    @property
    def labelled(self) -> DataFrame:
        return self.sample.where(F.col(LABEL).isNotNull())

    @property
    def train(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "test")


@dataclass
class ModelingRun:
    """A modelling run: its data, the four fitted models and their fit times."""

    data: ModelingData
    models: dict[str, Model]
    seconds: dict[str, float]

    def scored_test(self) -> DataFrame:
        return score_all(self.models, self.data.test)

    def metrics(self) -> DataFrame:
        return regression_metrics(self.scored_test())


def sample_partitions(rows: int, slots: int, least: int, task_bytes: int = TASK_BYTES) -> int:
    """How many partitions keep the binned features of each within ``task_bytes``, but at least ``least``."""
    return max(least, math.ceil(rows * slots * 4 / task_bytes))


def prepare_modeling_data(spending: DataFrame, fraction: float = 0.05, train_fraction: float = 0.8,
                          seed: int = 42, partitions: int | None = None,
                          numeric: Sequence[str] = NUMERIC_FEATURES,
                          feature_model: PipelineModel | None = None, task_bytes: int = TASK_BYTES) -> ModelingData:
    """Fit the feature stages on all rows (unless given), then build and checkpoint the split sample."""
    spark = spending.sparkSession
    feats = add_spending_features(spending)
    feature_model = feature_model or fit_feature_model_one_pass(feats, numeric)
    sampled = keyed_split(keyed_sample(feats.where(complete_numeric(numeric)), fraction, seed), train_fraction, seed)
    sampled = stored(sampled.select(*[c for c in SAMPLE_COLUMNS if c not in ("raw_features", "features")]), "sample")
    labels = code_labels(feature_model)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = len(slot_names(labels, numeric))
    n = partitions or sample_partitions(sampled.count(), slots, least, task_bytes // BOOSTING_READS)
    assembled = feature_model.transform(sampled).select(*SAMPLE_COLUMNS)
    order = [*SAMPLE_KEY, "u", LABEL, "total_paid", "total_claims", "total_unique_beneficiaries"]
    stable = assembled.repartition(n, *SAMPLE_KEY).sortWithinPartitions(*order)
    # Kept in memory (spilling to disk) for the repeated passes of the fits; lost blocks are
    # re-read from the checkpoint, never recomputed from the full table.
    sample = cut_lineage(stable).persist(StorageLevel.MEMORY_AND_DISK)
    return ModelingData(feature_model, labels, sample, list(numeric))


def train_models(data: ModelingData, estimators: Mapping[str, Estimator] | None = None) -> ModelingRun:
    data.sample.count()  # fills the cache, so that the first timed fit does not pay for it
    models, seconds = fit_all(dict(estimators or default_estimators()), data.train)
    return ModelingRun(data, models, seconds)


def model_summary(run: ModelingRun) -> DataFrame:
    """One row per model: training and test rows, test RMSE and R²."""
    spark = run.data.sample.sparkSession
    counts = run.data.labelled.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    ).first()
    sizes = spark.createDataFrame([(m, counts["train_rows"], counts["test_rows"]) for m in run.models],
                                  "model string, train_rows long, test_rows long")
    return sizes.join(run.metrics(), "model", "left").select("model", "train_rows", "test_rows", "rmse", "r2")


def tree_summary(run: ModelingRun, name: str) -> DataFrame:
    """Shape and test accuracy of one tree model of the run."""
    spark = run.data.sample.sparkSession
    m = run.models[name]
    metrics = regression_metrics(score(m, run.data.test, name)).first()
    return spark.createDataFrame(
        [(name, num_trees(m), tree_depth(m), metrics["rmse"], metrics["r2"])],
        "model string, num_trees int, max_depth int, rmse double, r2 double",
    )


def decision_tree_summary(run: ModelingRun) -> DataFrame:
    """Leaves, depth, smallest leaf's training rows and test accuracy of the single tree."""
    spark = run.data.sample.sparkSession
    m = run.models["DecisionTree"]
    leaf_model = m.copy().setLeafCol("leaf")
    smallest = leaf_model.transform(run.data.train).groupBy("leaf").count().agg(F.min("count")).first()[0]
    metrics = regression_metrics(score(m, run.data.test, "DecisionTree")).first()
    return spark.createDataFrame(
        [("DecisionTree", (m.numNodes + 1) // 2, m.depth, int(smallest), metrics["rmse"], metrics["r2"])],
        "model string, num_leaves int, max_depth int, min_leaf_rows long, rmse double, r2 double",
    )


def tree_depth_sweep(data: ModelingData, depths: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Training and test error of single trees of increasing depth."""
    spark = data.sample.sparkSession
    rows = []
    for d in depths:
        m, _ = fit_timed(decision_tree(depth=d), data.train)
        both = regression_metrics(score(m, data.labelled, "d", keep=["split", LABEL]), by="split")
        got = {r["split"]: r for r in both.collect()}
        rows.append((d, got["train"]["rmse"], got["test"]["rmse"], got["test"]["r2"]))
    return spark.createDataFrame(rows, "depth int, train_rmse double, test_rmse double, test_r2 double")


def cross_validated_linear(data: ModelingData, folds: int = 5, seed: int = 42) -> DataFrame:
    """Error of the full linear model on each of ``folds`` keyed folds of the labelled sample."""
    spark = data.sample.sparkSession
    rows_df = keyed_fold(data.labelled, folds, seed)
    rows = []
    for f in range(folds):
        m, _ = fit_timed(linear_regression(), rows_df.where(F.col("fold") != f))
        r = regression_metrics(score(m, rows_df.where(F.col("fold") == f), "lr", keep=[LABEL]), by=None).first()
        rows.append((f, r["n"], r["rmse"], r["r2"]))
    return spark.createDataFrame(rows, "fold int, rows long, rmse double, r2 double")


def leakage_free_regression(run: ModelingRun, drop_slots: Sequence[int] = (4, 5)) -> DataFrame:
    """Refit the four models without the ratio slots and compare R² with the full feature set."""
    spark = run.data.sample.sparkSession
    width = len(run.data.names)
    keep = [i for i in range(width) if i not in set(drop_slots)]
    slicer = VectorSlicer(inputCol="features", outputCol="features_without_ratios", indices=keep)
    sliced = slicer.transform(run.data.labelled)
    train = sliced.where(F.col("split") == "train")
    test = sliced.where(F.col("split") == "test")
    models, _ = fit_all(default_estimators(features="features_without_ratios"), train)
    without = {r["model"]: r for r in regression_metrics(score_all(models, test)).collect()}
    with_ratios = {r["model"]: r for r in run.metrics().collect()}
    rows = [(m, "without_ratios", without[m]["rmse"], without[m]["r2"], with_ratios[m]["r2"]) for m in models]
    return spark.createDataFrame(rows, "model string, features string, rmse double, r2 double, r2_with_ratios double")


def numeric_only_regression(data: ModelingData, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Linear regression on the six unscaled numeric features, on the keyed split."""
    spark = data.sample.sparkSession
    vec = VectorAssembler(inputCols=list(numeric), outputCol="numeric_features", handleInvalid="error")
    rows = vec.transform(data.labelled)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    m, _ = fit_timed(linear_regression(features="numeric_features", solver="normal"), train)
    r = regression_metrics(score(m, test, "LinearRegressionNumeric", keep=[LABEL]), by=None).first()
    n_train = train.count()
    return spark.createDataFrame([("LinearRegressionNumeric", n_train, r["n"], r["rmse"], r["r2"])],
                                 "model string, train_rows long, test_rows long, rmse double, r2 double")


def lowest_rows(rows: DataFrame, unit: str, ties: Sequence[str], n: int, ranges: int = 100_000) -> DataFrame:
    """The ``n`` rows with the smallest ``unit``, a number in [0, 1), ties by the columns ``ties``.

    Rows are counted per range of ``unit``; only the range that holds the
    last of them is sorted.
    """
    place = F.floor(F.col(unit) * ranges)
    before = 0
    for r in rows.groupBy(place.alias("place")).count().orderBy("place").toLocalIterator():
        if before + r["count"] > n:
            last = rows.where(place == r["place"]).orderBy(unit, *ties).limit(n - before)
            return rows.where(place < r["place"]).union(last)
        before += r["count"]
    return rows


def capped_forest_baseline(data: ModelingData, max_rows: int = 100_000, trees: int = 10, depth: int = 5,
                           seed: int = 42, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Numeric-only forest on at most ``max_rows`` sampled rows (lowest ``u``), own 80/20 keyed split.

    Every tree sees all rows and all features. The cap is part of the
    baseline's definition; the rows stay distributed throughout.
    """
    spark = data.sample.sparkSession
    capped = lowest_rows(data.labelled, "u", SAMPLE_KEY, max_rows)
    capped = keyed_split(capped, 0.8, seed, salt="baseline")
    vec = VectorAssembler(inputCols=list(numeric), outputCol="numeric_features", handleInvalid="error")
    rows = cut_lineage(vec.transform(capped).select("numeric_features", LABEL, "split"))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    est = random_forest(trees=trees, depth=depth, subsample=1.0, seed=seed, feature_subset="all", bootstrap=False,
                        features="numeric_features")
    m, _ = fit_timed(est, train)
    r = regression_metrics(score(m, test, "baseline", keep=[LABEL]), by=None).first()
    n_train = train.count()
    return spark.createDataFrame([(n_train + r["n"], n_train, r["n"], r["rmse"], r["r2"])],
                                 "rows_used long, train_rows long, test_rows long, rmse double, r2 double")


def full_table_scoring(spending: DataFrame, run: ModelingRun, model: str = "GBT") -> DataFrame:
    """Score every assembled spending row (not only the sample) with one model of the run."""
    feats = add_spending_features(spending)
    assembled = run.data.feature_model.transform(feats)
    scored = run.models[model].transform(assembled)
    return scored.select(
        "billing_provider_npi_num", "hcpcs_code", "claim_from_month", "year", "month", LABEL,
        F.col("prediction").cast("double").alias("prediction"),
        F.expm1("prediction").alias("predicted_paid"),
    )

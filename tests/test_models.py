"""Metrics, tree split choice, planted signals and the laws of the modelling jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from paidlens.operators.encoding import fit_feature_model_one_pass
from paidlens.operators.evaluation import regression_metrics
from paidlens.operators.features import add_spending_features
from paidlens.operators.models import LABEL, decision_tree, fit_timed, gradient_boosted_trees, random_forest
from paidlens.plans import jobs, modeling
from paidlens.sources.spending import read_spending


def test_metrics_example_and_evaluator(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], f"{LABEL} double, prediction double")
    r = regression_metrics(df, by=None).first()
    assert r["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert r["r2"] == pytest.approx(-1.0)
    for metric in ("rmse", "r2"):
        ev = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName=metric).evaluate(df)
        assert r[metric] == pytest.approx(ev, rel=1e-12)


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], f"{LABEL} double, prediction double")
    assert regression_metrics(df, by=None).first()["r2"] is None


def _planted(spark, n=600, seed=7):
    rng = np.random.default_rng(seed)
    x1 = rng.integers(0, 20, n).astype(float)
    x2 = rng.integers(0, 5, n).astype(float)
    y = 3.0 * (x1 > 9) + 0.1 * x2 + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               f"x1 double, x2 double, {LABEL} double")
    return VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)


def test_depth_one_tree_picks_the_best_split(spark):
    df = _planted(spark).cache()
    model, _ = fit_timed(decision_tree(depth=1, min_rows=10), df)
    pdf = model.transform(df).select("x1", "x2", LABEL, "prediction").toPandas()
    y = pdf[LABEL].to_numpy()

    def reduction(mask):
        left, right = y[mask], y[~mask]
        if len(left) < 10 or len(right) < 10:
            return -np.inf
        return y.var() * len(y) - left.var() * len(left) - right.var() * len(right)

    best = max(reduction(pdf[c].to_numpy() <= t)
               for c in ("x1", "x2") for t in np.unique(pdf[c].to_numpy())[:-1])
    chosen = pdf["prediction"].to_numpy() == pdf["prediction"].min()
    assert reduction(chosen) == pytest.approx(best, rel=1e-9)


@pytest.mark.parametrize("make", [lambda: decision_tree(depth=3), lambda: random_forest(trees=5, depth=3),
                                  lambda: gradient_boosted_trees(rounds=3, depth=2, subsample=1.0)])
def test_trees_recover_planted_signal(spark, make):
    df = _planted(spark)
    model, seconds = fit_timed(make(), df)
    assert seconds > 0
    r = regression_metrics(model.transform(df), by=None).first()
    assert r["rmse"] < np.std([row[0] for row in df.select(LABEL).collect()])
    imp = model.featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0)
    assert imp[0] > imp[1]


@pytest.fixture(scope="module")
def small_run(spark, small_dir):
    jobs.forget_fitted()
    return jobs.modeling_run(spark, small_dir)


def test_model_training_laws(spark, small_dir, small_run):
    summary = {r["model"]: r for r in jobs.run_spending_model_training(spark, small_dir).collect()}
    assert list(summary) == ["LinearRegression", "DecisionTree", "RandomForest", "GBT"]
    test_sd = small_run.data.test.agg(F.stddev_pop(LABEL)).first()[0]
    for name, r in summary.items():
        assert r["train_rows"] > 0 and r["test_rows"] > 0
        if name != "LinearRegression":
            assert r["rmse"] < test_sd


def test_scoring_laws(spark, small_dir, small_run):
    scored = jobs.run_test_set_scoring(spark, small_dir).cache()
    n_test = small_run.data.test.count()
    per_model = {r["model"]: r["count"] for r in scored.groupBy("model").count().collect()}
    assert per_model == {m: n_test for m in ("LinearRegression", "DecisionTree", "RandomForest", "GBT")}
    lo, hi = small_run.data.train.agg(F.min(LABEL), F.max(LABEL)).first()
    bounded = scored.where(F.col("model").isin("DecisionTree", "RandomForest"))
    assert bounded.where((F.col("prediction") < lo - 1e-9) | (F.col("prediction") > hi + 1e-9)).count() == 0
    recomputed = {r["model"]: r for r in regression_metrics(scored).collect()}
    for r in jobs.run_model_comparison(spark, small_dir).collect():
        assert r["rmse"] == pytest.approx(recomputed[r["model"]]["rmse"], rel=1e-9)
        assert r["r2"] == pytest.approx(recomputed[r["model"]]["r2"], rel=1e-9)


def test_full_table_scoring_agrees_with_test_scoring(spark, small_dir, small_run):
    full = jobs.run_full_table_scoring(spark, small_dir)
    assert full.count() == jobs.run_full_feature_vector(spark, small_dir).count()
    gbt = jobs.run_test_set_scoring(spark, small_dir).where(F.col("model") == "GBT")
    keys = ["billing_provider_npi_num", "hcpcs_code", "claim_from_month", LABEL]
    a = gbt.groupBy(*keys).agg(F.min("prediction").alias("p"), F.max("prediction").alias("q"))
    b = full.groupBy(*keys).agg(F.min("prediction").alias("p2"), F.max("prediction").alias("q2"))
    joined = a.join(b, [a[k].eqNullSafe(b[k]) for k in keys]).collect()
    assert len(joined) == a.count()
    for r in joined:
        assert r["p"] == pytest.approx(r["p2"], abs=1e-9) and r["q"] == pytest.approx(r["q2"], abs=1e-9)


def test_explanation_tables(spark, small_dir, small_run):
    width = len(small_run.data.names)
    matrix = jobs.run_feature_importance_matrix(spark, small_dir)
    assert matrix.count() == width
    sums = matrix.agg(*[F.sum(c) for c in ("DecisionTree", "RandomForest", "GBT")]).first()
    assert all(s == pytest.approx(1.0) for s in sums)
    top = jobs.run_top_linear_coefficients(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(a["abs_coefficient"] >= b["abs_coefficient"] for a, b in zip(top, top[1:]))
    imps = jobs.run_top_tree_importances(spark, small_dir).orderBy("model", "rank").collect()
    for model in ("DecisionTree", "RandomForest", "GBT"):
        vals = [r["importance"] for r in imps if r["model"] == model]
        assert len(vals) == 10 and vals == sorted(vals, reverse=True) and all(0 <= v <= 1 for v in vals)


def test_residual_reports(spark, small_dir, small_run):
    res = jobs.run_test_residuals(spark, small_dir).collect()
    assert all(abs(r["residual"] + r["prediction"] - r[LABEL]) < 1e-9 for r in res)
    sd = float(np.std([r["residual"] for r in res], ddof=1))
    mean = float(np.mean([r["residual"] for r in res]))
    expected = sum(1 for r in res if abs(r["residual"] - mean) > 3 * sd)
    outliers = jobs.run_residual_outlier_rows(spark, small_dir).collect()
    assert len(outliers) == expected and all(abs(r["z"]) > 3 for r in outliers)
    by_code = jobs.run_residuals_by_code(spark, small_dir)
    assert by_code.agg(F.sum("n")).first()[0] == len(res)


def test_depth_sweep_and_single_tree(spark, small_dir, small_run):
    sweep = jobs.run_tree_depth_sweep(spark, small_dir).orderBy("depth").collect()
    assert [r["depth"] for r in sweep] == [1, 2, 3, 4, 5]
    train = [r["train_rmse"] for r in sweep]
    assert all(a >= b - 1e-12 for a, b in zip(train, train[1:]))
    tree = jobs.run_decision_tree_fit(spark, small_dir).first()
    assert tree["rmse"] == pytest.approx(sweep[-1]["test_rmse"], rel=1e-9)
    assert tree["min_leaf_rows"] >= 10 and tree["max_depth"] <= 5


def test_baselines_and_cross_validation(spark, small_dir, small_run):
    cv = jobs.run_cross_validated_linear(spark, small_dir).collect()
    assert sorted(r["fold"] for r in cv) == [0, 1, 2, 3, 4]
    assert sum(r["rows"] for r in cv) == small_run.data.labelled.count()
    base = jobs.run_capped_forest_baseline(spark, small_dir).first()
    assert base["train_rows"] + base["test_rows"] == base["rows_used"]
    assert base["r2"] > 0
    leak = jobs.run_leakage_free_regression(spark, small_dir).collect()
    assert len(leak) == 4 and all(np.isfinite(r["r2"]) and np.isfinite(r["r2_with_ratios"]) for r in leak)


def test_repeatable_trees_across_runs(spark, small_dir, small_run):
    first = {r["model"]: r["rmse"] for r in small_run.metrics().collect()}
    jobs.forget_fitted()
    again = {r["model"]: r["rmse"] for r in jobs.modeling_run(spark, small_dir).metrics().collect()}
    for m in ("DecisionTree", "RandomForest", "GBT"):
        assert again[m] == pytest.approx(first[m], rel=1e-12)


def test_linear_model_past_normal_solver_feature_limit(spark):
    """More than 4,096 slots: the fit switches to L-BFGS over the data and still beats the mean."""
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    from paidlens.operators.models import linear_regression

    rng = np.random.default_rng(3)
    n, codes = 12_000, 4_500
    code = rng.integers(0, codes, n)
    x = rng.normal(size=n)
    y = 2.0 * x + (code % 7) * 0.3 + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(f"C{c}", float(a), float(b)) for c, a, b in zip(code, x, y)],
                               f"code string, x double, {LABEL} double")
    idx = StringIndexer(inputCol="code", outputCol="ci", handleInvalid="keep").fit(df).transform(df)
    enc = OneHotEncoder(inputCols=["ci"], outputCols=["cv"], handleInvalid="keep").fit(idx).transform(idx)
    vec = VectorAssembler(inputCols=["x", "cv"], outputCol="features").transform(enc)
    assert vec.first()["features"].size > 4096
    model, _ = fit_timed(linear_regression(), vec)
    r = regression_metrics(model.transform(vec), by=None).first()
    assert np.isfinite(r["rmse"]) and r["r2"] > 0.5


def _exact_test_rmse(train, test, cols):
    from paidlens.operators.encoding import as_array

    def matrix(df):
        pdf = df.select(LABEL, *[as_array(c).alias(c) if c == "features" else F.col(c) for c in cols]).toPandas()
        parts = [np.vstack(pdf[c].to_numpy()) if c == "features" else pdf[c].to_numpy(dtype=float)[:, None]
                 for c in cols]
        x = np.hstack([*parts, np.ones((len(pdf), 1))])
        return x, pdf[LABEL].to_numpy(dtype=float)

    a, y = matrix(train)
    at, yt = matrix(test)
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return float(np.sqrt(np.mean((yt - at @ coef) ** 2)))


def test_linear_fits_within_ten_percent_of_exact_least_squares(spark, small_dir, small_run):
    data = small_run.data
    numeric = ["year", "month", "total_unique_beneficiaries", "total_claims", "paid_per_claim", "paid_per_beneficiary"]
    ours = jobs.run_numeric_only_regression(spark, small_dir).first()["rmse"]
    assert ours <= 1.1 * _exact_test_rmse(data.train, data.test, numeric)
    full = {r["model"]: r["rmse"] for r in small_run.metrics().collect()}["LinearRegression"]
    assert full <= 1.1 * _exact_test_rmse(data.train, data.test, ["features"])


def test_sample_partitions_grow_with_rows_and_slots(spark, small_dir):
    assert modeling.sample_partitions(1000, 100, least=8) == 8
    assert modeling.sample_partitions(10_000_000, 4000, least=8) == 299

    spending = read_spending(spark, small_dir)
    stages = fit_feature_model_one_pass(add_spending_features(spending))
    whole = modeling.prepare_modeling_data(spending, feature_model=stages)
    cut = modeling.prepare_modeling_data(spending, feature_model=stages, task_bytes=2**16)
    assert whole.sample.rdd.getNumPartitions() == 8
    per_task = 2**16 / 4 / len(cut.names)
    assert cut.sample.rdd.getNumPartitions() >= cut.sample.count() / per_task > 8
    assert sorted(map(repr, cut.sample.collect())) == sorted(map(repr, whole.sample.collect()))


def test_sample_partitions_leave_room_for_boosting(spark, small_dir):
    """Boosted trees read the bins of a partition three times in one task."""
    cut = modeling.prepare_modeling_data(read_spending(spark, small_dir), task_bytes=2**17)
    bins = cut.sample.count() * len(cut.names) * 4
    assert cut.sample.rdd.getNumPartitions() >= 3 * bins / 2**17 > 8

"""Entry points: one function of ``(spark, data_dir)`` per job.

``data_dir`` is a folder holding the Parquet tables ``provider_spending``,
``providers``, ``procedure_codes`` and ``spending_corrections``. Jobs that
write (reports, clean tables, scored tables) place their output under the
cluster's shared checkpoint folder and return a DataFrame of the result.

Jobs built on fitted models share one modelling run per session and data
folder, so a process that runs several of them fits the models once; each
job still works on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidlens.operators import dimensions as dims
from paidlens.operators import distribution as dist
from paidlens.operators import (
    code_bundles,
    code_pairs,
    completion,
    drivers,
    eligibility,
    forecast,
    history,
    networks,
    payment_shifts,
    peer_groups,
    prices,
    provider_sketches,
    quality,
    rankings,
    registry_matches,
    volume,
)
from paidlens.operators.encoding import (
    as_array,
    code_index_table,
    code_labels,
    code_indexer,
    complete_numeric,
    fit_feature_model_one_pass,
    numeric_inputs,
    one_hot_rows,
    slot_names,
    spread_for_vectors,
)
from paidlens.operators.evaluation import (
    monthly_error_pct,
    monthly_fit_report,
    monthly_paid_vs_predicted,
    residual_outliers,
    residuals,
    residuals_by_code,
    score,
    seasonal_cycle,
)
from paidlens.operators.explain import importance_matrix, top_coefficients, top_importances, training_cost
from paidlens.operators.features import add_spending_features, claim_period_parse, spending_features
from paidlens.operators.models import LABEL, MODEL_ORDER, default_estimators
from paidlens.operators.sampling import keyed_sample, keyed_split, native_sample, ordered_preview, with_keyed_unit
from paidlens.plans import modeling, publishing, upkeep
from paidlens.plans.diagnostics import model_diagnostic_reports
from paidlens.plans.reporting import monthly_volume_reports
from paidlens.sources.reports import write_csv_report
from paidlens.sources.spending import (
    load_spending_table,
    read_corrections,
    read_procedure_codes,
    read_providers,
    read_spending,
)
from paidlens.sources.storage import cut_lineage, data_tag, file_state, job_dir

PERIOD = ["year", "month"]

# The monthly report is first published from what was loaded or corrected before this instant.
PUBLISHED_BEFORE = "2025-07-01T00:00:00Z"


def _spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spending(spark, data_dir)


def _write_report(spark: SparkSession, data_dir: str, df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Compute a report once, write it as CSV and return the computed rows."""
    report = cut_lineage(df)
    write_csv_report(report, job_dir(spark, "reports", data_tag(data_dir), name), order)
    return report


# ------------------------------------------------------------------ loading and parsing


def run_load_spending_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six role columns of the spending table, failing early on a missing or mistyped one."""
    return load_spending_table(spark, f"{data_dir.rstrip('/')}/provider_spending.parquet")


def run_claim_period_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer claim year and month parsed from each row's claim month text (unparseable parts NULL)."""
    return claim_period_parse(_spending(spark, data_dir))


def run_spending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with period, payment ratios, clamped payment target and its log, the model label."""
    return spending_features(_spending(spark, data_dir))


def run_ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five spending rows in a stated order, numbered, for checking a load by eye."""
    return ordered_preview(_spending(spark, data_dir), 5)


def run_native_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's seeded 5% Bernoulli sample of the role columns; its size is only approximately fixed."""
    return native_sample(run_load_spending_table(spark, data_dir), 0.05, 42)


# ------------------------------------------------------------------ volume reports


def run_monthly_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per claim month, written as a single sorted CSV report (a data-quality monitor)."""
    return _write_report(spark, data_dir, volume.monthly_record_counts(_spending(spark, data_dir)), "monthly_record_counts", PERIOD)


def run_monthly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact distinct billing providers and mean payment per claim month, written as a CSV report."""
    return _write_report(spark, data_dir, volume.monthly_throughput(_spending(spark, data_dir)), "monthly_throughput", PERIOD)


def run_annual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, net payments and mean payment per claim year, written as a CSV report."""
    return _write_report(spark, data_dir, volume.annual_volume(_spending(spark, data_dir)), "annual_volume", ["year"])


def run_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of monthly row counts, the thresholds of the anomaly report."""
    return volume.volume_stats(volume.monthly_throughput(_spending(spark, data_dir)))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly throughput with months above mean + 2 deviations flagged, written as a CSV report."""
    return _write_report(spark, data_dir, volume.volume_anomalies(_spending(spark, data_dir)), "volume_anomalies", PERIOD)


def run_cumulative_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly throughput with a running total of rows across months, written as a CSV report."""
    monthly = volume.monthly_throughput(_spending(spark, data_dir))
    return _write_report(spark, data_dir, volume.cumulative_records(monthly), "cumulative_records", PERIOD)


def run_monthly_volume_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scan feeding the five monthly volume CSV reports; returns the combined monthly table."""
    spending = run_load_spending_table(spark, data_dir)
    return monthly_volume_reports(spending, job_dir(spark, "reports", data_tag(data_dir), "monthly_volume"))


def run_approx_monthly_unique_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cheaper HyperLogLog estimate of distinct billing providers per claim month."""
    return volume.approx_monthly_unique_providers(_spending(spark, data_dir))


def run_provider_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim months where a provider's row count exceeds its own mean + 2 deviations."""
    return volume.provider_volume_anomalies(_spending(spark, data_dir))


def run_load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load days whose row count exceeds the mean + 2 deviations over all load days."""
    return volume.load_volume_anomalies(_spending(spark, data_dir))


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim month, rows loaded more than 90 days after the month closed and the longest delay."""
    return volume.late_arrival_profile(_spending(spark, data_dir))


def run_monthly_paid_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net payments per claim month with the percentage change from the calendar month before."""
    return volume.monthly_paid_change(_spending(spark, data_dir))


# ------------------------------------------------------------------ quality


def run_monthly_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim month, rows and missing values in each key and measure column."""
    return quality.monthly_null_profile(_spending(spark, data_dir))


def run_reversal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim year, reversal (negative), zero-claim and zero-payment rows and the reversed amount."""
    return quality.reversal_summary(_spending(spark, data_dir))


def run_validate_and_quarantine_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every row; write valid rows and, set aside with a reason, the rest in one pass."""
    path = job_dir(spark, "tables", data_tag(data_dir), "validated_spending")
    quality.write_validated(quality.validate_spending(_spending(spark, data_dir)), path)
    return quality.read_validated(spark, path)


def run_drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exactly resubmitted spending row."""
    return quality.drop_repeated_rows(_spending(spark, data_dir))


def run_latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded version of each spending key, so restatements replace earlier rows."""
    return quality.latest_row_per_key(_spending(spark, data_dir))


def run_apply_spending_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the latest spending rows and write the merged table (rerun-safe overwrite)."""
    merged = quality.apply_corrections(_spending(spark, data_dir), read_corrections(spark, data_dir))
    path = job_dir(spark, "tables", data_tag(data_dir), "corrected_spending")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending keys submitted in several versions, with first and latest values and the payment change."""
    return quality.restatement_audit(_spending(spark, data_dir))


def run_correction_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim month, net payments before and after the corrections merge and the keys it changed."""
    return quality.correction_impact_by_month(_spending(spark, data_dir), read_corrections(spark, data_dir))


def run_spending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every spending key with the time it held, written as a table."""
    path = job_dir(spark, "tables", data_tag(data_dir), "spending_history")
    versions = history.spending_history(_spending(spark, data_dir), read_corrections(spark, data_dir))
    versions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_payment_completion_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each claim month was expected to cost in the end, and what it did cost."""
    return completion.payment_completion_estimate(_spending(spark, data_dir))


def run_payment_eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments for months in which the provider was not enrolled or the code not valid."""
    return eligibility.payment_eligibility_audit(
        _spending(spark, data_dir), read_providers(spark, data_dir), read_procedure_codes(spark, data_dir)
    )


def run_spending_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change in payments per category, split into volume, price and codes that came or went."""
    return drivers.spending_change_drivers(_spending(spark, data_dir), read_procedure_codes(spark, data_dir))


def run_codes_billed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of procedure codes that providers bill in the same month, with their lift over chance."""
    return code_pairs.codes_billed_together(_spending(spark, data_dir))


# ------------------------------------------------------------------ distributions and rankings


def run_paid_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of row payments per claim year."""
    return dist.paid_quantiles_by_year(_spending(spark, data_dir))


def run_approx_paid_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based payment percentiles per claim year in one bounded-memory pass."""
    return dist.approx_paid_quantiles_by_year(_spending(spark, data_dir))


def run_code_unit_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of payment per claim for each cleaned procedure code."""
    return dist.code_unit_cost_stats(_spending(spark, data_dir))


def run_provider_code_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose payment per claim for a code and year far exceeds their peers'."""
    return dist.provider_code_peer_outliers(_spending(spark, data_dir))


def run_code_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's exact median payment per claim per year and its change from the year before."""
    return dist.code_price_drift(_spending(spark, data_dir))


def run_code_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's calendar-month mean payment relative to its overall mean."""
    return dist.code_seasonality_index(_spending(spark, data_dir))


def run_provider_share_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim year, the top 1% providers' share of payments and the Herfindahl index."""
    return dist.provider_share_concentration(_spending(spark, data_dir))


def run_provider_churn_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim year, providers that start, continue and stop billing, with their payments."""
    return rankings.provider_churn_by_year(_spending(spark, data_dir))


def run_top_providers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten billing providers with the largest net payments in each claim year."""
    return rankings.top_providers_by_year(_spending(spark, data_dir))


def run_top_codes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cleaned procedure codes with the largest net payments in each claim year."""
    return rankings.top_codes_by_year(_spending(spark, data_dir))


def run_provider_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's net payments per year with the change from the calendar year before."""
    return rankings.provider_yoy_growth(_spending(spark, data_dir))


def run_provider_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's first and last billing month, active months and gaps between."""
    return rankings.provider_activity_span(_spending(spark, data_dir))


def run_servicing_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing provider, distinct servicing providers, self-served and unattributed rows."""
    return rankings.servicing_network_size(_spending(spark, data_dir))


# ------------------------------------------------------------------ registry and catalogue


def run_provider_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spending row with registry and catalogue attributes, unknown providers and codes kept."""
    return dims.provider_enrichment(
        _spending(spark, data_dir), read_providers(spark, data_dir), read_procedure_codes(spark, data_dir)
    )


def run_orphan_provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing numbers missing from the provider registry, with their rows and payments."""
    return dims.orphan_provider_rows(_spending(spark, data_dir), read_providers(spark, data_dir))


def run_unknown_service_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned procedure codes billed but absent from the catalogue, with their volume."""
    return dims.unknown_service_codes(_spending(spark, data_dir), read_procedure_codes(spark, data_dir))


def run_state_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, payments and distinct providers per registry state and claim month."""
    return dims.state_monthly_spending(_spending(spark, data_dir), read_providers(spark, data_dir))


def run_category_annual_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, claims and payments per catalogue category and claim year."""
    return dims.category_annual_spending(_spending(spark, data_dir), read_procedure_codes(spark, data_dir))


def run_spending_rollup_state_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net payments rolled up from state, category and year to a grand total."""
    return dims.spending_rollup_state_category_year(
        _spending(spark, data_dir), read_providers(spark, data_dir), read_procedure_codes(spark, data_dir)
    )


# ------------------------------------------------------------------ encoding and sampling


def run_service_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure codes numbered by descending frequency over all rows, with their counts."""
    return code_index_table(_spending(spark, data_dir))


def run_service_code_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's hot slot in the K + 1 wide code indicator block."""
    spending = _spending(spark, data_dir)
    return one_hot_rows(spending, code_indexer().fit(spending))


def run_numeric_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six unscaled numeric features of every row, and how many of them are missing."""
    return numeric_inputs(_spending(spark, data_dir)).select("features", "missing_inputs", LABEL)


def _assembled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    model = feature_model(spark, data_dir)
    rows = spread_for_vectors(_spending(spark, data_dir), len(slot_names(code_labels(model))))
    return model.transform(add_spending_features(rows))


def run_full_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled K + 7 feature vector (unscaled) of every row with complete numeric inputs."""
    assembled = _assembled_vectors(spark, data_dir)
    return assembled.select("year", "month", "hcpcs_code", as_array("raw_features").alias("features"), LABEL)


def run_scaled_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled vector divided slot by slot by its sample deviation, without centring."""
    assembled = _assembled_vectors(spark, data_dir)
    return assembled.select("year", "month", "hcpcs_code", as_array("features").alias("scaled_features"), LABEL)


def _assembled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_spending_features(_spending(spark, data_dir)).where(complete_numeric())


def run_keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 5% sample of assembled rows chosen by a salted hash of the row key."""
    return keyed_sample(_assembled_rows(spark, data_dir)).select(
        "billing_provider_npi_num", "hcpcs_code", "claim_from_month", "year", "month", "u"
    )


def run_keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed sample split about 80/20 into training and test rows by a second keyed hash."""
    return keyed_split(keyed_sample(_assembled_rows(spark, data_dir))).select(
        "billing_provider_npi_num", "hcpcs_code", "claim_from_month", "year", "month", "split"
    )


def run_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the full table, the keyed sample and its two parts, in one scan."""
    feats = add_spending_features(_spending(spark, data_dir))
    with_u = with_keyed_unit(feats, "sample", "u")
    marked = keyed_split(with_u.withColumn("in_sample", complete_numeric() & (F.col("u") < 0.05)))
    counts = marked.agg(
        F.count(F.lit(1)).alias("full"),
        F.count(F.when(F.col("in_sample"), 1)).alias("sample"),
        F.count(F.when(F.col("in_sample") & (F.col("split") == "train"), 1)).alias("train"),
        F.count(F.when(F.col("in_sample") & (F.col("split") == "test"), 1)).alias("test"),
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("num_records")) for s in
                      ("full", "sample", "train", "test")])
        ).alias("r")
    ).select("r.stage", "r.num_records")


# ------------------------------------------------------------------ modelling


_FEATURES: dict[tuple, PipelineModel] = {}
_DATA: dict[tuple, modeling.ModelingData] = {}
_RUNS: dict[tuple, modeling.ModelingRun] = {}


def _forget(keys: Iterable[tuple]) -> None:
    for key in keys:
        _FEATURES.pop(key, None)
        _RUNS.pop(key, None)
        if key in _DATA:
            _DATA.pop(key).release()


def _key(spark: SparkSession, data_dir: str) -> tuple:
    """Names a session and the present files of a data folder; new data never meets models of the old.

    What was fitted on earlier files of the folder is dropped.
    """
    folder = spark.sparkContext.applicationId, data_tag(data_dir)
    key = *folder, file_state(spark, f"{data_dir.rstrip('/')}/provider_spending.parquet")
    _forget([k for k in {*_FEATURES, *_DATA, *_RUNS} if k[:2] == folder and k != key])
    return key


def feature_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Code index (all rows) and scaler (all assembled rows) for ``data_dir``, fitted once per session."""
    key = _key(spark, data_dir)
    if key not in _FEATURES:
        _FEATURES[key] = fit_feature_model_one_pass(add_spending_features(_spending(spark, data_dir)))
    return _FEATURES[key]


def modeling_data(spark: SparkSession, data_dir: str) -> modeling.ModelingData:
    """Feature stages and checkpointed sample for ``data_dir``, prepared once per session."""
    key = _key(spark, data_dir)
    if key not in _DATA:
        _DATA[key] = modeling.prepare_modeling_data(_spending(spark, data_dir),
                                                    feature_model=feature_model(spark, data_dir))
    return _DATA[key]


def modeling_run(spark: SparkSession, data_dir: str, *names: str) -> modeling.ModelingRun:
    """The named models (all four by default) for ``data_dir``, each fitted once per session."""
    names = names or tuple(MODEL_ORDER)
    run = _RUNS.setdefault(_key(spark, data_dir), modeling.ModelingRun(modeling_data(spark, data_dir), {}, {}))
    missing = {n: e for n, e in default_estimators().items() if n in names and n not in run.models}
    if missing:
        fresh = modeling.train_models(run.data, missing)
        run.models.update(fresh.models)
        run.seconds.update(fresh.seconds)
    return modeling.ModelingRun(run.data, {n: run.models[n] for n in names}, {n: run.seconds[n] for n in names})


def forget_fitted() -> None:
    """Drop shared modelling runs so the next job prepares and fits afresh."""
    _forget({*_FEATURES, *_DATA, *_RUNS})


def run_spending_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling job: fit the four regressors on the keyed training rows; test RMSE and R²."""
    return modeling.model_summary(modeling_run(spark, data_dir))


def run_linear_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the linear model on the scaled K + 7 vector."""
    run = modeling_run(spark, data_dir, "LinearRegression")
    return score(run.models["LinearRegression"], run.data.test, "LinearRegression").select(
        "billing_provider_npi_num", "hcpcs_code", "year", "month", LABEL, "prediction"
    )


def run_random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and test accuracy of the 10-tree regression forest."""
    return modeling.tree_summary(modeling_run(spark, data_dir, "RandomForest"), "RandomForest")


def run_boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and test accuracy of the five-round gradient-boosted trees."""
    return modeling.tree_summary(modeling_run(spark, data_dir, "GBT"), "GBT")


def run_decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves, depth, smallest leaf and test accuracy of the single regression tree."""
    return modeling.decision_tree_summary(modeling_run(spark, data_dir, "DecisionTree"))


def run_test_set_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row scored by each of the four models."""
    return modeling_run(spark, data_dir).scored_test()


def run_test_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each model on the test rows."""
    return modeling_run(spark, data_dir).metrics().select("model", "n", "rmse")


def run_test_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination of each model on the test rows."""
    return modeling_run(spark, data_dir).metrics().select("model", "r2")


def run_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and R² of the four models side by side."""
    return modeling_run(spark, data_dir).metrics().select("model", "rmse", "r2")


def run_training_cost_table(spark: SparkSession, data_dir: str, notes: dict[str, str] | None = None) -> DataFrame:
    """Measured fit seconds against test accuracy per model, written as a CSV report."""
    run = modeling_run(spark, data_dir)
    table = training_cost(spark, run.seconds, run.metrics(), notes)
    return _write_report(spark, data_dir, table, "training_cost_table", [])


def run_top_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten feature slots with the largest absolute linear coefficients, named."""
    run = modeling_run(spark, data_dir, "LinearRegression")
    return top_coefficients(spark, run.models["LinearRegression"], run.data.names, run.data.codes, 10)


def run_top_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important feature slots of each tree model."""
    run = modeling_run(spark, data_dir, "RandomForest", "GBT", "DecisionTree")
    return top_importances(spark, run.models, run.data.names, 10)


def run_feature_importance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear |coefficient| and tree importances per feature slot, written as a CSV report."""
    run = modeling_run(spark, data_dir)
    trees = {m: run.models[m] for m in ("DecisionTree", "RandomForest", "GBT")}
    matrix = importance_matrix(spark, run.models["LinearRegression"], trees, run.data.names)
    write_csv_report(matrix.orderBy("slot").drop("slot"), job_dir(spark, "reports", data_tag(data_dir), "feature_importance_matrix"))
    return matrix.drop("slot")


def _scored(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    run = modeling_run(spark, data_dir, model)
    return score(run.models[model], run.data.test, model)


def run_monthly_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and predicted log payment per month on the boosted-tree test set (CSV)."""
    return _write_report(spark, data_dir, monthly_fit_report(_scored(spark, data_dir, "GBT")), "monthly_fit_report", PERIOD)


def run_monthly_error_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed percentage gap of predicted and actual monthly means on the boosted-tree test set (CSV)."""
    return _write_report(spark, data_dir, monthly_error_pct(_scored(spark, data_dir, "GBT")), "monthly_error_pct", PERIOD)


def run_monthly_paid_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dollar payment, mean log prediction and rows per month on the forest test set."""
    return monthly_paid_vs_predicted(_scored(spark, data_dir, "RandomForest"))


def run_seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal means over the test rows (every test row, labelled or not)."""
    data = modeling_data(spark, data_dir)
    test_rows = data.sample.where(F.col("split") == "test")
    return _write_report(spark, data_dir, seasonal_cycle(test_rows), "seasonal_cycle", ["month"])


def run_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, prediction and residual of each test row under the linear model (CSV)."""
    res = residuals(_scored(spark, data_dir, "LinearRegression"))
    write_csv_report(res, job_dir(spark, "reports", data_tag(data_dir), "test_residuals"), single_file=False)
    return res


def _residuals_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return residuals(_scored(spark, data_dir, "LinearRegression"),
                     keep=["billing_provider_npi_num", "hcpcs_code", "year", "month"])


def run_residual_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose linear-model residual lies beyond three deviations."""
    return residual_outliers(_residuals_with_keys(spark, data_dir), 3.0)


def run_residuals_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual and RMSE of the linear model per stored procedure code."""
    return residuals_by_code(_residuals_with_keys(spark, data_dir))


def run_full_table_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every assembled row with the boosted trees and write the scored table."""
    scored = modeling.full_table_scoring(_spending(spark, data_dir), modeling_run(spark, data_dir, "GBT"), "GBT")
    path = job_dir(spark, "tables", data_tag(data_dir), "scored_spending")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test error of single trees of depth 1 to 5."""
    return modeling.tree_depth_sweep(modeling_data(spark, data_dir))


def run_cross_validated_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold keyed cross-validation error of the linear model over the labelled sample."""
    return modeling.cross_validated_linear(modeling_data(spark, data_dir))


def run_leakage_free_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four models refitted without the payment ratios, compared with the full feature set."""
    return modeling.leakage_free_regression(modeling_run(spark, data_dir))


def run_numeric_only_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear baseline on the six unscaled numeric features over the keyed split."""
    return modeling.numeric_only_regression(modeling_data(spark, data_dir))


def run_capped_forest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric-only forest on at most 100,000 sampled rows with its own 80/20 split."""
    return modeling.capped_forest_baseline(modeling_data(spark, data_dir))


def run_model_diagnostic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnostics job: write every model report as CSV; returns what was written."""
    return model_diagnostic_reports(modeling_run(spark, data_dir), job_dir(spark, "reports", data_tag(data_dir), "diagnostics"))


# ------------------------------------------------------------------ upkeep and provider analysis


def run_refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly report once, then work out only the claim months again that later loads and corrections touch."""
    folder = job_dir(spark, "tables", data_tag(data_dir), "monthly_report")
    spending, corrections = _spending(spark, data_dir), read_corrections(spark, data_dir)
    if not upkeep.is_published(spark, folder):
        upkeep.publish_monthly_report(spending, corrections, folder, PUBLISHED_BEFORE)
    upkeep.refresh_monthly_report(spending, corrections, folder)
    return upkeep.read_monthly_report(spark, folder)


def run_published_spending_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published table from the feed and its corrections; return the account of rows and dollars per step."""
    folder = job_dir(spark, "tables", data_tag(data_dir), "published_spending")
    return publishing.publish_spending(_spending(spark, data_dir), read_corrections(spark, data_dir), folder)


def run_category_spending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's monthly payments for the coming year and test the method on the last; written as a table."""
    path = job_dir(spark, "tables", data_tag(data_dir), "category_forecast")
    found = forecast.category_spending_forecast(_spending(spark, data_dir), read_procedure_codes(spark, data_dir))
    found.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_providers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch of the billing providers per claim month, and answer every period from the sketches."""
    path = job_dir(spark, "tables", data_tag(data_dir), "provider_sketches")
    provider_sketches.monthly_provider_sketches(_spending(spark, data_dir)).coalesce(1).write.mode("overwrite").parquet(path)
    return provider_sketches.providers_in_any_period(spark.read.parquet(path))


def run_provider_billing_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of providers tied together by billing for each other, and how tightly knit each one's surroundings are."""
    return networks.provider_billing_networks(_spending(spark, data_dir))


def run_providers_registered_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers with a very similar name to another one in the same state, which may be the same provider."""
    return registry_matches.providers_registered_twice(read_providers(spark, data_dir))


def run_price_since_last_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's price against the provider's last earlier price for the same code."""
    return prices.price_since_last_bill(_spending(spark, data_dir))


def run_provider_payment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a provider's payments moved to a lasting new level."""
    return payment_shifts.provider_payment_shifts(_spending(spark, data_dir))


def run_codes_billed_in_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more codes that providers regularly bill in the same month."""
    return code_bundles.codes_billed_in_bundles(_spending(spark, data_dir))


def run_provider_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing providers grouped by the mix of codes they bill."""
    return peer_groups.provider_peer_groups(_spending(spark, data_dir))


__all__ = [n for n in dir() if n.startswith("run_")] + ["feature_model", "modeling_run", "modeling_data", "forget_fitted"]

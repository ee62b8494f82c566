"""Jobs whose result the tables fully determine, checked against DuckDB SQL.

Run on the odd tables (NULLs, repeated rows and keys, dirty text) and on the
smallest scale.
"""

from __future__ import annotations

import pytest

from paidlens.operators import (
    code_pairs,
    completion,
    dimensions,
    distribution,
    drivers,
    eligibility,
    encoding,
    features,
    history,
    quality,
    rankings,
    sampling,
    volume,
)
from paidlens.plans import jobs
from paidlens.streaming import jobs as stream_jobs

from .conftest import assert_matches_sql

CASES = [
    (jobs.run_spending_history, history.SPENDING_HISTORY_SQL),
    (jobs.run_payment_completion_estimate, completion.PAYMENT_COMPLETION_ESTIMATE_SQL),
    (jobs.run_payment_eligibility_audit, eligibility.PAYMENT_ELIGIBILITY_AUDIT_SQL),
    (jobs.run_spending_change_drivers, drivers.SPENDING_CHANGE_DRIVERS_SQL),
    (jobs.run_codes_billed_together, code_pairs.CODES_BILLED_TOGETHER_SQL),
    (jobs.run_provider_volume_anomalies, volume.PROVIDER_VOLUME_ANOMALIES_SQL),
    (jobs.run_paid_quantiles_by_year, distribution.PAID_QUANTILES_BY_YEAR_SQL),
    (jobs.run_code_unit_cost_stats, distribution.CODE_UNIT_COST_STATS_SQL),
    (jobs.run_reversal_summary, quality.REVERSAL_SUMMARY_SQL),
    (jobs.run_monthly_null_profile, quality.MONTHLY_NULL_PROFILE_SQL),
    (jobs.run_service_code_index, encoding.SERVICE_CODE_INDEX_SQL),
    (jobs.run_service_code_one_hot, encoding.SERVICE_CODE_ONE_HOT_SQL),
    (jobs.run_keyed_sample, sampling.KEYED_SAMPLE_SQL),
    (jobs.run_keyed_train_test_split, sampling.KEYED_TRAIN_TEST_SPLIT_SQL),
    (jobs.run_table_sizes, sampling.TABLE_SIZES_SQL),
    (jobs.run_ordered_preview, sampling.ORDERED_PREVIEW_SQL),
    (jobs.run_provider_enrichment, dimensions.PROVIDER_ENRICHMENT_SQL),
    (jobs.run_orphan_provider_rows, dimensions.ORPHAN_PROVIDER_ROWS_SQL),
    (jobs.run_unknown_service_codes, dimensions.UNKNOWN_SERVICE_CODES_SQL),
    (jobs.run_state_monthly_spending, dimensions.STATE_MONTHLY_SPENDING_SQL),
    (jobs.run_category_annual_spending, dimensions.CATEGORY_ANNUAL_SPENDING_SQL),
    (jobs.run_spending_rollup_state_category_year, dimensions.SPENDING_ROLLUP_STATE_CATEGORY_YEAR_SQL),
    (jobs.run_top_providers_by_year, rankings.TOP_PROVIDERS_BY_YEAR_SQL),
    (jobs.run_top_codes_by_year, rankings.TOP_CODES_BY_YEAR_SQL),
    (jobs.run_provider_yoy_growth, rankings.PROVIDER_YOY_GROWTH_SQL),
    (jobs.run_provider_activity_span, rankings.PROVIDER_ACTIVITY_SPAN_SQL),
    (jobs.run_servicing_network_size, rankings.SERVICING_NETWORK_SIZE_SQL),
    (jobs.run_validate_and_quarantine_spending, quality.VALIDATE_AND_QUARANTINE_SQL),
    (jobs.run_drop_repeated_rows, quality.DROP_REPEATED_ROWS_SQL),
    (jobs.run_latest_row_per_key, quality.LATEST_ROW_PER_KEY_SQL),
    (jobs.run_apply_spending_corrections, quality.APPLY_SPENDING_CORRECTIONS_SQL),
    (jobs.run_load_volume_anomalies, volume.LOAD_VOLUME_ANOMALIES_SQL),
    (jobs.run_late_arrival_profile, volume.LATE_ARRIVAL_PROFILE_SQL),
    (jobs.run_monthly_paid_change, volume.MONTHLY_PAID_CHANGE_SQL),
    (jobs.run_monthly_volume_reports, volume.MONTHLY_VOLUME_REPORTS_SQL),
    (jobs.run_load_spending_table, features.LOAD_SPENDING_TABLE_SQL),
    (jobs.run_claim_period_parse, features.CLAIM_PERIOD_PARSE_SQL),
    (jobs.run_spending_features, features.SPENDING_FEATURES_SQL),
    (jobs.run_monthly_record_counts, volume.MONTHLY_RECORD_COUNTS_SQL),
    (jobs.run_monthly_throughput, volume.MONTHLY_THROUGHPUT_SQL),
    (jobs.run_annual_volume, volume.ANNUAL_VOLUME_SQL),
    (jobs.run_volume_stats, volume.VOLUME_STATS_SQL),
    (jobs.run_volume_anomalies, volume.VOLUME_ANOMALIES_SQL),
    (jobs.run_cumulative_records, volume.CUMULATIVE_RECORDS_SQL),
    (jobs.run_restatement_audit, quality.RESTATEMENT_AUDIT_SQL),
    (jobs.run_provider_churn_by_year, rankings.PROVIDER_CHURN_BY_YEAR_SQL),
    (jobs.run_code_price_drift, distribution.CODE_PRICE_DRIFT_SQL),
    (jobs.run_code_seasonality_index, distribution.CODE_SEASONALITY_INDEX_SQL),
    (jobs.run_provider_share_concentration, distribution.PROVIDER_SHARE_CONCENTRATION_SQL),
    (jobs.run_correction_impact_by_month, quality.CORRECTION_IMPACT_BY_MONTH_SQL),
    (stream_jobs.run_streaming_monthly_throughput, volume.MONTHLY_THROUGHPUT_SQL),
    (stream_jobs.run_streaming_dedup_ingest, quality.DROP_REPEATED_ROWS_SQL),
    (stream_jobs.run_incremental_spending_ingest, quality.CLEAN_SPENDING_SQL),
    (stream_jobs.run_streaming_corrections_upsert, quality.LATEST_UPSERT_CORRECTIONS_SQL),
    (stream_jobs.run_daily_load_volume, volume.DAILY_LOAD_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:17], ids=[c[0].__name__.removeprefix("run_") for c in CASES[:17]])
def test_matches_sql_at_small_scale(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)

"""Hot keys: one provider billing a third of all rows, one row copied many times.

The skewed table is derived from the odd tables by the test (made up for the
test, not real billing data). Results must equal the SQL statement of each
job; the plans combine rows map-side before any shuffle on the hot key.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paidlens.operators import dimensions, quality, rankings, volume
from paidlens.operators.joins import attach_attributes, broadcast_if_small
from paidlens.plans import jobs

from .conftest import assert_matches_sql
from .test_plans import plan_of

HOT = "1999999999"


@pytest.fixture(scope="module")
def skewed_dir(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    spending = spark.read.parquet(f"{odd_dir}/provider_spending.parquet")
    hot = F.when(F.abs(F.hash("hcpcs_code", "claim_from_month", "loaded_at")) % 3 == 0, F.lit(HOT))
    shifted = spending.withColumn("billing_provider_npi_num", F.coalesce(hot, F.col("billing_provider_npi_num")))
    copies = shifted.limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("copy")
    shifted.unionByName(copies).write.parquet(str(folder / "provider_spending.parquet"))
    for t in ("providers", "procedure_codes", "spending_corrections"):
        spark.read.parquet(f"{odd_dir}/{t}.parquet").write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


CASES = [
    (jobs.run_monthly_throughput, volume.MONTHLY_THROUGHPUT_SQL),
    (jobs.run_provider_volume_anomalies, volume.PROVIDER_VOLUME_ANOMALIES_SQL),
    (jobs.run_latest_row_per_key, quality.LATEST_ROW_PER_KEY_SQL),
    (jobs.run_drop_repeated_rows, quality.DROP_REPEATED_ROWS_SQL),
    (jobs.run_apply_spending_corrections, quality.APPLY_SPENDING_CORRECTIONS_SQL),
    (jobs.run_servicing_network_size, rankings.SERVICING_NETWORK_SIZE_SQL),
    (jobs.run_top_providers_by_year, rankings.TOP_PROVIDERS_BY_YEAR_SQL),
    (jobs.run_provider_enrichment, dimensions.PROVIDER_ENRICHMENT_SQL),
    (jobs.run_state_monthly_spending, dimensions.STATE_MONTHLY_SPENDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_hot_provider_and_copies(spark, skewed_dir, job, sql):
    assert_matches_sql(job(spark, skewed_dir), skewed_dir, sql)


def test_hot_provider_really_is_a_third(spark, skewed_dir):
    df = spark.read.parquet(f"{skewed_dir}/provider_spending.parquet")
    share = df.where(F.col("billing_provider_npi_num") == HOT).count() / df.count()
    assert share > 0.3


def test_large_registry_falls_back_to_a_shuffled_join(spark, skewed_dir):
    spending = spark.read.parquet(f"{skewed_dir}/provider_spending.parquet")
    providers = spark.read.parquet(f"{skewed_dir}/providers.parquet")
    small_limit = broadcast_if_small(providers.select("npi", "state"), max_rows=10)
    joined = spending.join(small_limit, spending["billing_provider_npi_num"] == small_limit["npi"], "left")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(joined)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert joined.count() == spending.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_providers_are_not_shuffled_to_a_large_registry(spark, skewed_dir):
    key = "billing_provider_npi_num"
    spending = spark.read.parquet(f"{skewed_dir}/provider_spending.parquet").select(key, "total_paid")
    registry = spark.read.parquet(f"{skewed_dir}/providers.parquet").select(F.col("npi").alias(key), "state")
    registry = registry.where(F.col(key).isNotNull()).dropDuplicates([key])
    registry = registry.union(spark.createDataFrame([(HOT, "XX")], registry.schema))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = attach_attributes(spending, registry, key, max_rows=10)
        plan = plan_of(split)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
        whole = spending.join(registry, key, "left")
        assert Counter(map(tuple, split.collect())) == Counter(map(tuple, whole.collect()))
        assert split.where(F.col("state") == "XX").count() == spending.where(F.col(key) == HOT).count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

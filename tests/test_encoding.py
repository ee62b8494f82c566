"""Code index, one-hot block, assembly and scaling on rows built by the tests."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from paidlens.operators.encoding import code_index_table, code_indexer, fit_feature_model, one_hot_rows


def test_index_by_frequency_then_code(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "hcpcs_code string")
    table = {r["hcpcs_code"]: r["code_index"] for r in code_index_table(df).collect()}
    assert table == {"a": 0, "b": 1, "c": 2}
    model = code_indexer().fit(df)
    assert list(model.labels) == ["a", "b", "c"]
    probe = spark.createDataFrame([("a",), ("zz",), (None,)], "hcpcs_code string")
    hot = [(r["hcpcs_code"], r["hot_slot"], r["width"]) for r in one_hot_rows(probe, model).collect()]
    assert sorted(hot, key=repr) == sorted([("a", 0, 4), ("zz", 3, 4), (None, 3, 4)], key=repr)


def test_scaler_divides_by_sample_deviation_without_centring(spark):
    # Feature rows made up for the test: month runs 1-6, two slots are constant.
    rows = [(2020, m, 1, 1, float(m), 5.0, "X" if m % 2 else "Y", 1.0) for m in range(1, 7)]
    df = spark.createDataFrame(
        rows, "year int, month int, total_unique_beneficiaries long, total_claims long, paid_per_claim double, "
              "paid_per_beneficiary double, hcpcs_code string, log_total_paid_target double")
    model = fit_feature_model(df)
    out = model.transform(df).select("month", vector_to_array("features").alias("f"),
                                     vector_to_array("raw_features").alias("raw")).orderBy("month").collect()
    assert len(out[0]["f"]) == 2 + 7
    for r in out:
        assert r["f"][1] == pytest.approx(r["month"] / 1.870829, rel=1e-6)
        assert r["f"][0] == 0.0 and r["f"][5] == 0.0          # constant slots become 0
        assert r["raw"][8] == 0.0 and r["f"][8] == 0.0        # unused missing-code slot stays zero
        assert sum(r["raw"][6:]) == 1.0                       # exactly one hot code slot


def test_assembly_drops_rows_with_missing_inputs(spark):
    rows = [(2020, 1, 1, 1, 1.0, 1.0, "A", 1.0), (2020, 2, None, 1, 1.0, 1.0, "A", 1.0),
            (2020, 3, 1, 1, float("nan"), 1.0, "A", 1.0)]
    df = spark.createDataFrame(
        rows, "year int, month int, total_unique_beneficiaries long, total_claims long, paid_per_claim double, "
              "paid_per_beneficiary double, hcpcs_code string, log_total_paid_target double")
    out = fit_feature_model(df).transform(df)
    assert [r["month"] for r in out.select("month").collect()] == [1]
    assert out.where(F.col("features").isNull()).count() == 0


def test_one_pass_fit_equals_pipeline_fit(spark, odd_dir):
    import numpy as np

    from paidlens.operators.encoding import fit_feature_model_one_pass
    from paidlens.operators.features import add_spending_features
    from paidlens.sources.spending import read_spending

    feats = add_spending_features(read_spending(spark, odd_dir))
    two = fit_feature_model(feats)
    one = fit_feature_model_one_pass(feats)
    assert list(two.stages[0].labels) == list(one.stages[0].labels)
    sd = two.stages[3].std.toArray()
    inv = one.stages[3].getScalingVec().toArray()
    expected = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    assert np.allclose(inv, expected, rtol=1e-12, atol=0.0)
    a = two.transform(feats).select(vector_to_array("features").alias("f")).collect()
    b = one.transform(feats).select(vector_to_array("features").alias("f")).collect()
    assert len(a) == len(b)
    assert all(np.allclose(x.f, y.f, rtol=1e-12, atol=0.0) for x, y in zip(a[:500], b[:500]))


def test_numeric_inputs_fail_where_all_are_required(spark):
    from paidlens.operators.encoding import MissingFeatureInput, numeric_inputs

    # Rows made up for the test; the second has suppressed beneficiaries.
    rows = [("2020-01", 1, 1, 1.0), ("2020-02", None, 1, 1.0)]
    df = spark.createDataFrame(rows, "claim_from_month string, total_unique_beneficiaries long, total_claims long, "
                                     "total_paid double")
    with pytest.raises(MissingFeatureInput, match="1 rows"):
        numeric_inputs(df, strict=True)
    complete = numeric_inputs(df.where("total_unique_beneficiaries IS NOT NULL"), strict=True)
    assert complete.first()["features"] == [2020.0, 1.0, 1.0, 1.0, 1.0, 1.0]


def test_numeric_inputs_count_what_is_missing(spark, small_dir):
    from paidlens.operators.encoding import MissingFeatureInput, numeric_inputs
    from paidlens.sources.spending import read_spending

    spending = read_spending(spark, small_dir)
    rows = numeric_inputs(spending).cache()
    assert rows.count() == spending.count()
    assert rows.where("(features IS NULL) <> (missing_inputs > 0)").count() == 0
    incomplete = rows.where("missing_inputs > 0").count()
    with pytest.raises(MissingFeatureInput, match=f"^{incomplete} rows"):
        numeric_inputs(spending, strict=True)


def test_models_of_replaced_files_are_dropped(spark, small_dir, tmp_path):
    from paidlens.plans import jobs

    source = spark.read.parquet(f"{small_dir}/provider_spending.parquet")
    target = str(tmp_path / "provider_spending.parquet")
    held = set(jobs._FEATURES)
    for rows in (source, source.where("total_claims > 5")):
        rows.write.mode("overwrite").parquet(target)
        model = jobs.feature_model(spark, str(tmp_path))
        assert len(set(jobs._FEATURES) - held) == 1
        assert jobs.feature_model(spark, str(tmp_path)) is model


def test_vectors_are_built_in_even_shares(spark):
    from paidlens.operators.encoding import spread_for_vectors

    one_file = spark.range(1000).coalesce(1)
    spread = spread_for_vectors(one_file, slots=100, task_bytes=100_000)
    shares = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) == 8 and sum(shares) == 1000 and max(shares) <= 130

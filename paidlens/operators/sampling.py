"""Samples, splits, previews and table sizes.

Keyed sampling decides each row from a salted hash of its key, so the same
rows are chosen on every run, at every partitioning and cluster size, and
the filter runs inside the scan stage without a shuffle. Native sampling is
Spark's seeded Bernoulli sampler, whose choice depends on the layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.functions.keyed_hash import keyed_unit, keyed_unit_sql

SAMPLE_KEY = ["billing_provider_npi_num", "hcpcs_code", "claim_from_month"]
ROLE_COLUMNS = [
    "billing_provider_npi_num",
    "hcpcs_code",
    "claim_from_month",
    "total_unique_beneficiaries",
    "total_claims",
    "total_paid",
]


def with_keyed_unit(df: DataFrame, salt: str, out: str, keys: Sequence[str] = SAMPLE_KEY, seed: int = 42) -> DataFrame:
    return df.withColumn(out, keyed_unit(list(keys), salt, seed))


def keyed_sample(df: DataFrame, fraction: float = 0.05, seed: int = 42, salt: str = "sample",
                 keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Rows whose keyed number ``u`` (salt ``sample``) is below ``fraction``; adds ``u``."""
    return with_keyed_unit(df, salt, "u", keys, seed).where(F.col("u") < fraction)


def keyed_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42, salt: str = "split",
                keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Add ``split`` = 'train' when the keyed number (salt ``split``) is below ``train_fraction``."""
    v = keyed_unit(list(keys), salt, seed)
    return df.withColumn("split", F.when(v < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def keyed_fold(df: DataFrame, folds: int = 5, seed: int = 42, salt: str = "fold",
               keys: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Add ``fold`` = floor(folds * w) for a keyed number ``w`` (salt ``fold``)."""
    w = keyed_unit(list(keys), salt, seed)
    return df.withColumn("fold", F.floor(w * folds).cast("int"))


def native_sample(df: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Spark's seeded Bernoulli sample without replacement; size only approximately fixed."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_rows(df: DataFrame, fraction: float = 0.05, seed: int = 42,
                keys: Sequence[str] | None = None) -> DataFrame:
    """A ``fraction`` sample: keyed (repeatable at any layout) when ``keys`` are given, else Bernoulli."""
    if keys:
        return keyed_sample(df, fraction, seed, keys=keys).drop("u")
    return native_sample(df, fraction, seed)


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42,
                     keys: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split: by a keyed hash when ``keys`` are given, else Spark's random split."""
    if keys:
        share = weights[0] / (weights[0] + weights[1])
        marked = keyed_split(df, share, seed, keys=keys)
        return (marked.where(F.col("split") == "train").drop("split"),
                marked.where(F.col("split") == "test").drop("split"))
    train, test = df.randomSplit(list(weights), seed)
    return train, test


def take_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows; repeatable when ``order_by`` is given (ascending, NULLs first)."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def sort_by_period(df: DataFrame, cols: Sequence[str] = ("year", "month")) -> DataFrame:
    """Ascending total order by period columns, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def ordered_preview(df: DataFrame, n: int = 5,
                    order: Sequence[str] = ("billing_provider_npi_num", "hcpcs_code", "claim_from_month",
                                            "total_paid", "total_claims", "total_unique_beneficiaries")) -> DataFrame:
    """The first ``n`` rows in a stated order (NULLs first), numbered by ``pos``.

    ``orderBy(...).limit(n)`` becomes a per-partition top-n, so only n rows
    per task travel to the final merge.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*keys)).cast("int")).select(
        "pos", *ROLE_COLUMNS
    )


ORDERED_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY billing_provider_npi_num NULLS FIRST, hcpcs_code NULLS FIRST,
         claim_from_month NULLS FIRST, total_paid NULLS FIRST, total_claims NULLS FIRST,
         total_unique_beneficiaries NULLS FIRST)::INTEGER AS pos,
       billing_provider_npi_num, hcpcs_code, claim_from_month, total_unique_beneficiaries, total_claims, total_paid
FROM provider_spending
ORDER BY pos LIMIT 5
"""

_KEY_SQL = ["billing_provider_npi_num", "hcpcs_code", "claim_from_month"]
SAMPLE_U_SQL = keyed_unit_sql(_KEY_SQL, "sample")
SPLIT_V_SQL = keyed_unit_sql(_KEY_SQL, "split")
FOLD_W_SQL = keyed_unit_sql(_KEY_SQL, "fold")

_PERIODS_SQL = """TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) AS year,
       TRY_CAST(substring(claim_from_month, 6, 2) AS INTEGER) AS month"""
_COMPLETE_SQL = """year IS NOT NULL AND month IS NOT NULL AND total_unique_beneficiaries IS NOT NULL
        AND total_claims IS NOT NULL
        AND (total_paid IS NOT NULL OR (total_claims <= 0 AND total_unique_beneficiaries <= 0))"""

KEYED_SAMPLE_SQL = f"""
WITH p AS (SELECT *, {_PERIODS_SQL} FROM provider_spending),
u AS (SELECT billing_provider_npi_num, hcpcs_code, claim_from_month, year, month, {SAMPLE_U_SQL} AS u
      FROM p WHERE {_COMPLETE_SQL})
SELECT * FROM u WHERE u < 0.05
"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"""
WITH s AS ({KEYED_SAMPLE_SQL})
SELECT billing_provider_npi_num, hcpcs_code, claim_from_month, year, month,
       CASE WHEN {SPLIT_V_SQL} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM s
"""

TABLE_SIZES_SQL = f"""
WITH s AS ({KEYED_TRAIN_TEST_SPLIT_SQL})
SELECT 'full' AS stage, (SELECT count(*) FROM provider_spending) AS num_records
UNION ALL SELECT 'sample', count(*) FROM s
UNION ALL SELECT 'train', count(*) FROM s WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM s WHERE split = 'test'
"""

"""Data-quality profiles, validation, de-duplication and the corrections merge.

De-duplication and "latest version wins" are written as aggregations
(``distinct`` and ``max`` over an ordered struct) rather than ranking windows:
aggregates combine map-side, so a key that holds a large share of the rows
is reduced in parallel before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.functions.money import dollars, money_sum, money_sum_sql, money_units
from paidlens.functions.periods import valid_calendar_month
from paidlens.operators.features import MONTH_SQL, YEAR_SQL, parse_period
from paidlens.sources.spending import SPENDING_COLUMNS, SPENDING_SCHEMA

KEY_COLUMNS = ["billing_provider_npi_num", "servicing_provider_npi_num", "hcpcs_code", "year", "month"]
MEASURES = ["total_unique_beneficiaries", "total_claims", "total_paid"]


def _with_period(df: DataFrame) -> DataFrame:
    return df if "year" in df.columns and "month" in df.columns else parse_period(df)


def monthly_null_profile(spending: DataFrame) -> DataFrame:
    """Rows per claim month and the number of NULLs in each key and measure column."""
    nulls = {
        "null_servicing": "servicing_provider_npi_num",
        "null_code": "hcpcs_code",
        "null_beneficiaries": "total_unique_beneficiaries",
        "null_claims": "total_claims",
        "null_paid": "total_paid",
    }
    aggs = [F.count(F.lit(1)).alias("num_records")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(name) for name, c in nulls.items()]
    return _with_period(spending).groupBy("year", "month").agg(*aggs)


MONTHLY_NULL_PROFILE_SQL = f"""
SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month, count(*) AS num_records,
       count(*) FILTER (WHERE servicing_provider_npi_num IS NULL) AS null_servicing,
       count(*) FILTER (WHERE hcpcs_code IS NULL) AS null_code,
       count(*) FILTER (WHERE total_unique_beneficiaries IS NULL) AS null_beneficiaries,
       count(*) FILTER (WHERE total_claims IS NULL) AS null_claims,
       count(*) FILTER (WHERE total_paid IS NULL) AS null_paid
FROM provider_spending GROUP BY 1, 2
"""


def reversal_summary(spending: DataFrame) -> DataFrame:
    """Per claim year: rows, reversal rows and amount, zero-claim and zero-payment rows."""
    paid, claims = F.col("total_paid"), F.col("total_claims")
    return _with_period(spending).groupBy("year").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count(F.when(paid < 0, 1)).alias("reversal_rows"),
        F.coalesce(dollars(F.sum(F.when(paid < 0, money_units(paid)))), F.lit(0.0)).alias("reversal_paid"),
        F.count(F.when(claims == 0, 1)).alias("zero_claim_rows"),
        F.count(F.when(paid == 0, 1)).alias("zero_paid_rows"),
    )


REVERSAL_SUMMARY_SQL = f"""
SELECT {YEAR_SQL} AS year, count(*) AS num_records,
       count(*) FILTER (WHERE total_paid < 0) AS reversal_rows,
       coalesce({money_sum_sql("total_paid", "total_paid < 0")}, 0.0) AS reversal_paid,
       count(*) FILTER (WHERE total_claims = 0) AS zero_claim_rows,
       count(*) FILTER (WHERE total_paid = 0) AS zero_paid_rows
FROM provider_spending GROUP BY 1
"""


def validate_spending(spending: DataFrame) -> DataFrame:
    """Every row with ``valid`` and the first failed rule as ``reason``.

    Rules in order: ``bad_month`` (year or month missing, or month outside
    1-12), ``missing_code`` (NULL or blank code), ``missing_paid``.
    """
    df = _with_period(spending)
    code_blank = F.col("hcpcs_code").isNull() | (F.trim(F.col("hcpcs_code")) == "")
    reason = (
        F.when(~valid_calendar_month("year", "month") | F.col("year").isNull() | F.col("month").isNull(),
               F.lit("bad_month"))
        .when(code_blank, F.lit("missing_code"))
        .when(F.col("total_paid").isNull(), F.lit("missing_paid"))
    )
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_and_quarantine(spending: DataFrame) -> DataFrame:
    """The eight input columns plus ``valid`` and ``reason``, one row per input row."""
    return validate_spending(spending).select(*SPENDING_COLUMNS, "valid", "reason")


VALIDATE_AND_QUARANTINE_SQL = f"""
WITH p AS (SELECT *, {YEAR_SQL} AS y, {MONTH_SQL} AS m FROM provider_spending),
r AS (SELECT *, CASE WHEN y IS NULL OR m IS NULL OR m NOT BETWEEN 1 AND 12 THEN 'bad_month'
                     WHEN hcpcs_code IS NULL OR trim(hcpcs_code) = '' THEN 'missing_code'
                     WHEN total_paid IS NULL THEN 'missing_paid' END AS reason FROM p)
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month,
       total_unique_beneficiaries, total_claims, total_paid, loaded_at, reason IS NULL AS valid, reason
FROM r
"""


def write_validated(checked: DataFrame, path: str) -> None:
    """Write checked rows in one pass: valid ones below ``valid=true``, the rest with reason below ``valid=false``."""
    rows = checked.select(*SPENDING_COLUMNS, "year", "month", "reason", "valid")
    rows.write.mode("overwrite").partitionBy("valid").parquet(path)


def read_validated(spark, path: str) -> DataFrame:
    """All written rows: the eight columns plus ``valid`` and ``reason``."""
    fields = [*SPENDING_SCHEMA.fields, T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*SPENDING_COLUMNS, "valid", "reason")


def drop_repeated_rows(spending: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (all eight columns, NULL equal to NULL)."""
    return spending.select(*SPENDING_COLUMNS).distinct()


DROP_REPEATED_ROWS_SQL = """
SELECT DISTINCT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month,
       total_unique_beneficiaries, total_claims, total_paid, loaded_at
FROM provider_spending
"""


def _spending_key(df: DataFrame) -> DataFrame:
    return _with_period(df).withColumn("hcpcs_code", F.upper(F.trim("hcpcs_code")))


def latest_row_per_key(spending: DataFrame) -> DataFrame:
    """The latest loaded version of each spending key.

    Key: billing and servicing provider, trimmed upper-cased code, parsed year
    and month (NULLs group together). Ties on ``loaded_at`` go to the greatest
    paid, then claims, then beneficiaries, NULL lowest. Written as a ``max``
    over an ordered struct so it aggregates map-side.
    """
    df = _spending_key(spending)
    best = F.max(F.struct("loaded_at", "total_paid", "total_claims", "total_unique_beneficiaries")).alias("best")
    return df.groupBy(*KEY_COLUMNS).agg(best).select(
        *KEY_COLUMNS, *[F.col(f"best.{m}").alias(m) for m in MEASURES], F.col("best.loaded_at").alias("loaded_at")
    )


LATEST_ROW_PER_KEY_SQL = f"""
WITH k AS (SELECT billing_provider_npi_num, servicing_provider_npi_num, upper(trim(hcpcs_code)) AS hcpcs_code,
                  {YEAR_SQL} AS year, {MONTH_SQL} AS month, total_unique_beneficiaries, total_claims,
                  total_paid, loaded_at FROM provider_spending),
r AS (SELECT *, row_number() OVER (
        PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month
        ORDER BY loaded_at DESC, total_paid DESC NULLS LAST, total_claims DESC NULLS LAST,
                 total_unique_beneficiaries DESC NULLS LAST) AS rn FROM k)
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month,
       total_unique_beneficiaries, total_claims, total_paid, loaded_at
FROM r WHERE rn = 1
"""


def key_events(spending: DataFrame, corrections: DataFrame) -> DataFrame:
    """Spending rows and corrections as events on their keys.

    ``version`` orders a key's events: later ones first, then corrections
    before spending rows, the larger ``correction_id``, and the greatest paid,
    claims and beneficiaries, NULL lowest.
    """
    feed = _spending_key(spending).select(
        *KEY_COLUMNS, F.col("loaded_at").alias("event_at"), F.lit(0).alias("priority"),
        F.lit(None).cast("long").alias("correction_id"), *MEASURES,
        F.lit(False).alias("is_delete"), F.lit("feed").alias("source"),
    )
    merged = _spending_key(corrections).select(
        *KEY_COLUMNS, F.col("corrected_at").alias("event_at"), F.lit(1).alias("priority"), "correction_id", *MEASURES,
        (F.lower(F.trim("action")) == "delete").alias("is_delete"), F.lit("correction").alias("source"),
    )
    version = F.struct("event_at", "priority", "correction_id", *reversed(MEASURES), "is_delete", "source")
    return feed.unionByName(merged).select(*KEY_COLUMNS, version.alias("version"))


def apply_corrections(spending: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge a corrections feed into the latest spending rows.

    Per key the latest event wins, a correction beats a spending row at the
    same instant, and the larger ``correction_id`` wins among corrections at
    one instant. A winning delete removes the key; corrections for unknown
    keys insert it. ``spending`` may hold all versions of a key or the latest.
    """
    merged = key_events(spending, corrections).groupBy(*KEY_COLUMNS).agg(F.max("version").alias("w"))
    return merged.where(~F.col("w.is_delete")).select(
        *KEY_COLUMNS,
        *[F.col(f"w.{m}").alias(m) for m in MEASURES],
        F.col("w.event_at").alias("updated_at"),
        F.col("w.source").alias("source"),
    )


APPLY_SPENDING_CORRECTIONS_SQL = f"""
WITH latest AS ({LATEST_ROW_PER_KEY_SQL}),
ev AS (
  SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month,
         loaded_at AS event_at, 0 AS priority, CAST(NULL AS BIGINT) AS correction_id, 'feed' AS source,
         false AS is_delete, total_unique_beneficiaries, total_claims, total_paid FROM latest
  UNION ALL
  SELECT billing_provider_npi_num, servicing_provider_npi_num, upper(trim(hcpcs_code)),
         {YEAR_SQL}, {MONTH_SQL}, corrected_at, 1, correction_id, 'correction',
         lower(trim(action)) = 'delete', total_unique_beneficiaries, total_claims, total_paid
  FROM spending_corrections),
r AS (SELECT *, row_number() OVER (
        PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month
        ORDER BY event_at DESC, priority DESC, correction_id DESC NULLS LAST) AS rn FROM ev)
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month,
       total_unique_beneficiaries, total_claims, total_paid, event_at AS updated_at, source
FROM r WHERE rn = 1 AND NOT is_delete
"""


CLEAN_SPENDING_SQL = f"""
WITH p AS (SELECT *, {YEAR_SQL} AS year, {MONTH_SQL} AS month FROM provider_spending)
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month,
       total_unique_beneficiaries, total_claims, total_paid, loaded_at, year, month
FROM p
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND hcpcs_code IS NOT NULL AND trim(hcpcs_code) <> ''
  AND total_paid IS NOT NULL
"""

LATEST_UPSERT_CORRECTIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER (
             PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month
             ORDER BY corrected_at DESC, correction_id DESC) AS rn
           FROM spending_corrections)
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month,
       total_unique_beneficiaries, total_claims, total_paid, corrected_at, correction_id
FROM r WHERE rn = 1 AND lower(trim(action)) = 'upsert'
"""


def restatement_audit(spending: DataFrame) -> DataFrame:
    """Spending keys submitted in more than one version, with their first and latest values.

    Versions are distinct load instants of a key (exact repeats collapse). The
    first version is the earliest load (ties: smallest payment, NULL lowest);
    the latest follows the rule of :func:`latest_row_per_key`. All three
    parts are aggregates, so a heavily restated key is reduced map-side.
    """
    df = _spending_key(spending)
    version = F.struct("loaded_at", "total_paid", "total_claims", "total_unique_beneficiaries")
    agg = df.groupBy(*KEY_COLUMNS).agg(
        F.count_distinct("loaded_at").alias("versions"),
        F.min(version).alias("first"),
        F.max(version).alias("last"),
    )
    change = F.col("last.total_paid") - F.col("first.total_paid")
    return agg.where(F.col("versions") > 1).select(
        *KEY_COLUMNS,
        "versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.total_paid").alias("first_paid"),
        F.col("last.total_paid").alias("last_paid"),
        change.alias("paid_change"),
        F.col("first.total_claims").alias("first_claims"),
        F.col("last.total_claims").alias("last_claims"),
    )


RESTATEMENT_AUDIT_SQL = f"""
WITH k AS (SELECT billing_provider_npi_num, servicing_provider_npi_num, upper(trim(hcpcs_code)) AS hcpcs_code,
                  {YEAR_SQL} AS year, {MONTH_SQL} AS month, total_unique_beneficiaries, total_claims,
                  total_paid, loaded_at FROM provider_spending),
r AS (SELECT *,
        row_number() OVER (PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month
                           ORDER BY loaded_at, total_paid NULLS FIRST, total_claims NULLS FIRST,
                                    total_unique_beneficiaries NULLS FIRST) AS rf,
        row_number() OVER (PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month
                           ORDER BY loaded_at DESC, total_paid DESC NULLS LAST, total_claims DESC NULLS LAST,
                                    total_unique_beneficiaries DESC NULLS LAST) AS rl,
        count(DISTINCT loaded_at) OVER (PARTITION BY billing_provider_npi_num, servicing_provider_npi_num,
                                        hcpcs_code, year, month) AS versions
      FROM k)
SELECT f.billing_provider_npi_num, f.servicing_provider_npi_num, f.hcpcs_code, f.year, f.month, f.versions,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at, f.total_paid AS first_paid,
       l.total_paid AS last_paid, l.total_paid - f.total_paid AS paid_change,
       f.total_claims AS first_claims, l.total_claims AS last_claims
FROM r f JOIN r l
  ON f.billing_provider_npi_num IS NOT DISTINCT FROM l.billing_provider_npi_num
 AND f.servicing_provider_npi_num IS NOT DISTINCT FROM l.servicing_provider_npi_num
 AND f.hcpcs_code IS NOT DISTINCT FROM l.hcpcs_code AND f.year IS NOT DISTINCT FROM l.year
 AND f.month IS NOT DISTINCT FROM l.month
WHERE f.rf = 1 AND l.rl = 1 AND f.versions > 1
"""


def correction_impact_by_month(spending: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per claim month: net payments before and after corrections, keys updated, inserted and deleted.

    One aggregation per key finds both its latest spending row and the event
    that wins once corrections are merged.
    """
    version = F.col("version")
    keys = key_events(spending, corrections).groupBy(*KEY_COLUMNS).agg(
        F.max(F.when(version["source"] == "feed", version)).alias("before"), F.max(version).alias("after")
    )
    had, has = F.col("before").isNotNull(), ~F.col("after.is_delete")
    return keys.where(had | has).groupBy("year", "month").agg(
        money_sum("before.total_paid").alias("paid_before"),
        money_sum(F.when(has, F.col("after.total_paid"))).alias("paid_after"),
        F.count_if(had & has & (F.col("after.source") == "correction")).alias("updated_keys"),
        F.count_if(~had & has).alias("inserted_keys"),
        F.count_if(had & ~has).alias("deleted_keys"),
    )


CORRECTION_IMPACT_BY_MONTH_SQL = f"""
WITH b AS ({LATEST_ROW_PER_KEY_SQL}), a AS ({APPLY_SPENDING_CORRECTIONS_SQL}),
j AS (SELECT coalesce(b.year, a.year) AS year, coalesce(b.month, a.month) AS month,
             b.total_paid AS paid_before, a.total_paid AS paid_after,
             b.loaded_at IS NOT NULL AS in_b, a.updated_at IS NOT NULL AS in_a, a.source
      FROM b FULL OUTER JOIN a
        ON b.billing_provider_npi_num IS NOT DISTINCT FROM a.billing_provider_npi_num
       AND b.servicing_provider_npi_num IS NOT DISTINCT FROM a.servicing_provider_npi_num
       AND b.hcpcs_code IS NOT DISTINCT FROM a.hcpcs_code AND b.year IS NOT DISTINCT FROM a.year
       AND b.month IS NOT DISTINCT FROM a.month)
SELECT year, month, {money_sum_sql("paid_before")} AS paid_before, {money_sum_sql("paid_after")} AS paid_after,
       count(*) FILTER (WHERE in_b AND in_a AND source = 'correction') AS updated_keys,
       count(*) FILTER (WHERE NOT in_b AND in_a) AS inserted_keys,
       count(*) FILTER (WHERE in_b AND NOT in_a) AS deleted_keys
FROM j GROUP BY 1, 2
"""

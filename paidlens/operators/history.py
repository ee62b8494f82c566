"""Version history of spending keys, to reproduce any total as it stood at some time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.operators.features import MONTH_SQL, YEAR_SQL
from paidlens.operators.quality import KEY_COLUMNS, MEASURES, key_events


def spending_history(spending: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per version of a key: its measures, its source and the time it held.

    Of a key's events at one instant the strongest counts (see
    :func:`~paidlens.operators.quality.key_events`). A version holds until the
    key's next event; the current one has no ``valid_to``. Deletes end a
    version and have no row. Events of an instant are combined before the
    window, which then sees one row per instant of a key.
    """
    at = F.col("version.event_at")
    events = key_events(spending, corrections).groupBy(*KEY_COLUMNS, at.alias("valid_from")).agg(F.max("version").alias("w"))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY_COLUMNS).orderBy("valid_from"))
    return events.withColumn("valid_to", following).where(~F.col("w.is_delete")).select(
        *KEY_COLUMNS, *[F.col(f"w.{m}").alias(m) for m in MEASURES], F.col("w.source").alias("source"), "valid_from", "valid_to"
    )


SPENDING_HISTORY_SQL = f"""
WITH events AS (
  SELECT billing_provider_npi_num, servicing_provider_npi_num, upper(trim(hcpcs_code)) AS hcpcs_code,
         {YEAR_SQL} AS year, {MONTH_SQL} AS month, total_unique_beneficiaries, total_claims, total_paid,
         'feed' AS source, loaded_at AS valid_from, NULL AS correction_id, false AS is_delete
  FROM provider_spending
  UNION ALL
  SELECT billing_provider_npi_num, servicing_provider_npi_num, upper(trim(hcpcs_code)), {YEAR_SQL}, {MONTH_SQL},
         total_unique_beneficiaries, total_claims, total_paid, 'correction', corrected_at, correction_id,
         lower(trim(action)) = 'delete'
  FROM spending_corrections
), counting AS (
  SELECT * FROM events QUALIFY row_number() OVER (
    PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month, valid_from
    ORDER BY source, correction_id DESC, total_paid DESC NULLS LAST, total_claims DESC NULLS LAST,
             total_unique_beneficiaries DESC NULLS LAST) = 1
), spans AS (
  SELECT *, lead(valid_from) OVER (
    PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month ORDER BY valid_from) AS valid_to
  FROM counting
)
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, year, month, total_unique_beneficiaries,
       total_claims, total_paid, source, valid_from, valid_to
FROM spans WHERE NOT is_delete
"""

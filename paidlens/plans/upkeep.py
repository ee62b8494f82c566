"""Upkeep of the published monthly report: only claim months that news touches are worked out again.

A folder holds three tables:

* ``keys``: the winning version of every spending key, deletes included,
  stored by claim month;
* ``report``: one row per claim month, stored by claim month;
* ``progress``: up to which instants loads and corrections are included.

A refresh reads the news, the stored keys of the months that it names, and
nothing else of what came before. It writes the files of these months anew
and leaves all others as they are. Progress is noted last, and merging the
same news twice changes nothing, so a refresh that breaks off can run again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.functions.money import money_sum, money_sum_sql
from paidlens.operators.features import MONTH_SQL, YEAR_SQL
from paidlens.operators.quality import APPLY_SPENDING_CORRECTIONS_SQL, KEY_COLUMNS, key_events
from paidlens.sources.storage import exists, stored

PERIOD = "claim_period"
REPORT_SCHEMA = "year int, month int, num_records long, unique_providers long, total_paid double, refreshed int"


def _period() -> Column:
    """The claim month as a folder name; missing parts are spelled ``none``."""
    return F.format_string("%s-%s", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("year", "month")])


def _write_months(rows: DataFrame, path: str) -> None:
    """Replace the months that ``rows`` holds and no others; a large month is split over several files."""
    writer = rows.hint("rebalance", PERIOD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PERIOD).parquet(path)


def _store_months(events: DataFrame, folder: str, refreshed: int) -> set[str]:
    """Write the keys and report rows that follow from all events of some months; the months with keys left."""
    keys = events.groupBy(*KEY_COLUMNS).agg(F.max("version").alias("version")).withColumn(PERIOD, _period())
    keys = stored(keys, "month_keys")
    _write_months(keys, f"{folder}/keys")
    report = keys.where(~F.col("version.is_delete")).groupBy(PERIOD, "year", "month").agg(
        F.count("*").alias("num_records"),
        F.count_distinct("billing_provider_npi_num").alias("unique_providers"),
        money_sum("version.total_paid").alias("total_paid"),
        F.lit(refreshed).alias("refreshed"),
    )
    report = stored(report, "month_report")
    _write_months(report, f"{folder}/report")
    return {row[PERIOD] for row in report.select(PERIOD).toLocalIterator()}


def _note_progress(spark: SparkSession, folder: str, loaded: datetime | Column, corrected: datetime | Column) -> None:
    row = spark.range(1).select(F.lit(loaded).alias("loaded_before"), F.lit(corrected).alias("corrected_before"))
    row.write.mode("append").parquet(f"{folder}/progress")


def is_published(spark: SparkSession, folder: str) -> bool:
    """Whether a report was published to the end in this folder."""
    return exists(spark, f"{folder}/progress")


def publish_monthly_report(spending: DataFrame, corrections: DataFrame, folder: str, before: str) -> None:
    """Publish the monthly report of what was loaded or corrected before an instant, such as ``2025-07-01T00:00:00Z``."""
    cut = F.lit(before).cast("timestamp")
    events = key_events(spending.where(F.col("loaded_at") < cut), corrections.where(F.col("corrected_at") < cut))
    _store_months(events, folder, refreshed=0)
    _note_progress(spending.sparkSession, folder, cut, cut)


def refresh_monthly_report(spending: DataFrame, corrections: DataFrame, folder: str) -> list[str]:
    """Bring a published report up to date; returns the claim months that were worked out again.

    News is what was loaded or corrected after all that the report includes.
    Without news nothing is written. A month whose keys are all deleted
    leaves the report.
    """
    spark = spending.sparkSession
    done = spark.read.parquet(f"{folder}/progress").agg(F.max("loaded_before"), F.max("corrected_before"))
    loaded, corrected = done.select(*[F.unix_micros(c) for c in done.columns]).first()
    new_rows = spending.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(loaded)))
    new_corrections = corrections.where(F.col("corrected_at") >= F.timestamp_micros(F.lit(corrected)))
    news = stored(key_events(new_rows, new_corrections).withColumn(PERIOD, _period()), "month_news")
    months = [row[PERIOD] for row in news.select(PERIOD).distinct().orderBy(PERIOD).toLocalIterator()]
    if not months:
        return []
    keys = spark.read.schema(T.StructType(news.schema.fields)).parquet(f"{folder}/keys").where(F.col(PERIOD).isin(months))
    left = _store_months(keys.select(*news.columns).union(news), folder, refreshed=1)
    for month in set(months) - left:
        spark.createDataFrame([], REPORT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/report/{PERIOD}={month}")
    latest = news.groupBy(F.col("version.source").alias("source")).agg(F.max(F.unix_micros("version.event_at")).alias("at"))
    through = {row["source"]: row["at"] + 1 for row in latest.collect()}
    _note_progress(
        spark, folder, F.timestamp_micros(F.lit(through.get("feed", loaded))),
        F.timestamp_micros(F.lit(through.get("correction", corrected))),
    )
    return months


def read_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per claim month with surviving keys; ``refreshed`` is 1 where news came after the first publication."""
    schema = T.StructType.fromDDL(f"{REPORT_SCHEMA}, {PERIOD} string")
    return spark.read.schema(schema).parquet(f"{folder}/report").drop(PERIOD)


def refreshed_months_sql(since: str) -> str:
    """DuckDB SQL of the report made in one go, with the months that anything since an instant names."""
    return f"""
WITH published AS ({APPLY_SPENDING_CORRECTIONS_SQL}), news AS (
  SELECT {YEAR_SQL} AS year, {MONTH_SQL} AS month FROM provider_spending WHERE loaded_at >= TIMESTAMP '{since}'
  UNION SELECT {YEAR_SQL}, {MONTH_SQL} FROM spending_corrections WHERE corrected_at >= TIMESTAMP '{since}')
SELECT p.year, p.month, count(*) AS num_records, count(DISTINCT billing_provider_npi_num) AS unique_providers,
       {money_sum_sql("total_paid")} AS total_paid,
       CAST(EXISTS (SELECT 1 FROM news n WHERE n.year IS NOT DISTINCT FROM p.year
                    AND n.month IS NOT DISTINCT FROM p.month) AS INTEGER) AS refreshed
FROM published p GROUP BY p.year, p.month
"""

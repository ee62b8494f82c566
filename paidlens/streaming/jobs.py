"""Entry points of the streaming jobs: ``(spark, data_dir)`` -> final result.

Each job streams the data folder's feed files to completion
(``availableNow``), keeping progress and state in a checkpoint under the
shared folder. Running a job again resumes from its checkpoint: files
already processed are not read again, so the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.sources.spending import SPENDING_SCHEMA, read_providers, read_spending
from paidlens.sources.storage import data_tag, job_dir
from paidlens.streaming.aggregates import (
    DAY_PERIOD,
    MONTH_PERIOD,
    daily_load_volume_report,
    daily_periods,
    monthly_periods,
    monthly_throughput_report,
    start_period_report,
)
from paidlens.streaming.alerts import load_gaps, provider_silences, watch_activity, watch_deliveries
from paidlens.streaming.corrections import corrections_upsert, current_upserts
from paidlens.streaming.ingest import dedup_ingest, incremental_ingest
from paidlens.streaming.screening import SCREENED_SCHEMA, has_payment_model, save_payment_model, screen_payments
from paidlens.streaming.sources import corrections_stream, spending_stream
from paidlens.streaming.tables import read_appended

CLEAN_SCHEMA = T.StructType(
    [*SPENDING_SCHEMA.fields, T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)

# Payments loaded before this instant train the screening model; later ones are screened.
SCREENED_FROM = "2024-01-01T00:00:00Z"


def _stream_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return job_dir(spark, "streams", name, data_tag(data_dir))


def run_incremental_spending_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a clean table and a quarantine; return the clean table."""
    base = _stream_dir(spark, "incremental_spending_ingest", data_dir)
    q = incremental_ingest(spending_stream(spark, data_dir), f"{base}/clean", f"{base}/quarantine", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_appended(spark, f"{base}/clean", CLEAN_SCHEMA)


def run_streaming_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table without exact resubmissions; return the table."""
    base = _stream_dir(spark, "streaming_dedup_ingest", data_dir)
    q = dedup_ingest(spending_stream(spark, data_dir), f"{base}/table", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_appended(spark, f"{base}/table", SPENDING_SCHEMA)


def run_streaming_monthly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed while keeping the monthly throughput report current; return the report."""
    base = _stream_dir(spark, "streaming_monthly_throughput", data_dir)
    feed = monthly_periods(spending_stream(spark, data_dir))
    start_period_report(feed, MONTH_PERIOD, base, f"{base}/_checkpoint").awaitTermination()
    return monthly_throughput_report(spark, base)


def run_daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into per-UTC-day load volume; return the report."""
    base = _stream_dir(spark, "daily_load_volume", data_dir)
    feed = daily_periods(spending_stream(spark, data_dir))
    start_period_report(feed, DAY_PERIOD, base, f"{base}/_checkpoint").awaitTermination()
    return daily_load_volume_report(spark, base)


def run_streaming_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corrections feed into a keyed table; return the keys whose latest correction is an upsert."""
    base = _stream_dir(spark, "streaming_corrections_upsert", data_dir)
    q = corrections_upsert(corrections_stream(spark, data_dir), f"{base}/table", f"{base}/_checkpoint")
    q.awaitTermination()
    return current_upserts(spark, f"{base}/table")


def run_arriving_payment_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier loads once, then score arriving payments and flag unusual ones; return the scored table."""
    base = _stream_dir(spark, "arriving_payment_screening", data_dir)
    arrived = F.col("loaded_at") >= F.lit(SCREENED_FROM).cast("timestamp")
    if not has_payment_model(spark, f"{base}/model"):
        save_payment_model(read_spending(spark, data_dir).where(~arrived), f"{base}/model")
    stream = spending_stream(spark, data_dir).where(arrived)
    screen_payments(stream, f"{base}/model", f"{base}/table", f"{base}/_checkpoint").awaitTermination()
    return read_appended(spark, f"{base}/table", SCREENED_SCHEMA)


def run_load_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into deliveries per state and claim month; return them with missing and thin ones flagged."""
    base = _stream_dir(spark, "load_gap_alerts", data_dir)
    feed, providers = spending_stream(spark, data_dir), read_providers(spark, data_dir)
    watch_deliveries(feed, providers, base, f"{base}/_checkpoint").awaitTermination()
    return load_gaps(spark, base)


def run_provider_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into each provider's active spans; return one row per silence of 180 days."""
    base = _stream_dir(spark, "provider_silence_alerts", data_dir)
    watch_activity(spending_stream(spark, data_dir), base, f"{base}/_checkpoint").awaitTermination()
    return provider_silences(spark, base)

"""Incremental reports kept current while spending rows stream in.

Each report is per period (claim month, or UTC load day) with rows, payment
sum and mean, and the exact number of distinct billing providers. Exact
distinct counts cannot be a streaming aggregate, so every row is counted
twice in one stateful aggregation:

* under (period, batch time), whose group holds what this micro-batch adds;
* under (period, provider), whose state records the batch times the pair was
  first and last seen. In update mode a batch emits only the pairs it
  contained, so pairs with first == last are new.

Each batch appends both as one small log row per touched period, then replaces
the results table by the log's per-period sum, so the table is right after
every batch. Old batches of the log are folded into one summary, so a batch
costs the same however many came before. Rows of one provider, or of one period, combine map-side before
the shuffle. No watermark is set, so no row is dropped for arriving late.
Writes are keyed by batch id, so a replayed batch overwrites itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paidlens.functions.money import dollars, money_mean, money_units
from paidlens.functions.periods import claim_month, claim_year
from paidlens.streaming.tables import append_to_log, read_appended, read_log, state_on_disk

MONTH_PERIOD = ["year", "month"]
DAY_PERIOD = ["day_start"]


def monthly_periods(stream: DataFrame) -> DataFrame:
    return stream.withColumns({"year": claim_year(), "month": claim_month()})


def daily_periods(stream: DataFrame) -> DataFrame:
    """Tumbling one-day windows of load time (aligned to 00:00 UTC)."""
    return stream.withColumn("day_start", F.window("loaded_at", "1 day").start)


def start_period_report(periods: DataFrame, period: Sequence[str], out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start keeping the log and the results table below ``out_dir`` current; returns the running query."""
    provider = F.struct(F.col("billing_provider_npi_num").alias("provider"), F.lit(None).cast("timestamp").alias("batch_time"))
    batch = F.struct(F.lit(None).cast("string").alias("provider"), F.current_timestamp().alias("batch_time"))
    both = F.when(F.col("billing_provider_npi_num").isNull(), F.array(batch)).otherwise(F.array(batch, provider))
    counted = periods.select(
        *period, money_units("total_paid").alias("paid"), F.current_timestamp().alias("seen_at"), F.inline(both)
    )
    groups = counted.groupBy(*period, "provider", "batch_time").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("paid").alias("paid_units"), F.count("paid").alias("paid_count"),
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"),
    )

    def write(updated: DataFrame, batch_id: int) -> None:
        added, new = F.col("provider").isNull(), F.col("first_seen") == F.col("last_seen")
        log = updated.groupBy(*period).agg(
            F.sum(F.when(added, F.col("rows"))).alias("rows"),
            F.sum(F.when(added, F.col("paid_units"))).alias("paid_units"),
            F.sum(F.when(added, F.col("paid_count"))).alias("paid_count"),
            F.count_if(~added & new).alias("new_providers"),
        )
        append_to_log(log, f"{out_dir}/log", batch_id, _log_schema(period), lambda log: _summed(log, period))
        report = read_period_log(updated.sparkSession, period, f"{out_dir}/log")
        # One small file; not coalesced, since one task would then do the summing of all partitions.
        report.repartition(1).write.mode("overwrite").parquet(f"{out_dir}/results")

    writer = groups.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(periods.sparkSession):
        return writer.start()


def _period_fields(period: Sequence[str]) -> list[T.StructField]:
    kinds = {"year": T.IntegerType(), "month": T.IntegerType(), "day_start": T.TimestampType()}
    return [T.StructField(p, kinds[p]) for p in period]


COUNTS = ("rows", "paid_units", "paid_count", "new_providers")


def _log_schema(period: Sequence[str]) -> T.StructType:
    return T.StructType([*_period_fields(period), *(T.StructField(c, T.LongType()) for c in COUNTS)])


def _summed(log: DataFrame, period: Sequence[str]) -> DataFrame:
    return log.groupBy(*period).agg(*[F.sum(c).alias(c) for c in COUNTS])


def read_period_log(spark: SparkSession, period: Sequence[str], log_dir: str) -> DataFrame:
    """Rows, providers, payment total and mean per period, summed over the batches logged so far."""
    sums = _summed(read_log(spark, log_dir, _log_schema(period)), period)
    return sums.select(
        *period,
        F.col("rows").alias("num_records"),
        F.col("new_providers").alias("unique_providers"),
        dollars("paid_units").alias("total_paid"),
        money_mean("paid_units", "paid_count").alias("avg_paid"),
    )


def _read_results(spark: SparkSession, period: Sequence[str], out_dir: str) -> DataFrame:
    """The results table as of the last batch; empty before the first."""
    kinds = {"num_records": T.LongType(), "unique_providers": T.LongType(), "total_paid": T.DoubleType(), "avg_paid": T.DoubleType()}
    schema = T.StructType([*_period_fields(period), *(T.StructField(c, kind) for c, kind in kinds.items())])
    return read_appended(spark, f"{out_dir}/results", schema)


def monthly_throughput_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_results(spark, MONTH_PERIOD, out_dir).select(
        "year", "month", "num_records", "unique_providers", "avg_paid")


def daily_load_volume_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_results(spark, DAY_PERIOD, out_dir).select(
        "day_start", "num_records", "total_paid", "unique_providers")

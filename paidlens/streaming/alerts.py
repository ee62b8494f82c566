"""Alerts on the arriving feed: missing deliveries, and providers that fall silent.

Each micro-batch adds a small summary of its own rows to a log, which
merges with all others in any order. Rows that arrive out of order, or again
after a restart, therefore cannot spoil a result, and no row has to be kept
in memory until a period is over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paidlens.functions.periods import claim_month, claim_year, month_ordinal, month_start_epoch_days, valid_calendar_month
from paidlens.operators.dimensions import provider_attributes
from paidlens.operators.joins import broadcast_if_small
from paidlens.sources.spending import SPENDING_COLUMNS, SPENDING_SCHEMA
from paidlens.streaming.tables import append_batch, append_to_log, read_appended, read_log

DAY = 86_400_000_000  # microseconds
CLOSING_DAYS = 90
SILENT_DAYS = 180

DELIVERIES = (
    T.StructType().add("state", T.StringType()).add("year", T.IntegerType()).add("month", T.IntegerType())
    .add("on_time", T.LongType()).add("late", T.LongType())
)
ACTIVITY = T.StructType().add("provider", T.StringType()).add("first", T.LongType()).add("last", T.LongType())


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ------------------------------------------------------------------ missing or thin deliveries


def _summed_deliveries(log: DataFrame) -> DataFrame:
    return log.groupBy("state", "year", "month").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))


def watch_deliveries(
    stream: DataFrame, providers: DataFrame, out_dir: str, checkpoint: str,
    first_year: int = 2018, last_year: int = 2024, available_now: bool = True,
) -> StreamingQuery:
    """Start counting each state's rows per claim month, on time and late; late rows also go to ``<out_dir>/late``.

    A claim month closes 90 days after it ended.
    """
    closes = month_start_epoch_days("year", "month", 1).cast("long") * DAY + CLOSING_DAYS * DAY
    on_time = F.unix_micros("loaded_at") <= closes
    used = stream.select(*SPENDING_COLUMNS, claim_year().alias("year"), claim_month().alias("month"))
    used = used.where(valid_calendar_month() & F.col("year").between(first_year, last_year)).withColumn("on_time", on_time)
    registry = broadcast_if_small(provider_attributes(providers).select(F.col("npi").alias("billing_provider_npi_num"), "state"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.where(~F.col("on_time")).select(*SPENDING_COLUMNS), f"{out_dir}/late", batch_id)
        counts = batch.groupBy("billing_provider_npi_num", "year", "month").agg(
            F.count_if("on_time").alias("on_time"), F.count_if(~F.col("on_time")).alias("late")
        )
        counts = counts.join(registry, "billing_provider_npi_num", "left")
        append_to_log(_summed_deliveries(counts), f"{out_dir}/log", batch_id, DELIVERIES, _summed_deliveries)

    return _start(used, write, checkpoint, available_now)


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that arrived after their claim month had closed."""
    return read_appended(spark, f"{out_dir}/late", SPENDING_SCHEMA)


def load_gaps(spark: SparkSession, out_dir: str, first_year: int = 2018, last_year: int = 2024) -> DataFrame:
    """Every state and month with its rows on time and late, what six months before led to expect, and whether it is a gap."""
    seen = _summed_deliveries(read_log(spark, f"{out_dir}/log", DELIVERIES)).withColumn("at", month_ordinal())
    months = F.sequence(F.lit(12 * first_year), F.lit(12 * last_year + 11))
    every = seen.select("state").distinct().select("state", F.explode(months).alias("at"))
    same = F.col("e.state").eqNullSafe(F.col("s.state")) & (F.col("e.at") == F.col("s.at"))
    filled = every.alias("e").join(seen.alias("s"), same, "left").select(
        "e.state", "e.at", *[F.coalesce(f"s.{c}", F.lit(0)).alias(c) for c in ("on_time", "late")]
    )
    before = Window.partitionBy("state").orderBy("at").rowsBetween(-6, -1)
    expected = F.when(F.count("*").over(before) == 6, F.avg("on_time").over(before))
    filled = filled.withColumn("expected_records", expected)
    return filled.select(
        "state",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        F.col("on_time").alias("on_time_records"),
        F.col("late").alias("late_records"),
        "expected_records",
        F.coalesce((F.col("on_time") < F.col("expected_records") / 2).cast("int"), F.lit(0)).alias("is_gap"),
    )


# ------------------------------------------------------------------ providers that fall silent


def _silence() -> Column:
    return F.lit(SILENT_DAYS * DAY)


def _active_spans(times: DataFrame) -> DataFrame:
    """Spans (first, last) of each provider's loads within 180 days of each other, from spans in any order.

    Spans that start in the same 180 days are joined before they are moved,
    so a provider with very many rows takes a few spans to its task.
    """
    slot = F.floor(F.col("first") / _silence())
    near = times.groupBy("provider", slot.alias("slot")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("provider").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = near.withColumn("opens", F.coalesce((F.col("first") > reach + _silence()).cast("int"), F.lit(1)))
    spans = opened.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("provider", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def watch_activity(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start logging when billing providers send payments."""
    at = F.unix_micros("loaded_at")
    loads = stream.select(F.col("billing_provider_npi_num").alias("provider"), at.alias("first"), at.alias("last"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_to_log(_active_spans(batch), f"{out_dir}/log", batch_id, ACTIVITY, _active_spans)

    return _start(loads, write, checkpoint, available_now)


def provider_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per silence: a provider sent nothing for 180 days although the feed went on.

    A late row that closes a silence removes it from the result.
    """
    spans = _active_spans(read_log(spark, f"{out_dir}/log", ACTIVITY))
    latest = spans.agg(F.max("last")).first()[0] or 0
    since = F.col("last") + _silence()
    return spans.where(since < latest).select(
        F.col("provider").alias("billing_provider_npi_num"),
        F.timestamp_micros("last").alias("last_loaded_at"),
        F.timestamp_micros(since).alias("silent_since"),
    )

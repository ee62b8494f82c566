"""Streaming merge of the corrections feed into a keyed table, one merge per batch.

Each micro-batch is reduced to its latest correction per key and merged with
the table as the batch before left it: per key, the ``max`` of an ordered
struct (corrected_at, correction_id, action, measures). The table therefore
holds one row per key, deletes included, and an older correction that
arrives after a newer one (or after a newer delete) never overwrites it. A
batch that is replayed after a failure starts from the same earlier table, so
nothing is applied twice.

Where batches are small and the table is large, ``merge_every`` merges
several batches at once; until then readers merge the few that are waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paidlens.sources.spending import CORRECTIONS_SCHEMA
from paidlens.streaming.tables import append_to_log, read_log

CORRECTION_KEY = ["billing_provider_npi_num", "servicing_provider_npi_num", "hcpcs_code", "claim_from_month"]
MEASURES = ["total_unique_beneficiaries", "total_claims", "total_paid"]
TABLE_COLUMNS = [*CORRECTION_KEY, *MEASURES, "corrected_at", "correction_id", "action"]


def latest_per_key(events: DataFrame) -> DataFrame:
    """The latest correction per key by (corrected_at, correction_id), as a map-side-combinable max."""
    best = F.max(F.struct("corrected_at", "correction_id", "action", *MEASURES)).alias("w")
    return events.groupBy(*CORRECTION_KEY).agg(best).select(
        *CORRECTION_KEY,
        *[F.col(f"w.{m}").alias(m) for m in MEASURES],
        F.col("w.corrected_at").alias("corrected_at"),
        F.col("w.correction_id").alias("correction_id"),
        F.col("w.action").alias("action"),
    )


def corrections_upsert(stream: DataFrame, table_dir: str, checkpoint: str,
                       available_now: bool = True, merge_every: int = 1) -> StreamingQuery:
    """Start the per-batch merge of corrections into the table below ``table_dir``."""
    events = stream.withColumn("action", F.lower(F.trim("action")))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_to_log(latest_per_key(batch), f"{table_dir}/keys", batch_id, _table_schema(), latest_per_key, merge_every)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _table_schema() -> T.StructType:
    fields = {f.name: f for f in CORRECTIONS_SCHEMA.fields}
    return T.StructType([fields[c] for c in TABLE_COLUMNS])


def current_corrections(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: the latest correction of every key seen so far, deletes included."""
    return latest_per_key(read_log(spark, f"{table_dir}/keys", _table_schema()))


def current_upserts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keys whose latest correction is an upsert, with that correction's values."""
    table = current_corrections(spark, table_dir)
    return table.where(F.col("action") == "upsert").select(*CORRECTION_KEY, *MEASURES, "corrected_at", "correction_id")

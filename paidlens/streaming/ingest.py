"""Streaming ingest of the spending feed.

``incremental_ingest`` validates each micro-batch with the batch rules and
appends valid rows to a clean table and invalid rows, with their reason, to
a quarantine table. Writes are keyed by batch id, so a batch replayed after
a stop overwrites its own earlier attempt: no loss and no duplicates.

``dedup_ingest`` drops rows equal in all eight columns to a row already
written. It is a streaming aggregation keyed by the whole row, so copies of
one row collapse map-side before the shuffle (a group of copies holding a
third of the feed never lands whole in one task). Each distinct row keeps
the micro-batch times it was first and last seen; in update mode a batch
emits exactly the rows it contained, and those first seen in this batch
(first == last) are appended. The seen rows live in the state store inside
the checkpoint, on disk and not in the executors' memory. The batch time is
logged with the offsets, so a replayed batch writes the same rows again into
its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paidlens.operators.quality import validate_spending
from paidlens.sources.spending import SPENDING_COLUMNS
from paidlens.streaming.tables import append_batch, state_on_disk


def incremental_ingest(stream: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the validating ingest; returns the running query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_spending(batch).persist()
        try:
            append_batch(checked.where("valid").select(*SPENDING_COLUMNS, "year", "month"), clean_dir, batch_id)
            append_batch(checked.where("NOT valid").select(*SPENDING_COLUMNS, "reason"), quarantine_dir, batch_id)
        finally:
            checked.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedup_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the de-duplicating ingest into a Parquet table (one folder per batch); returns the query."""
    stamped = stream.select(*SPENDING_COLUMNS).withColumn("seen_at", F.current_timestamp())
    seen = stamped.groupBy(*SPENDING_COLUMNS).agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_seen") == F.col("last_seen")).select(*SPENDING_COLUMNS)
        append_batch(fresh, out_dir, batch_id)

    writer = seen.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(stream.sparkSession):
        return writer.start()

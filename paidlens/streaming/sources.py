"""Streaming readers for the spending feed and the corrections feed.

Files are read with a declared schema (no inference on a stream). The
source folder may hold other tables; ``file_glob`` picks the feed's files.
When the feed is a folder of part files (``<table>.parquet/part-*.parquet``)
that folder is streamed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paidlens.sources.spending import CORRECTIONS_SCHEMA, SPENDING_SCHEMA
from paidlens.sources.storage import is_directory

# Bounds a micro-batch, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, schema, source_dir: str, file_glob: str | None,
            max_files_per_trigger: int | None, table: str) -> DataFrame:
    reader = spark.readStream.schema(schema)
    table_dir = f"{source_dir.rstrip('/')}/{table}.parquet"
    if is_directory(spark, table_dir):
        # The table is a folder of part files: stream every file arriving in it.
        source_dir, file_glob = table_dir, "*.parquet"
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def spending_stream(spark: SparkSession, source_dir: str, file_glob: str | None = "provider_spending*.parquet",
                    max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Arriving spending files as a stream of the eight declared columns."""
    return _stream(spark, SPENDING_SCHEMA, source_dir, file_glob, max_files_per_trigger, "provider_spending")


def corrections_stream(spark: SparkSession, source_dir: str,
                       file_glob: str | None = "spending_corrections*.parquet",
                       max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Arriving correction files as a stream of the declared corrections columns."""
    return _stream(spark, CORRECTIONS_SCHEMA, source_dir, file_glob, max_files_per_trigger, "spending_corrections")

"""Idempotent per-batch writes for ``foreachBatch`` sinks.

A micro-batch that is replayed after a failure carries the same batch id,
so each batch writes its own folder (``batch=<id>``) in overwrite mode: a
replay replaces its earlier attempt instead of adding to it.

A log is such a table whose batches can be summed up. From time to time all
of it is folded into one summary (``upto=<id>``), so that reading it never
takes more than the summary and the few batches since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paidlens.sources.storage import exists, folder_names

FOLD_EVERY = 16

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it may outgrow the executors' memory.

    A query takes the setting when it starts; one that goes on from an earlier
    checkpoint keeps the store that it began with.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")


def read_appended(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed batches of an append table (empty with ``schema`` before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_to_log(
    df: DataFrame, log_dir: str, batch_id: int, schema: T.StructType, fold: Callable[[DataFrame], DataFrame],
    every: int = FOLD_EVERY,
) -> None:
    """Add one micro-batch to a log; every ``every`` batches, ``fold`` sums up the whole log in a summary."""
    append_batch(df.select(*schema.fieldNames()), log_dir, batch_id)
    if batch_id % every == every - 1:
        summary = fold(read_log(df.sparkSession, log_dir, schema, batch_id)).select(*schema.fieldNames())
        summary.write.mode("overwrite").parquet(f"{log_dir}/upto={batch_id}")


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The latest summary of a log and the batches since; with ``before``, a summary of an earlier batch."""
    names = [name.split("=") for name in folder_names(spark, log_dir)]
    numbers = {kind: sorted(int(n) for k, n in names if k == kind) for kind in ("upto", "batch")}
    whole = [n for n in numbers["upto"] if (before is None or n < before) and exists(spark, f"{log_dir}/upto={n}/_SUCCESS")]
    start = max(whole, default=-1)
    paths = [f"{log_dir}/upto={start}"] * bool(whole) + [f"{log_dir}/batch={n}" for n in numbers["batch"] if n > start]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

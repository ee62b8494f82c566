"""Shared storage locations.

Jobs that persist intermediate tables, checkpoints or reports place them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never on a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, the same in every session.

    Reads ``spark.checkpoint.dir``. Where only a running session's checkpoint
    folder is set, this is the folder above it, since Spark adds one of a
    random name for each session. On a cluster an unset folder is an error. A
    ``local`` session without one gets a scratch folder of its own, since all
    its tasks share a disk.
    """
    context = spark.sparkContext
    root, current = spark.conf.get("spark.checkpoint.dir", None), context.getCheckpointDir()
    if not root and current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="paidlens-")
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared root."""
    return "/".join([shared_root(spark), "paidlens", *parts])


def data_tag(data_dir: str) -> str:
    """A short name for a data folder, so that outputs of different folders never meet.

    An address such as ``hdfs://...`` is taken as it is; a local path counts
    from the root, whatever the working directory.
    """
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage as ``cut_lineage`` does, in compressed columns, so later
    steps read only what they need. ``options`` are those of the Parquet writer.
    """
    path = job_dir(df.sparkSession, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def file_state(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and change time of a table's files; differs once the table has changed."""
    place, store = _hadoop_path(spark, path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in store.listStatus(place)))


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none where it doesn't exist."""
    place, store = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in store.listStatus(place) if f.isDirectory()] if store.exists(place) else []


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()

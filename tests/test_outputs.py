"""Where jobs put their output, and which tables they accept."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from paidlens.operators import volume
from paidlens.plans import jobs
from paidlens.sources.storage import data_tag, file_state

STREAM_TWICE = """
import sys
from pyspark.sql import SparkSession
from paidlens.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
rows = jobs.run_incremental_spending_ingest(spark, sys.argv[1])
print("ROWS", rows.count(), "FILES", len({f.rsplit("/", 2)[1] for f in rows.inputFiles()}))
"""


def test_stream_resumes_in_a_new_process(spark, small_dir, tmp_path):
    """The second process reads only the file that arrived in between."""
    feed = spark.read.parquet(f"{small_dir}/provider_spending.parquet").where("total_paid > 0").limit(40).cache()
    counts = []
    for part in ("one", "two"):
        feed.coalesce(1).write.mode("append").parquet(f"{tmp_path}/data/provider_spending.parquet")
        command = [sys.executable, "-c", STREAM_TWICE, f"{tmp_path}/data", f"{tmp_path}/shared"]
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        done = subprocess.run(command, capture_output=True, text=True, env=os.environ | {"PYTHONPATH": root}, timeout=200)
        counts.append(int(done.stdout.split("ROWS ")[1].split()[0]))
    assert counts[0] > 0 and counts[1] == 2 * counts[0]


def test_tables_of_two_folders_stay_apart(spark, small_dir, odd_dir):
    first = jobs.run_apply_spending_corrections(spark, small_dir)
    rows = first.count()
    jobs.run_apply_spending_corrections(spark, odd_dir).count()
    assert first.count() == rows
    assert data_tag("hdfs://store/a/") == data_tag("hdfs://store/a") != data_tag("/store/a")


def test_published_table_with_six_upper_case_columns(spark, small_dir, tmp_path):
    full = spark.read.parquet(f"{small_dir}/provider_spending.parquet")
    six = [c for c in full.columns if c not in ("servicing_provider_npi_num", "loaded_at")]
    place = f"{tmp_path}/provider_spending.parquet"
    full.select(*[F.col(c).alias(c.upper()) for c in six]).write.parquet(place)
    expected = volume.monthly_record_counts(full).collect()
    assert sorted(jobs.run_monthly_record_counts(spark, str(tmp_path)).collect(), key=str) == sorted(expected, key=str)
    before = file_state(spark, place)
    full.limit(1).select(*[F.col(c).alias(c.upper()) for c in six]).write.mode("append").parquet(place)
    assert file_state(spark, place) != before

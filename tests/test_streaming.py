"""Streaming jobs survive stops, restarts and replayed batches without loss or duplicates.

The feed is split into several files that arrive in two waves; the job is
stopped between waves and restarted from its checkpoint. A replay is forced
by removing the last commit record the test's own run wrote, which makes
Spark run that batch again with the same id.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from paidlens.operators import quality, volume
from paidlens.sources.spending import SPENDING_SCHEMA
from paidlens.streaming.aggregates import (
    DAY_PERIOD,
    MONTH_PERIOD,
    daily_load_volume_report,
    daily_periods,
    monthly_periods,
    monthly_throughput_report,
    start_period_report,
)
from paidlens.streaming.corrections import corrections_upsert, current_upserts
from paidlens.streaming.ingest import dedup_ingest, incremental_ingest
from paidlens.streaming.jobs import CLEAN_SCHEMA
from paidlens.streaming.sources import corrections_stream, spending_stream
from paidlens.streaming.tables import STATE_STORE, read_appended

from .conftest import assert_matches_sql, rows_of

PARTS = 4


def _split_table(src: str, dest: str, name: str, parts: int = PARTS) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"{name}_part{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture()
def arrivals(tmp_path, odd_dir):
    """Feed files split into parts; the first wave is visible, the rest are staged."""
    staged = tmp_path / "staged"
    staged.mkdir()
    spend = _split_table(f"{odd_dir}/provider_spending.parquet", str(staged), "provider_spending")
    corr = _split_table(f"{odd_dir}/spending_corrections.parquet", str(staged), "spending_corrections")
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def release(first: int, last: int) -> None:
        for paths in (spend, corr):
            for p in paths[first:last]:
                os.link(p, inbox / os.path.basename(p))

    return str(inbox), release, tmp_path


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_in_waves(start, release, checkpoint, replay=True):
    release(0, 2)
    start().awaitTermination()
    if replay:
        _drop_last_commit(checkpoint)
    release(2, PARTS)
    start().awaitTermination()
    start().awaitTermination()


def test_incremental_ingest_restart(spark, arrivals, odd_dir):
    inbox, release, tmp = arrivals
    ck = str(tmp / "ck")
    _run_in_waves(lambda: incremental_ingest(spending_stream(spark, inbox, max_files_per_trigger=1),
                                             str(tmp / "clean"), str(tmp / "quarantine"), ck), release, ck)
    assert_matches_sql(read_appended(spark, str(tmp / "clean"), CLEAN_SCHEMA), odd_dir, quality.CLEAN_SPENDING_SQL)
    quarantined = spark.read.parquet(str(tmp / "quarantine"))
    total = spark.read.parquet(f"{odd_dir}/provider_spending.parquet").count()
    assert quarantined.count() + read_appended(spark, str(tmp / "clean"), CLEAN_SCHEMA).count() == total


def test_dedup_ingest_restart(spark, arrivals, odd_dir):
    inbox, release, tmp = arrivals
    ck = str(tmp / "ck")
    _run_in_waves(lambda: dedup_ingest(spending_stream(spark, inbox, max_files_per_trigger=1),
                                       str(tmp / "table"), ck), release, ck)
    table = read_appended(spark, str(tmp / "table"), SPENDING_SCHEMA)
    assert_matches_sql(table, odd_dir, quality.DROP_REPEATED_ROWS_SQL)


def test_dedup_keeps_its_state_on_disk(spark, arrivals):
    inbox, release, tmp = arrivals
    release(0, 1)
    setting = spark.conf.get(STATE_STORE)
    dedup_ingest(spending_stream(spark, inbox), str(tmp / "table"), str(tmp / "ck")).awaitTermination()
    assert "RocksDBStateStoreProvider" in (tmp / "ck" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE) == setting


def test_period_report_keeps_its_state_on_disk(spark, arrivals):
    inbox, release, tmp = arrivals
    release(0, 1)
    start_period_report(daily_periods(spending_stream(spark, inbox)), DAY_PERIOD, str(tmp / "report"), str(tmp / "ck")).awaitTermination()
    assert "RocksDBStateStoreProvider" in (tmp / "ck" / "offsets" / "0").read_text()


def _run_report_in_waves(spark, periods_of, period, inbox, release, tmp):
    base, ck = str(tmp / "report"), str(tmp / "ck")
    _run_in_waves(lambda: start_period_report(periods_of(spending_stream(spark, inbox, max_files_per_trigger=1)),
                                              period, base, ck), release, ck)
    return base


def test_results_table_is_right_after_each_batch(spark, arrivals):
    inbox, release, tmp = arrivals
    base, ck = str(tmp / "report"), str(tmp / "ck")
    for part in range(PARTS):
        release(part, part + 1)
        feed = monthly_periods(spending_stream(spark, inbox, max_files_per_trigger=1))
        start_period_report(feed, MONTH_PERIOD, base, ck).awaitTermination()
        expected = volume.monthly_throughput(spark.read.schema(SPENDING_SCHEMA).parquet(f"{inbox}/provider_spending*"))
        assert rows_of(spark.read.parquet(f"{base}/results").select(expected.columns)) == rows_of(expected)


def test_monthly_throughput_restart(spark, arrivals, odd_dir):
    inbox, release, tmp = arrivals
    base = _run_report_in_waves(spark, monthly_periods, MONTH_PERIOD, inbox, release, tmp)
    assert_matches_sql(monthly_throughput_report(spark, base), odd_dir, volume.MONTHLY_THROUGHPUT_SQL)


def test_daily_load_volume_restart(spark, arrivals, odd_dir):
    inbox, release, tmp = arrivals
    base = _run_report_in_waves(spark, daily_periods, DAY_PERIOD, inbox, release, tmp)
    assert_matches_sql(daily_load_volume_report(spark, base), odd_dir, volume.DAILY_LOAD_VOLUME_SQL)


def test_corrections_upsert_restart_and_order(spark, arrivals, odd_dir):
    inbox, release, tmp = arrivals
    ck = str(tmp / "ck")
    _run_in_waves(lambda: corrections_upsert(corrections_stream(spark, inbox, max_files_per_trigger=1),
                                             str(tmp / "table"), ck), release, ck)
    result = current_upserts(spark, str(tmp / "table"))
    assert_matches_sql(result, odd_dir, quality.LATEST_UPSERT_CORRECTIONS_SQL)


def test_older_correction_arriving_late_never_wins(spark, tmp_path):
    from datetime import datetime, timezone

    import pyarrow as pa

    names = ["correction_id", "billing_provider_npi_num", "servicing_provider_npi_num", "hcpcs_code",
             "claim_from_month", "action", "total_unique_beneficiaries", "total_claims", "total_paid", "reason",
             "corrected_at"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(),
             pa.float64(), pa.string(), pa.timestamp("us", tz="UTC")]
    schema = pa.schema(list(zip(names, types)))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Two corrections of one key, made up for the test: the newer delete arrives first.
    newer = [(2, "1", None, "A1", "2020-01", "delete", None, None, None, None, datetime(2021, 2, 1, tzinfo=timezone.utc))]
    older = [(1, "1", None, "A1", "2020-01", "upsert", 1, 1, 5.0, None, datetime(2021, 1, 1, tzinfo=timezone.utc))]
    ck = str(tmp_path / "ck")
    for i, rows in enumerate((newer, older)):
        table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
        pq.write_table(table, inbox / f"spending_corrections_{i}.parquet")
        corrections_upsert(corrections_stream(spark, str(inbox)), str(tmp_path / "table"), ck).awaitTermination()
    assert rows_of(current_upserts(spark, str(tmp_path / "table"))) == []


def test_feed_stored_as_a_folder_of_parts(spark, tmp_path, odd_dir):
    from paidlens.streaming.jobs import run_incremental_spending_ingest

    data = tmp_path / "data"
    spark.read.parquet(f"{odd_dir}/provider_spending.parquet").repartition(3).write.parquet(
        str(data / "provider_spending.parquet"))
    out = run_incremental_spending_ingest(spark, str(data))
    assert_matches_sql(out, odd_dir, quality.CLEAN_SPENDING_SQL)

"""The refreshed monthly report equals one made in one go, and untouched months keep their files."""

from __future__ import annotations

import glob
import os
from datetime import datetime

from paidlens.plans import jobs, upkeep

from .conftest import assert_matches_sql, rows_of

SPENDING = ("billing_provider_npi_num string, servicing_provider_npi_num string, hcpcs_code string, "
            "claim_from_month string, total_unique_beneficiaries long, total_claims long, total_paid double, "
            "loaded_at timestamp")
CORRECTIONS = ("correction_id long, billing_provider_npi_num string, servicing_provider_npi_num string, "
               "hcpcs_code string, claim_from_month string, action string, total_unique_beneficiaries long, "
               "total_claims long, total_paid double, reason string, corrected_at timestamp")


def files_of(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def month_of(path):
    return path.split("claim_period=")[1].split("/")[0]


def test_refresh_equals_a_full_run(spark, odd_dir, medium_dir):
    for folder in (odd_dir, medium_dir):
        sql = upkeep.refreshed_months_sql("2025-07-01 00:00:00")
        assert_matches_sql(jobs.run_refresh_changed_months(spark, folder), folder, sql)
        assert_matches_sql(jobs.run_refresh_changed_months(spark, folder), folder, sql)


def test_only_touched_months_are_written(spark, tmp_path):
    """Provider numbers and amounts are made up for the test."""
    day = lambda n: datetime(2021, 1, n)
    row = lambda npi, month, paid, at: (npi, None, "A1", month, 1, 1, paid, day(at))
    fix = lambda n, npi, month, action, paid, at: (n, npi, None, "A1", month, action, None, 1, paid, None, day(at))
    folder = str(tmp_path / "report")
    spending = [row("1", "2020-01", 10.0, 1), row("2", "2020-01", 5.0, 1), row("1", "2020-02", 7.0, 2), row("1", "2020-03", 1.0, 2),
                row("9", "n/a", 3.0, 1), row("1", "2020-04", 2.0, 3)]
    corrections = [fix(1, "2", "2020-01", "upsert", 6.0, 4)]
    tables = lambda: (spark.createDataFrame(spending, SPENDING), spark.createDataFrame(corrections, CORRECTIONS))
    upkeep.publish_monthly_report(*tables(), folder, "2021-01-05T00:00:00Z")
    before = files_of(folder)
    assert upkeep.refresh_monthly_report(*tables(), folder) == [] and files_of(folder) == before

    spending += [row("1", "2020-01", 11.0, 6), row("3", "2020-05", None, 6)]  # a restatement and a new month
    corrections += [fix(2, "1", "2020-03", "delete", None, 7)]  # the month's only key
    assert upkeep.refresh_monthly_report(*tables(), folder) == ["2020-1", "2020-3", "2020-5"]
    after = files_of(folder)
    changed = {month_of(p) for p in before.keys() ^ after.keys() if "claim_period" in p}
    assert changed == {"2020-1", "2020-3", "2020-5"} and all(after[p] == before[p] for p in before.keys() & after.keys())
    report = rows_of(upkeep.read_monthly_report(spark, folder))
    assert report == sorted([
        (2020, 1, 2, 2, 17.0, 1), (2020, 2, 1, 1, 7.0, 0), (2020, 4, 1, 1, 2.0, 0), (2020, 5, 1, 1, None, 1), (None, None, 1, 1, 3.0, 0),
    ], key=repr)
    assert upkeep.refresh_monthly_report(*tables(), folder) == [] and files_of(folder) == after

    corrections += [fix(3, "1", "2020-03", "upsert", 4.0, 6)]  # older than the delete, which stays
    corrections += [fix(4, "4", "2020-03", "upsert", 4.0, 8)]
    assert upkeep.refresh_monthly_report(*tables(), folder) == ["2020-3"]
    assert (2020, 3, 1, 1, 4.0, 1) in rows_of(upkeep.read_monthly_report(spark, folder))

"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from paidlens.operators import volume
from paidlens.plans import jobs
from paidlens.sources.spending import read_spending


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def read_columns(plan: str, table: str) -> set[str]:
    cols = set()
    for line in plan.splitlines():
        if "FileScan parquet" in line and table in line:
            inner = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", line).group(1)
            cols |= {c.split("#")[0] for c in inner.split(",")}
    return cols


def test_monthly_throughput_reads_three_columns_and_combines_map_side(spark, small_dir):
    plan = plan_of(volume.monthly_throughput(read_spending(spark, small_dir)))
    assert read_columns(plan, "provider_spending") == {"billing_provider_npi_num", "claim_from_month", "total_paid"}
    assert "partial_count" in plan


def test_top_providers_limits_each_year_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.run_top_providers_by_year(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_row_is_an_aggregate_not_a_ranking_window(spark, small_dir):
    plan = plan_of(jobs.run_latest_row_per_key(spark, small_dir))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_drop_repeated_rows_collapses_copies_map_side(spark, small_dir):
    plan = plan_of(jobs.run_drop_repeated_rows(spark, small_dir))
    first_exchange = plan.index("Exchange")
    assert "HashAggregate" in plan[first_exchange:]


def test_catalogue_join_is_broadcast_after_size_check(spark, small_dir):
    plan = plan_of(jobs.run_category_annual_spending(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert read_columns(plan, "procedure_codes") == {"hcpcs_code", "category"}


def test_state_report_aggregates_before_joining_the_registry(spark, small_dir):
    plan = plan_of(jobs.run_state_monthly_spending(spark, small_dir))
    join_at = plan.index("HashJoin")
    assert "HashAggregate" in plan[join_at:]


def test_reports_return_the_rows_they_wrote(spark, small_dir):
    """Reading a report's result again does not scan the spending table."""
    for run in (jobs.run_monthly_record_counts, jobs.run_monthly_throughput, jobs.run_annual_volume,
                jobs.run_volume_anomalies, jobs.run_cumulative_records):
        assert "FileScan" not in plan_of(run(spark, small_dir))

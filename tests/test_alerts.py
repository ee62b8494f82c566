"""Delivery gaps and silent providers: results don't depend on arrival order, batches or restarts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from paidlens.sources.spending import SPENDING_SCHEMA, read_providers
from paidlens.streaming import jobs as stream_jobs
from paidlens.streaming import tables
from paidlens.streaming.alerts import late_rows, load_gaps, provider_silences, watch_activity, watch_deliveries
from paidlens.streaming.sources import spending_stream

from .conftest import duck_for, rows_of


def brute_silences(loads):
    times, latest, found = defaultdict(set), max(at for _, at in loads), set()
    for npi, at in loads:
        times[npi].add(at)
    for npi, ats in times.items():
        ats = sorted(ats)
        for at, after in zip(ats, [*ats[1:], datetime.max]):
            end = at + timedelta(days=180)
            if after > end and latest > end:
                found.add((npi, at, end))
    return found


def brute_gaps(rows, states):
    """rows: provider, year, month, loaded_at."""
    counts, named = defaultdict(lambda: [0, 0]), set()
    for npi, year, month, at in rows:
        if year and month and 2018 <= year <= 2024 and 1 <= month <= 12:
            closes = datetime(year + month // 12, month % 12 + 1, 1) + timedelta(days=90)
            named.add(states.get(npi))
            counts[states.get(npi), 12 * year + month - 1][at > closes] += 1
    for state in named:
        for at in range(12 * 2018, 12 * 2025):
            on_time, late = counts[state, at]
            before = [counts[state, at - k][0] for k in range(1, 7)] if at >= 12 * 2018 + 6 else []
            expected = sum(before) / 6 if before else None
            yield state, at // 12, at % 12 + 1, on_time, late, expected, int(bool(before) and on_time < expected / 2)


def feed_rows(folder):
    rows = duck_for(folder).execute("""
        SELECT billing_provider_npi_num, TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER),
               TRY_CAST(substring(claim_from_month, 6, 2) AS INTEGER), loaded_at FROM provider_spending""").fetchall()
    return [(npi, year, month, at.replace(tzinfo=None)) for npi, year, month, at in rows]


def states_of(folder):
    return dict(duck_for(folder).execute("SELECT npi, upper(trim(state)) FROM providers").fetchall())


def test_jobs_match_brute_force(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        feed = feed_rows(folder)
        gaps = [tuple(r) for r in stream_jobs.run_load_gap_alerts(spark, folder).collect()]
        expected = {row[:3]: row[3:] for row in brute_gaps(feed, states_of(folder))}
        assert {row[:3]: (*row[3:5], row[5] and pytest.approx(row[5]), row[6]) for row in gaps} == expected and len(gaps) == len(expected)
        silent = stream_jobs.run_provider_silence_alerts(spark, folder).collect()
        assert set(map(tuple, silent)) == brute_silences([(r[0], r[3]) for r in feed]) and len(silent) == len(set(silent))


def test_arrival_in_many_batches_with_restarts(spark, small_dir, tmp_path, monkeypatch):
    """The feed arrives shuffled, in ten files; the jobs stop after each of them, and the log is folded on the way."""
    monkeypatch.setattr(tables.append_to_log, "__defaults__", (3,))
    feed = spark.read.schema(SPENDING_SCHEMA).parquet(f"{small_dir}/provider_spending.parquet")
    parts = feed.randomSplit([1.0] * 10, seed=3)
    random.Random(1).shuffle(parts)
    inbox, gaps, activity = str(tmp_path / "inbox"), str(tmp_path / "gaps"), str(tmp_path / "activity")
    providers = read_providers(spark, small_dir)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(inbox)
        stream = lambda: spending_stream(spark, inbox, "*.parquet")
        watch_deliveries(stream(), providers, gaps, f"{gaps}/_checkpoint").awaitTermination()
        watch_activity(stream(), activity, f"{activity}/_checkpoint").awaitTermination()
    assert (tmp_path / "gaps/log/upto=8").is_dir() and (tmp_path / "activity/log/upto=8").is_dir()
    rows = feed_rows(small_dir)
    assert rows_of(load_gaps(spark, gaps)) == rows_of(stream_jobs.run_load_gap_alerts(spark, small_dir))
    assert set(map(tuple, provider_silences(spark, activity).collect())) == brute_silences([(r[0], r[3]) for r in rows])
    late = sum(row[4] for row in brute_gaps(rows, states_of(small_dir)))
    assert late_rows(spark, gaps).count() == late > 0

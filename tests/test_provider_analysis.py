"""Provider networks, sketches, registry matches, prices, payment shifts, bundles and peer groups against brute force."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from paidlens.operators import (
    code_bundles, payment_shifts, prices, provider_sketches, registry_matches,
)
from paidlens.operators.graph import connected_components, core_levels
from paidlens.plans import jobs

from .conftest import assert_matches_sql, duck_for

ROWS = (
    "billing_provider_npi_num string, servicing_provider_npi_num string, hcpcs_code string, claim_from_month string, "
    "total_claims long, total_paid double"
)


def brute_networks(pairs):
    partners = defaultdict(set)
    for a, b in pairs:
        if a and b and a != b:
            partners[a].add(b)
            partners[b].add(a)
    nodes = {n for pair in pairs for n in pair if n}
    group = {n: n for n in nodes}
    while (new := {n: min([group[n], *(group[m] for m in partners[n])]) for n in nodes}) != group:
        group = new
    core, left, k = dict.fromkeys(nodes, 0), set(nodes), 0
    while left:
        weak = {n for n in left if len(partners[n] & left) <= k}
        core |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    sizes = Counter(group.values())
    return {(n, len(partners[n]), group[n], sizes[group[n]], core[n]) for n in nodes}


def test_graphs_without_links(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert connected_components(none).count() == core_levels(none).count() == 0


def test_sketches_answer_every_period(spark, medium_dir):
    rows = duck_for(medium_dir).execute("""
        WITH r AS (SELECT DISTINCT TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) AS year,
                          TRY_CAST(substring(claim_from_month, 6, 2) AS INTEGER) AS month,
                          billing_provider_npi_num AS npi FROM provider_spending),
        m AS (SELECT printf('%04d-%02d', year, month) AS month, npi FROM r WHERE year IS NOT NULL AND month BETWEEN 1 AND 12)
        SELECT month, list(npi) FROM m GROUP BY month ORDER BY month""").fetchall()
    exact = {}
    for i, (first, _) in enumerate(rows):
        seen = set()
        for last, providers in rows[i:]:
            seen |= set(providers)
            exact[first, last] = len(seen)
    got = {(r[0], r[1]): r[2] for r in jobs.run_providers_in_any_period(spark, medium_dir).collect()}
    assert got.keys() == exact.keys()
    off = sorted(abs(got[k] / exact[k] - 1) for k in exact)
    assert off[-1] <= 0.1 and off[int(0.9 * len(off))] <= 0.05
    sketches = provider_sketches.monthly_provider_sketches(jobs.read_spending(spark, medium_dir))
    first, last = rows[3][0], rows[40][0]
    assert provider_sketches.providers_in_period(sketches, first, last) == got[first, last]


def parts_of(name):
    letters = unicodedata.normalize("NFD", name.lower())
    plain = " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())
    return {plain[i : i + 3] for i in range(max(1, len(plain) - 2))} if plain else set()


def test_registry_matches_equal_comparing_all_pairs(spark):
    """Invented names; many providers share one of them."""
    rng = random.Random(5)
    words = ["Müller", "MULLER", "Ana", "ana  María", "Clinic", "Health", "Northern", "Care", "of", "St. José", "Group", "Lab"]
    rows = [(f"{i:04d}", " ".join(rng.choices(words, k=rng.randint(1, 4))), rng.choice(["NY", "ny ", "CA", None, ""])) for i in range(250)]
    rows += [(f"{i:04d}", "Smith,  John A.", "TX") for i in range(900, 960)] + [("0990", "Smith, John B.", "TX"), ("0991", "  ", "TX"), ("0992", "Al", "TX")]
    table = spark.createDataFrame(rows, "npi string, provider_name string, state string")
    known = [(npi, parts_of(name), (state or "").strip().upper()) for npi, name, state in rows]
    expected = {}
    for npi, parts, state in known:
        near = [(-len(parts & p) / len(parts | p), n) for n, p, s in known if n != npi and s == state and s and parts and p and 10 * len(parts & p) >= 7 * len(parts | p)]
        if near:
            expected[npi] = (min(near)[1], -min(near)[0])
    got = {r["npi"]: (r["match_npi"], r["similarity"]) for r in registry_matches.providers_registered_twice(table).collect()}
    assert got == expected and len(got) > 100


def test_names_with_too_little_left_in_common_are_not_compared(spark):
    common = [f"common {n}" for n in range(6)]
    alike = [[*"abcdefghi", last] for last in "yz"]
    apart = [[*own, "shared", *common] for own in ("123", "456")]  # 7 of 13 in both, the rarest of them in fourth place
    rows = [("TX", str(n), parts) for n, parts in enumerate([*alike, *apart])] + [("CA", "4", common)]
    names = spark.createDataFrame(rows, "state string, first string, parts array<string>")
    pairs = {(r["first"], r["other"]) for r in registry_matches.likely_pairs(names, 70).collect()}
    assert pairs == {("0", "1")}


def test_prices_match_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert_matches_sql(jobs.run_price_since_last_bill(spark, folder), folder, prices.PRICE_SINCE_LAST_BILL_SQL)


def brute_cuts(values):
    """The cheapest way to cut a series, trying all of them."""
    size, fee = len(values), 3 * np.log(len(values)) * (np.diff(values) ** 2).mean() / 2
    choices = []
    for count in range(max(1, size // 6)):
        for cuts in itertools.combinations(range(6, size - 5), count):
            edges = [0, *cuts, size]
            if not cuts or all(b - a >= 6 for a, b in zip(edges, edges[1:])):
                spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                choices.append((round(spread + fee * count, 6), count, list(cuts)))
    return min(choices)[2]


def test_cuts_match_trying_all():
    rng = np.random.default_rng(1)
    for _ in range(60):
        size = int(rng.integers(2, 31))
        level = np.repeat(rng.integers(0, 50, 6), 6)[:size] * rng.integers(0, 2)
        values = (level + rng.integers(0, 9, size)).astype(float)
        assert payment_shifts.best_cuts(values) == brute_cuts(values), values
    assert payment_shifts.best_cuts(np.full(40, 7.1)) == []


def test_series_of_one_length_are_cut_together():
    rng = np.random.default_rng(2)
    series = np.repeat(rng.integers(0, 50, (40, 4)), 6, axis=1) + rng.integers(0, 9, (40, 24)).astype(float)
    assert payment_shifts.best_cuts_of_each(series) == [brute_cuts(values) for values in series]


def test_planted_payment_shift_is_found(spark):
    """Made-up payments: one provider moves to a new level, one has a single odd month, one is steady."""
    months = [f"{2019 + i // 12}-{i % 12 + 1:02d}" for i in range(30)]
    rows = [("moves", None, None, m, 1, 100.0 + i % 3 + 50 * (i >= 14)) for i, m in enumerate(months)]
    rows += [("odd", None, None, m, 1, 100.0 + i % 3 + 900 * (i == 9)) for i, m in enumerate(months)]
    rows += [("steady", None, None, m, 1, 80.0) for m in months] + [("steady", None, None, "n/a", 1, 5.0), ("new", None, None, "2024-12", 1, None)]
    got = payment_shifts.provider_payment_shifts(spark.createDataFrame(rows, ROWS)).collect()
    assert [(r[0], r[1]) for r in got] == [("moves", "2020-03")]
    assert got[0]["mean_before"] == pytest.approx(np.mean([100 + i % 3 for i in range(14)]))
    assert got[0]["mean_after"] == pytest.approx(np.mean([150 + i % 3 for i in range(14, 30)]))


def test_bundles_match_counting_all_sets(spark):
    """Made-up codes; every set of three or more is counted in every provider month."""
    rng = random.Random(3)
    baskets = [{c for c in "ABCDEFGH" if rng.random() < 0.4} | ({"X", "Y", "Z"} if rng.random() < 0.1 else set()) for _ in range(300)]
    rows = [(str(i), None, f" {c.lower()}", "2020-01", 1, 1.0) for i, basket in enumerate(baskets) for c in [*basket, *basket]]
    baskets = [b for b in baskets if b]
    seen = Counter(s for b in baskets for n in range(3, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    single = Counter(c for b in baskets for c in b)
    expected = {
        s: (n, n / len(baskets) / np.prod([single[c] / len(baskets) for c in s])) for s, n in seen.items() if 20 * n >= len(baskets)
    }
    got = {tuple(r[0]): (r[1], r[2]) for r in code_bundles.codes_billed_in_bundles(spark.createDataFrame(rows, ROWS), 20).collect()}
    assert got.keys() == expected.keys() and ("X", "Y", "Z") in got
    assert all(got[s] == (expected[s][0], pytest.approx(expected[s][1])) for s in got)

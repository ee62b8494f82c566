"""Peer outliers on payment per claim, against a brute-force computation."""

from __future__ import annotations

import math

import pytest

from paidlens.operators.distribution import provider_code_peer_outliers
from paidlens.sources.spending import read_spending

from .conftest import duck_for

PER_PROVIDER_SQL = """
SELECT nullif(upper(trim(hcpcs_code)), '') AS code, TRY_CAST(substring(claim_from_month, 1, 4) AS INTEGER) AS year,
       billing_provider_npi_num AS provider, sum(total_claims) AS claims,
       CAST(sum(CAST(round(total_paid * 100) AS BIGINT)) AS DOUBLE) / 100 AS paid
FROM provider_spending
WHERE total_claims > 0 AND total_paid IS NOT NULL
GROUP BY 1, 2, 3
HAVING code IS NOT NULL AND year IS NOT NULL
"""


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(0.5 * len(ordered)) - 1]


def brute_force(rows, k=3.5, min_peers=5):
    groups = {}
    for code, year, provider, claims, paid in rows:
        groups.setdefault((code, year), []).append((provider, claims, paid, paid / claims))
    flagged = {}
    for key, members in groups.items():
        if len(members) < min_peers:
            continue
        med = _lower_median([m[3] for m in members])
        mad = _lower_median([abs(m[3] - med) for m in members])
        if mad <= 0:
            continue
        for provider, _, _, value in members:
            z = (value - med) / (1.4826 * mad)
            if z > k:
                flagged[(*key, provider)] = z
    return flagged


def test_small_rows_built_for_the_test(spark):
    # Provider numbers and payments are made up for the test; the seventh provider charges four times the rest.
    rows = [(f"{p:010d}", "a1 ", "2020-01", 1, 2, float(2 * v)) for p, v in
            zip(range(1, 8), [10.0, 11.0, 9.0, 10.5, 9.5, 10.0, 40.0])]
    rows += [(f"{p:010d}", "B2", "2020-02", 1, 1, 5.0) for p in range(1, 8)]  # no spread: nobody flagged
    df = spark.createDataFrame(rows, "billing_provider_npi_num string, hcpcs_code string, claim_from_month string, "
                                     "total_unique_beneficiaries long, total_claims long, total_paid double")
    got = provider_code_peer_outliers(df).collect()
    assert [(r["hcpcs_code"], r["billing_provider_npi_num"]) for r in got] == [("A1", "0000000007")]
    assert got[0]["peer_median"] == 10.0 and got[0]["peers"] == 7


def test_matches_brute_force_on_odd_tables(spark, odd_dir):
    rows = duck_for(odd_dir).execute(PER_PROVIDER_SQL).fetchall()
    want = brute_force(rows)
    got = {(r["hcpcs_code"], r["year"], r["billing_provider_npi_num"]): r["robust_z"]
           for r in provider_code_peer_outliers(read_spending(spark, odd_dir)).collect()}
    assert set(got) == set(want)
    for key, z in want.items():
        assert got[key] == pytest.approx(z, rel=1e-9)

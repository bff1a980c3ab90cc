"""Estimates against exact counts computed by DuckDB, within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from parcelbook.plans import estimates
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_distinct_parties_within_bounds(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.year: r.parties for r in estimates.approx_distinct_parties_by_year(spark, root).collect()}
    _, rows = duckdb_rows(estimates.EXACT_DISTINCT_PARTIES_BY_YEAR_SQL, root)
    exact = dict(rows)
    assert set(got) == set(exact)
    for year, count in exact.items():
        if count < 100:
            assert got[year] == count
        else:
            assert abs(got[year] - count) <= 0.05 * count


def _exact_quantile(sorted_values, r):
    n = len(sorted_values)
    k = max(1, math.ceil(r * n - 1e-12))
    return sorted_values[min(k, n) - 1]


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_amount_quantiles_within_rank_error(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.doc_type: r for r in estimates.approx_amount_quantiles(spark, root).collect()}
    _, rows = duckdb_rows(estimates.EXACT_AMOUNTS_SQL, root)
    amounts = defaultdict(list)
    for doc_type, amount in rows:
        amounts[doc_type].append(amount)
    assert set(got) == set(amounts)
    for doc_type, values in amounts.items():
        values.sort()
        row = got[doc_type]
        assert row.documents == len(values)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = _exact_quantile(values, max(q - 0.01, 0.0))
            hi = _exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= value <= hi


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_frequent_party_names(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(estimates.frequent_party_names(spark, root), estimates.FREQUENT_PARTY_NAMES_SQL, root)


def test_nominee_lender_is_frequent(spark, small_dir):
    names = {r.name for r in estimates.frequent_party_names(spark, small_dir).collect()}
    assert "HARBORLINE NOMINEE REGISTRY INC" in names

"""Tests that sketch-based estimates stay within their documented error bounds."""

import collections

import pytest

from tests.support import run_duckdb, rows
from wardlens.queries import audits, charges, measures


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_error_bound(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        """SELECT table_name, column_name, ifnull(label, 'ALL'), count(value), count(DISTINCT value)
           FROM raw_cells GROUP BY table_name, column_name, ROLLUP (label)""",
    )
    estimates = {
        row[:-1]: row[-1]
        for row in rows(audits.approx_distinct_profile(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in rows(exact)}, rel=0.03
    )


def test_approx_key_overlaps_within_error_bound(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        "SELECT * FROM key_overlaps WHERE charge_providers > 0 AND roster_providers > 0",
    )
    for estimate, expected in zip(
        sorted(rows(audits.approx_join_coverage(spark, data_dir))),
        sorted(rows(exact)),
        strict=True,
    ):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.03
        )
        assert estimate[4] <= min(estimate[2:4])


def test_approx_charge_quantiles_within_rank_error_bound(spark, data_dir):
    charges_by_year = collections.defaultdict(list)
    for year, value in rows(
        run_duckdb(
            data_dir, "SELECT release_year, weighted_avg_charge FROM int_provider_costs"
        )
    ):
        if year is not None and value is not None:
            charges_by_year[year].append(value)
    estimates = rows(charges.approx_charge_quantiles(spark, data_dir))
    assert {row[:3] for row in estimates} == {
        (year, q, len(values))
        for year, values in charges_by_year.items()
        for q in (0.25, 0.5, 0.75)
    }
    for year, quantile, count, estimate in estimates:
        ranks = [
            rank
            for rank, value in enumerate(sorted(charges_by_year[year]), 1)
            if value == pytest.approx(estimate, rel=1e-12)
        ]
        assert min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1


def test_approx_heavy_hitters_within_error_bound(spark, data_dir):
    exact_counts = run_duckdb(
        data_dir,
        """SELECT vintage, provider_ccn, sum(count(*)) OVER (PARTITION BY vintage)::BIGINT, count(*)
           FROM stg_hcahps GROUP BY vintage, provider_ccn""",
    )
    estimates = {
        row[:3]: row[3]
        for row in rows(measures.approx_heavy_survey_keys(spark, data_dir))
    }
    for vintage, key, total, count in rows(exact_counts):
        if (estimate := estimates.pop((vintage, key, total), None)) is None:
            assert count < 0.02 * total
        else:
            assert count >= 0.01 * total and abs(estimate - count) <= 0.001 * total
    assert not estimates

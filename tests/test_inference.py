import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_same_rows, run_duckdb, rows
from wardlens.analyses import inference
from wardlens.plans.marts import QUALITY_METRICS
from wardlens.queries import findings


@pytest.fixture(scope="module")
def mart_table(small_dir):
    return run_duckdb(small_dir, "SELECT * FROM mart_cost_vs_quality")


def test_regression_matches_numpy_least_squares(spark, small_dir, mart_table):
    mart, expected = mart_table.to_pandas(), []
    for metric in QUALITY_METRICS:
        valid = mart[mart[metric].notna() & (mart.weighted_avg_charge > 0)]
        design = np.column_stack(
            [
                np.ones(len(valid)),
                np.log(valid.weighted_avg_charge),
                np.log(valid.total_discharges),
                valid.is_safety_net,
            ]
        )
        coefficients, (residual,), *_ = np.linalg.lstsq(design, valid[metric])
        expected.append(
            (
                metric,
                len(valid),
                *coefficients,
                1 - residual / len(valid) / valid[metric].var(ddof=0),
            )
        )
    assert_same_rows(findings.outcome_charge_regression(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("is_safety_net", "true"),
        ("weighted_avg_charge", "3D * total_discharges"),
        ("weighted_avg_charge", "0D"),
    ],
)
def test_rank_deficient_regression_returns_nulls(spark, mart_table, column, value):
    fits = inference.outcome_charge_regression(
        spark.createDataFrame(mart_table).withColumn(column, expr(value))
    )
    assert [row[2:] for row in rows(fits)] == [(None,) * 5] * len(QUALITY_METRICS)


def test_constant_metric_has_coefficients_but_null_r_squared(spark, mart_table):
    fits = inference.outcome_charge_regression(
        spark.createDataFrame(mart_table).withColumn("avg_mortality_rate", lit(0.1))
    )
    assert_same_rows(
        fits.where("metric = 'avg_mortality_rate'").drop("metric", "hospitals"),
        [(0.1, 0.0, 0.0, 0.0, None)],
    )


def _assert_valid_intervals(intervals, mart):
    assert len(intervals) == len(QUALITY_METRICS)
    for metric, low_count, high_count, gap, ci_low, ci_high in intervals:
        low, high = (
            mart[mart.charge_quartile == quartile][metric].dropna()
            for quartile in (1, 4)
        )
        std_error = np.sqrt(low.var(ddof=0) / len(low) + high.var(ddof=0) / len(high))
        assert (low_count, high_count, gap) == pytest.approx(
            (len(low), len(high), high.mean() - low.mean())
        )
        assert (ci_low, ci_high) == pytest.approx(
            (gap - 1.96 * std_error, gap + 1.96 * std_error), abs=0.4 * std_error
        )


def test_bootstrap_intervals_match_normal_approximation(spark, small_dir, mart_table):
    _assert_valid_intervals(
        rows(findings.quartile_gap_bootstrap(spark, small_dir)), mart_table.to_pandas()
    )


def test_bootstrap_resamples_duplicates_independently_and_ignores_row_order(
    spark, split_spark, mart_table
):
    duplicated = mart_table.take(list(range(len(mart_table))) * 4)
    intervals = rows(
        inference.quartile_gap_bootstrap(spark.createDataFrame(duplicated))
    )
    _assert_valid_intervals(intervals, duplicated.to_pandas())
    assert_same_rows(
        inference.quartile_gap_bootstrap(split_spark.createDataFrame(duplicated[::-1])),
        intervals,
    )


def test_empty_quartile_returns_null_gaps(spark, mart_table):
    mart = spark.createDataFrame(mart_table)
    for predicate in ("charge_quartile < 4", "false"):
        assert [
            row[2:]
            for row in rows(inference.quartile_gap_bootstrap(mart.where(predicate)))
        ] == [(0, None, None, None)] * 5

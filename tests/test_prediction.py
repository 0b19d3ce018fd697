"""Tests for the predictive models, evaluated on held-out rows."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    V1,
    V2,
    V3,
    V4,
    assert_same_rows,
    charge,
    run_duckdb,
    get_final_plan,
    measure,
    provider,
    rows,
    rows_scanned,
    write_raw,
)
from wardlens.learning.exits import predict_exits
from wardlens.learning.ratings import predict_star_ratings
from wardlens.learning.suppressed import (
    PREDICTOR_COLUMNS,
    RIDGE_PENALTY,
    estimate_suppressed_scores,
)
from wardlens.operators.statistics import fit_least_squares
from wardlens.plans.warehouse import Warehouse
from wardlens.queries import learning

LABELS_SQL = """SELECT provider_ccn, vintage, max(overall_star_rating) FILTER (overall_star_rating BETWEEN 1 AND 5) AS stars
            FROM stg_provider GROUP BY ALL"""
CELL_KEYS = ["provider_ccn", "measure_domain", "measure_id", "vintage"]


def _load_inputs(spark, data_dir):
    warehouse = Warehouse.open(spark, data_dir)
    return (
        warehouse["stg_provider"],
        warehouse["int_quality_measures"],
        warehouse["stg_hcahps"],
    )


def _rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_star_predictions_beat_mean_baseline_on_latest_vintage(spark, small_dir):
    labels = run_duckdb(small_dir, LABELS_SQL).to_pandas()
    scored = learning.star_rating_model(spark, small_dir).toArrow()
    assert_same_rows(
        scored.drop(["predicted_stars"]),
        run_duckdb(
            small_dir,
            f"SELECT provider_ccn, stars FROM ({LABELS_SQL}) WHERE vintage = '{V4}'",
        ),
    )
    scored = scored.to_pandas()
    assert scored.predicted_stars.between(1, 5).all()
    rated = scored.dropna()
    training_mean = labels[labels.vintage < V4].stars.mean()
    assert _rmse(rated.actual_stars - rated.predicted_stars) <= 0.7 * _rmse(
        rated.actual_stars - training_mean
    )


def test_latest_ratings_do_not_leak_into_star_predictions(spark, awkward_dir):
    roster, *feature_tables = _load_inputs(spark, awkward_dir)
    relabelled = roster.withColumn(
        "overall_star_rating", expr(f"IF(vintage = '{V4}', 1, overall_star_rating)")
    )
    before, after = (
        rows(predict_star_ratings(df, *feature_tables).drop("actual_stars"))
        for df in (roster, relabelled)
    )
    assert_same_rows(before, after)
    assert all(1 <= stars <= 5 for _, stars in before)


def test_star_model_learns_from_sparsest_of_hundreds_of_measures(spark, tmp_path):
    provider_vintages = [
        (str(key), vintage) for key in range(12) for vintage in (V3, V4)
    ]
    stars = {str(key): 1 + key % 5 for key in range(10)}
    common = [
        measure(key, f"M{n}", "1", vintage)
        for key, vintage in provider_vintages
        for n in range(400)
    ]
    predictive = [
        measure(key, "RARE", str(stars[key]), vintage)
        for key, vintage in provider_vintages
        if key in stars
    ]
    roster = [
        provider(key, vintage, str(stars.get(key)))
        for key, vintage in provider_vintages
    ]
    raw_dir = write_raw(
        tmp_path, hospital_general_info=roster, infections=common + predictive
    )
    rated = learning.star_rating_model(spark, raw_dir).dropna().toPandas()
    assert len(rated) == 10 and _rmse(rated.actual_stars - rated.predicted_stars) < 0.05


def test_star_model_bounds_partition_size_without_changing_predictions(spark, tmp_path):
    keys = [(key, vintage) for key in range(1000) for vintage in (V3, V4)]
    scores = [
        measure(str(key), f"M{n}", str(key % (n + 2)), vintage)
        for key, vintage in keys
        for n in range(10)
    ]
    roster = [provider(str(key), vintage, str(1 + key % 5)) for key, vintage in keys]
    raw_dir = write_raw(tmp_path, hospital_general_info=roster, infections=scores)
    session = spark.newSession()
    session.conf.set("spark.wardlens.cellsPerTask", "500")

    scored = learning.star_rating_model(session, raw_dir)

    assert (
        max(count for _, count in rows(scored.groupBy(spark_partition_id()).count()))
        <= 50
    )
    assert_same_rows(scored, learning.star_rating_model(spark, raw_dir))


def test_exit_probabilities_rank_exited_providers_higher(spark, medium_dir):
    scored = learning.provider_exit_model(spark, medium_dir).toArrow()
    expected_sql = f"SELECT provider_ccn, max(vintage) = '{V3}' FROM stg_provider GROUP BY 1 HAVING bool_or(vintage = '{V3}')"
    assert_same_rows(
        scored.drop(["exit_probability"]), run_duckdb(medium_dir, expected_sql)
    )
    scored = scored.to_pandas()
    exited_probs, retained_probs = (
        scored[scored.exited == label].exit_probability.to_numpy()
        for label in (True, False)
    )
    assert np.mean(exited_probs[:, None] > retained_probs) >= 0.62
    assert scored.exit_probability.mean() == pytest.approx(
        scored.exited.mean(), rel=0.3
    )


def test_latest_vintage_does_not_leak_into_exit_probabilities(spark, awkward_dir):
    inputs = _load_inputs(spark, awkward_dir)
    filtered = [
        table.where(f"vintage < '{V4}' OR provider_ccn = '010001'") for table in inputs
    ]
    before, after = (
        rows(predict_exits(*tables).drop("exited")) for tables in (inputs, filtered)
    )
    assert_same_rows(before, after)
    assert all(0 <= probability <= 1 for _, probability in before)


def test_models_handle_insufficient_training_data(spark, tmp_path, empty_dir):
    raw_dir = write_raw(
        tmp_path,
        hospital_general_info=[
            provider("1", V1),
            provider("1", V2),
            provider("2", V3, "4"),
        ],
    )
    assert rows(learning.star_rating_model(spark, raw_dir)) == [("000002", 4, None)]
    assert rows(learning.provider_exit_model(spark, raw_dir)) == [("000001", True, 0.0)]
    for query in (
        learning.star_rating_model,
        learning.provider_exit_model,
        learning.suppressed_score_estimates,
    ):
        assert rows(query(spark, empty_dir)) == []


def test_models_predict_training_mean_without_measures(spark, tmp_path):
    v1_roster = [
        provider(key, V1, stars) for key, stars in zip("1234", "2244", strict=True)
    ]
    raw_dir = write_raw(
        tmp_path,
        hospital_general_info=[
            *v1_roster,
            provider("1", V2, "2"),
            provider("3", V2, "4"),
            provider("1", V3),
        ],
    )
    assert_same_rows(
        learning.star_rating_model(spark, raw_dir), [("000001", None, 3.0)]
    )
    assert_same_rows(
        learning.provider_exit_model(spark, raw_dir),
        [("000001", False, 0.5), ("000003", True, 0.5)],
    )


def test_held_out_score_estimates_beat_mean_baseline(spark, small_dir):
    roster, measures, survey = _load_inputs(spark, small_dir)
    is_held_out = isnotnull("score") & (pmod(xxhash64(*CELL_KEYS), 10) == 0)
    masked = measures.withColumns(
        {"is_suppressed": is_held_out, "score": when(~is_held_out, col("score"))}
    )
    estimates = estimate_suppressed_scores(roster, masked, survey).toPandas()
    holdout = estimates.merge(
        run_duckdb(small_dir, "SELECT * FROM settled_scores").to_pandas(), on=CELL_KEYS
    ).dropna()

    errors = (holdout.estimated_score - holdout.score) / holdout.standard_error
    assert len(holdout) > 2000
    assert _rmse(errors) <= 0.85 * _rmse(
        (holdout.reported_mean - holdout.score) / holdout.standard_error
    )
    assert _rmse(errors) == pytest.approx(1, abs=0.15)


def test_every_suppressed_cell_gets_one_estimate(spark, awkward_dir):
    expected_sql = f"""SELECT {", ".join(CELL_KEYS)} FROM int_quality_measures
                GROUP BY ALL HAVING bool_or(is_suppressed) AND count(score) = 0"""
    assert_same_rows(
        learning.suppressed_score_estimates(spark, awkward_dir).select(CELL_KEYS),
        run_duckdb(awkward_dir, expected_sql),
    )


def test_estimate_and_bias_match_ridge_solution(spark, tmp_path):
    scores = [
        measure(str(key), "MORT_A", str(key), vintage)
        for key in range(1, 21)
        for vintage in (V3, V4)
    ]
    scores[-1] = measure("20", "MORT_A", "Not Available", V4, footnote="1")
    (estimate,) = learning.suppressed_score_estimates(
        spark, write_raw(tmp_path, complications_deaths=scores)
    ).collect()

    v3_z, v4_z = (
        (values - values.mean()) / values.std()
        for values in (np.arange(1, 21), np.arange(1, 20))
    )
    predictor = np.concatenate([v4_z, v3_z[:19]]) / 2
    target = np.concatenate([v3_z[:19], v4_z])
    centred = predictor - predictor.mean()
    z = target.mean() + centred @ target / (centred @ centred + RIDGE_PENALTY) * (
        v3_z[19] / 2 - predictor.mean()
    )
    assert (estimate.reported_mean, estimate.estimated_score) == pytest.approx(
        (10, 10 + z * np.arange(1, 20).std())
    )
    assert estimate.suppression_bias == pytest.approx(
        10 - (19 * 10 + estimate.estimated_score) / 20
    )


def test_imputation_includes_hospitals_without_reported_scores(spark, tmp_path):
    raw_dir = write_raw(
        tmp_path,
        hospital_general_info=[provider("1"), provider("2")],
        inpatient_charges=[charge("1", 10, 100), charge("2", 10, 200)],
        complications_deaths=[
            measure("1", "MORT_A", "12"),
            measure("2", "MORT_A", "Not Available", footnote="1"),
        ],
    )
    assert rows(learning.suppression_bias_by_quartile(spark, raw_dir)) == [
        (1, 1, None, None, 0, 12, 12, 0),
        (2, 1, None, None, 0, None, 12, 1),
    ]


def test_reported_and_imputed_outcomes_share_measure_scans(spark, tmp_path):
    keys = [str(key) for key in range(1, 21)]
    raw_dir = write_raw(
        tmp_path,
        hospital_general_info=[provider(key) for key in keys],
        inpatient_charges=[charge(key, 10, key) for key in keys],
        complications_deaths=[measure(key, "MORT_A", key) for key in keys],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with rows_scanned(session, raw_dir) as scanned:
        actual = rows(learning.suppression_bias_by_quartile(session, raw_dir))
    assert actual == [
        (quartile, 5, None, None, 0, mean, mean, 0)
        for quartile, mean in enumerate([3, 8, 13, 18], 1)
    ]
    assert 1 <= scanned["complications_deaths"] / len(keys) <= 3


def test_fit_with_all_predictors_uses_whole_stage_codegen(spark):
    predictor_exprs = [
        f"double(id % {period}) AS {name}"
        for period, name in zip([3, 5, 7, 11, 13], PREDICTOR_COLUMNS, strict=True)
    ]
    df = spark.range(200).selectExpr(
        "id % 2 AS signal", "id < 100 AS early", *predictor_exprs
    )
    fits = fit_least_squares(
        df.withColumn("z", expr("1 + 2 * rating")),
        ["signal", "early"],
        "z",
        PREDICTOR_COLUMNS,
    )

    plan = get_final_plan(fits).split("== Initial Plan ==")[0]
    assert (
        plan.count("HashAggregate")
        == len(re.findall(r"\*\(\d+\) HashAggregate", plan))
        == 2
    )
    assert_same_rows(fits.select("intercept", "rating_coef"), [(1, 2)] * 4)

"""Tests with hand-computed results, since reference SQL by the same author can repeat the implementation's mistakes."""

import datetime

import pytest

from tests.support import (
    V1,
    V2,
    V3,
    V4,
    assert_same_rows,
    charge,
    measure,
    provider,
    rows,
    write_raw,
)
from wardlens.analyses import findings
from wardlens.plans.staging import stg_provider
from wardlens.plans.warehouse import Warehouse
from wardlens.queries.findings import payment_by_charge_quartile
from wardlens.queries.measures import stale_measurement_periods
from wardlens.runtime import create_local_df, checkpoint_df


def _make_survey_row(facility_id, measure_id, stars, vintage=V4):
    return {
        "facility_id": facility_id,
        "hcahps_measure_id": measure_id,
        "hcahps_question": measure_id[:6],
        "patient_survey_star_rating": stars,
        "vintage": vintage,
    }


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    raw_dir = write_raw(
        tmp_path_factory.mktemp("raw"),
        hospital_general_info=[
            provider("10001", V4, "2", "Government - Local"),
            provider(" 010001", V1, "5", "Proprietary"),
            provider("10002", V4, "3", "Non-Government"),
            provider("10003", V4, "Not Available", "x tribal y"),
            provider("10004", V4, "5", "Proprietary"),
            provider("10005", V4, "4"),
            provider("10006", V3, "1", "Proprietary"),
        ],
        inpatient_charges=[
            charge("10001", 10, 100),
            charge("10001", 30, 200, code="002"),
            charge("10001", 10, 9999, year="2023"),
            charge("10003", 10, 300),
            charge("10002", 10, 300),
            charge("10004", 10, 800),
            charge("10004", 10, "Not Available", code="002"),
            charge("10005", 10, 500),
            charge("10005", 0, 9000, code="002"),
            charge("10006", 10, 50),
        ],
        complications_deaths=[
            measure("10001", "MORT_A", "10"),
            measure("10001", "mort_b", "13"),
            measure("10001", "SURG_MORT", "99"),
            measure("10002", "MORT_A", "Not Available", footnote="22"),
            measure("10002", "MORT_A", "Not Available", V2, footnote="22"),
            measure("10003", "MORT_A", "Not Available", footnote="1, 22"),
            measure("10004", "MORT_A", "Not Available"),
        ],
        spending_per_patient=[measure("10001", "SPEND", "1.1", V3)],
        hcahps=[
            _make_survey_row("10001", "H_STAR_RATING", "4"),
            _make_survey_row("10002", "H_STAR_RATING", "5"),
            _make_survey_row("10005", "H_STAR_RATING", "2"),
            _make_survey_row("10005", "H_STAR_RATING", "5", V3),
            _make_survey_row("10003", "H_TIDY_STAR-RATING", "3"),
        ],
        footnote_crosswalk=[
            {"footnote": "22", "footnote_text": "old scope", "vintage": V2},
            {"footnote": "22", "footnote_text": "new scope", "vintage": V4},
            {"footnote": " 22", "footnote_text": "new scope ", "vintage": V4},
        ],
    )
    models = Warehouse.open(spark, raw_dir)
    models["mart_cost_vs_quality"] = checkpoint_df(models["mart_cost_vs_quality"])
    return models


def test_dim_provider_contains_only_latest_roster(warehouse):
    first, latest = map(datetime.date.fromisoformat, (V1, V4))
    assert_same_rows(
        warehouse["dim_provider"].select(
            "provider_ccn", "is_safety_net", "quality_tier", "first_seen_date"
        ),
        [
            ("010001", True, "Low", first),
            ("010002", False, "Average", latest),
            ("010003", True, "Not Rated", latest),
            ("010004", False, "High", latest),
            ("010005", False, "High", latest),
        ],
    )


def test_footnote_text_is_joined_by_vintage(warehouse):
    assert_same_rows(
        warehouse["fct_quality"]
        .filter("score IS NULL")
        .select("provider_ccn", "vintage", "is_suppressed", "footnote_text"),
        [
            ("010002", V2, True, "old scope"),
            ("010002", V4, True, "new scope"),
            ("010003", V4, True, None),
            ("010004", V4, False, None),
        ],
    )


def test_mart_weights_charges_and_breaks_ties_by_key(warehouse):
    assert_same_rows(
        warehouse["mart_cost_vs_quality"].select(
            "provider_ccn", "weighted_avg_charge", "weighting_gap", "charge_quartile"
        ),
        [
            ("010001", 175, -25, 1),
            ("010002", 300, 0, 1),
            ("010003", 300, 0, 2),
            ("010004", 400, 400, 3),
            ("010005", 500, 0, 4),
        ],
    )


def test_cost_vs_quality_findings_ignore_older_vintages(warehouse):
    assert rows(
        findings.cost_vs_quality_findings(warehouse["mart_cost_vs_quality"])
    ) == [
        (1, 2, 238, 2.5, None, 11.5, None),
        (2, 1, 300, None, None, None, None),
        (3, 1, 400, 5, None, None, None),
        (4, 1, 500, 4, None, None, None),
    ]


def test_safety_net_gap_uses_overall_quartiles(warehouse):
    assert rows(findings.safety_net_quality_gap(warehouse["mart_cost_vs_quality"])) == [
        (False, 1, 1, 300, 3),
        (False, 3, 1, 400, 5),
        (False, 4, 1, 500, 4),
        (True, 1, 1, 175, 2),
        (True, 2, 1, 300, None),
    ]


def test_topic_only_in_middle_quartiles_sorts_last(warehouse):
    breakdown = findings.patient_experience_breakdown(
        warehouse["mart_cost_vs_quality"], warehouse["stg_hcahps"]
    )
    assert rows(breakdown) == [("H_STAR", 4.5, 2, -2.5), ("H_TIDY", None, None, None)]


def test_renamed_columns_are_coalesced_and_missing_columns_are_null(spark):
    raw = create_local_df(
        spark,
        [
            ("1", " ", "New", V1),
            ("2", None, " New ", V2),
        ],
        "FACILITY_ID string, CITY string, CITY_TOWN string, VINTAGE string",
    )
    assert rows(stg_provider(raw).select("city", "county", "overall_star_rating")) == [
        ("", None, None),
        ("New", None, None),
    ]


def test_paid_share_includes_all_payers(spark, tmp_path):
    charges = [
        charge("1", 10, 1000, avg_tot_pymt_amt="600", avg_mdcr_pymt_amt="400"),
        charge("1", 30, 200, avg_tot_pymt_amt="200", avg_mdcr_pymt_amt="0"),
    ]
    raw_dir = write_raw(
        tmp_path, hospital_general_info=[provider("1")], inpatient_charges=charges
    )
    assert_same_rows(
        payment_by_charge_quartile(spark, raw_dir), [(1, 1, 400.0, 300.0, 0.75, 0.25)]
    )


def test_most_common_period_counts_each_provider_once(spark, tmp_path):
    current = [measure(key, "HAI", "1", end_date="2024-12-31") for key in "12"]
    ahead = measure("3", "HAI", "1", end_date="2025-12-31")
    behind = measure("4", "HAI", "1", end_date="2024-12-21")
    stale = stale_measurement_periods(
        spark, write_raw(tmp_path, infections=[*current, *[ahead] * 3, behind])
    )
    assert rows(stale.select("provider_ccn", "days_behind")) == [("000004", 10)]

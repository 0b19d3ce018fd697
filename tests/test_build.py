import datetime
import re
from pathlib import Path

import pytest

from tests.support import (
    V2,
    V3,
    V4,
    append_files,
    assert_same_rows,
    charge,
    run_duckdb,
    get_final_plan,
    measure,
    provider,
    rows,
    rows_scanned,
    write_expected_raw_tables,
    write_raw,
    write_file_tree,
)
from wardlens.jobs.build import build_gated, build_models
from wardlens.jobs.end_to_end import load_and_build
from wardlens.jobs.load import write_raw_tables
from wardlens.jobs.refresh import refresh_facts
from wardlens.plans.warehouse import Warehouse
from wardlens.queries import files, models
from wardlens.sources.raw import (
    INFECTIONS,
    RAW_TABLES,
    ROSTER,
    SNAPSHOT_TABLES,
    read_raw,
)
from wardlens.sources.storage import list_partition_values


def _get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def _write_raw_fixture(folder, providers):
    overpaid_charge = charge("1", 10, 100, avg_mdcr_pymt_amt="150")
    return write_raw(
        folder,
        hospital_general_info=providers,
        infections=[measure("2", "HAI", "1")],
        inpatient_charges=[overpaid_charge],
    )


def _write_partitioned_copy(spark, flat_dir, folder):
    """Copy the raw tables into the partitioned layout that the load job writes."""
    tables = {
        name: read_raw(spark, flat_dir, table) for name, table in RAW_TABLES.items()
    }
    write_raw_tables(spark, tables, str(folder))
    return str(folder)


def _stars(facility_id, stars, vintage):
    return {
        "facility_id": facility_id,
        "hcahps_measure_id": "H_STAR_RATING",
        "patient_survey_star_rating": stars,
        "vintage": vintage,
    }


def test_gated_build_skips_downstream_models_on_errors_but_not_warnings(
    spark, tmp_path
):
    out_dir = str(tmp_path / "models")
    passing_build = build_gated(
        spark,
        _write_raw_fixture(tmp_path / "sound", [provider("1", stars="3")]),
        out_dir,
    )
    assert not passing_build.checks.failed
    assert passing_build.checks.report.count() == 33
    assert rows(passing_build.summary.filter("status != 'pass'")) == [
        ("int_provider_costs", "warn", 1, 2, 1, 0),
        ("fct_quality", "warn", 1, 4, 1, 0),
    ]

    mtimes_before = _get_data_file_mtimes(f"{out_dir}/dim_provider.parquet")
    summary = models.build_with_test_gate(
        spark,
        _write_raw_fixture(tmp_path / "faulty", [provider("1", stars="6")] * 2),
        out_dir,
    )
    assert rows(
        summary.filter("model NOT LIKE 'int%' AND (status != 'pass' OR row_count > 0)")
    ) == [
        ("stg_provider", "error", 2, 5, 0, 2),
        ("stg_infections", "pass", 1, 2, 0, 0),
        ("stg_inpatient_charges", "pass", 1, 0, 0, 0),
        ("dim_provider", "skipped", None, 0, 0, 0),
        ("fct_quality", "pass", 1, 3, 0, 0),
        ("mart_cost_vs_quality", "skipped", None, 0, 0, 0),
    ]
    assert (
        mtimes_before
        and _get_data_file_mtimes(f"{out_dir}/dim_provider.parquet") == mtimes_before
    )


def test_findings_from_files_match_reference_sql_on_raw_tables(
    spark, tiny_dir, tmp_path
):
    raw_dir = write_expected_raw_tables(tmp_path / "raw", tiny_dir)
    out_dir = str(tmp_path / "out")

    findings_df = files.files_to_findings(spark, tiny_dir, out_dir)

    assert_same_rows(
        findings_df,
        run_duckdb(raw_dir, "SELECT * FROM cost_vs_quality_findings"),
        slack={4: 0.0101, 5: 0.0101, 6: 0.00101},
    )
    table_by_statement = {
        "data_test_report": "models/check_report",
        "safety_net_quality_gap": "findings/safety_net_quality_gap",
        "patient_experience_breakdown": "findings/patient_experience_breakdown",
    }
    for statement, table in table_by_statement.items():
        assert_same_rows(
            spark.read.parquet(f"{out_dir}/{table}.parquet"),
            run_duckdb(raw_dir, f"SELECT * FROM {statement}"),
        )
    assert (
        dict(spark.read.parquet(f"{out_dir}/models/fct_quality.parquet").dtypes)[
            "vintage"
        ]
        == "string"
    )


def test_rebuild_fully_overwrites_previous_run(spark, tmp_path):
    late_arrival = {"arrived_at": datetime.datetime(2026, 3, 1, tzinfo=datetime.UTC)}
    snapshots = append_files(
        tmp_path,
        "snapshot_files",
        [
            {
                "file_id": 1,
                "vintage": V3,
                "file_name": ROSTER.file_name,
                "file_bytes": b"Facility ID\n1\n2\n",
            },
            {
                "file_id": 2,
                "vintage": V4,
                "file_name": ROSTER.file_name,
                "file_bytes": b"Facility ID\n2\n",
            }
            | late_arrival,
            {
                "file_id": 3,
                "vintage": V4,
                "file_name": INFECTIONS.file_name,
                "file_bytes": b"Facility ID,Measure ID\n2,HAI",
            }
            | late_arrival,
        ],
    )
    charges = append_files(tmp_path, "charge_files", [])

    def build_and_count_rows(cutoff):
        warehouse = load_and_build(
            spark, snapshots, charges, str(tmp_path / "out"), cutoff
        )
        return [
            warehouse[name].count()
            for name in ("dim_provider", "fct_quality", "mart_cost_vs_quality")
        ]

    assert build_and_count_rows(None) == [1, 1, 0]
    assert build_and_count_rows(late_arrival["arrived_at"]) == [2, 0, 0]


def test_refresh_overwrites_only_delivered_vintages(spark, tmp_path):
    out_dir = str(tmp_path / "models")

    def run_refresh(name, **tables):
        facts_df = refresh_facts(
            Warehouse.open(spark, write_raw(tmp_path / name, **tables)), out_dir
        )
        return sorted(rows(facts_df.select("vintage", "measure_id")))

    assert run_refresh("nothing") == []
    models.fct_quality(spark, str(tmp_path / "nothing"), out_dir)
    assert run_refresh(
        "first",
        infections=[measure("1", "OLD", "1", V3), measure("1", "WRONG", "1", V4)],
    ) == [(V3, "OLD"), (V4, "WRONG")]
    mtimes_before = _get_data_file_mtimes(
        f"{out_dir}/fct_quality.parquet/vintage_date={V3}"
    )
    for attempt in ("corrected", "repeated"):
        assert run_refresh(
            attempt, spending_per_patient=[measure("1", "RIGHT", "1", V4)]
        ) == [(V3, "OLD"), (V4, "RIGHT")]
    assert run_refresh("keyless", infections=[measure(None, "HAI", "1", V4)]) == [
        (V3, "OLD")
    ]
    assert (
        mtimes_before
        and _get_data_file_mtimes(f"{out_dir}/fct_quality.parquet/vintage_date={V3}")
        == mtimes_before
    )


@pytest.mark.parametrize("table", SNAPSHOT_TABLES, ids=lambda table: table.name)
def test_invalid_vintage_in_any_table_fails_build_before_writing(
    spark, tmp_path, table
):
    raw_dir = write_raw(
        tmp_path / "raw", **{table.name: [{"vintage": V4}, {"vintage": "archive"}]}
    )
    for build in (build_models, build_gated):
        with pytest.raises(Exception, match="'archive' is not a yyyy-MM-dd date"):
            build(spark, raw_dir, str(tmp_path / "models"))
    assert not (tmp_path / "models").exists()


@pytest.mark.parametrize("label", ["archive", "2020-13-01"])
def test_invalid_survey_vintage_raises(spark, tmp_path, label):
    survey = [
        {"facility_id": "1", "hcahps_measure_id": "H_STAR_RATING", "vintage": vintage}
        for vintage in (V4, label)
    ]
    with pytest.raises(Exception, match="is not a yyyy-MM-dd date"):
        models.patient_experience_pivot(
            spark, write_raw(tmp_path, hcahps=survey)
        ).collect()


def test_failed_rebuild_preserves_last_good_table(spark, tmp_path):
    def rebuild(vintage):
        raw_dir = write_raw(
            tmp_path / vintage, infections=[measure("1", "HAI", "1", vintage)]
        )
        models.fct_quality(spark, raw_dir, str(tmp_path / "models"))

    def read_vintages(path):
        return rows(spark.read.parquet(str(path)).select("vintage"))

    rebuild(V3)
    with pytest.raises(Exception, match="archive"):
        rebuild("archive")
    assert read_vintages(tmp_path / "models/fct_quality.parquet") == [(V3,)]
    rebuild(V4)
    assert read_vintages(tmp_path / "models/fct_quality.parquet") == [(V4,)]
    assert [
        read_vintages(path) for path in (tmp_path / "models/_replaced").iterdir()
    ] == [[(V3,)]]


def test_fact_table_scan_prunes_partitions_to_latest_vintage(spark, tiny_dir, tmp_path):
    warehouse = build_models(spark, tiny_dir, str(tmp_path))
    plan = get_final_plan(warehouse.outcomes())
    assert re.search(r"PartitionFilters: \[[^\]]*vintage_date#\d+ = \w*Subquery", plan)
    assert "ReadSchema: struct<>" in plan
    assert dict(warehouse["fct_quality"].dtypes)["vintage"] == "string"


def test_build_does_not_scan_old_partitions_to_list_vintages(spark, tmp_path):
    session = spark.newSession()
    num_history_rows = 100
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    flat_dir = write_raw(
        tmp_path / "flat",
        hospital_general_info=[provider("1", V3)] * num_history_rows + [provider("1")],
        infections=[measure("1", "HAI", "1", V3)] * num_history_rows
        + [measure("1", "HAI", "2")],
        hcahps=[_stars("1", "1", V3)] * num_history_rows + [_stars("1", "2", V4)],
        inpatient_charges=[charge("1", 10, 100, "2023")] * num_history_rows
        + [charge("1", 10, 200)],
    )
    folder = _write_partitioned_copy(session, flat_dir, tmp_path / "tables")

    with rows_scanned(session, folder) as scanned:
        build_models(session, folder, folder)

    expected_scans = {
        "hospital_general_info": 1,
        "infections": 1,
        "hcahps": 0,
        "inpatient_charges": 0,
        "fct_quality": 0,
    }
    assert {
        name: scanned[name] // num_history_rows
        for name in expected_scans
        if scanned[name]
    } == expected_scans


def test_latest_partition_lookup_skips_partitions_without_valid_rows(spark, tmp_path):
    flat_dir = write_raw(
        tmp_path / "flat",
        hospital_general_info=[
            provider("2", V2),
            *[provider("1", V3)] * 2,
            provider(None, V4),
        ],
        spending_per_patient=[
            measure("1", "MSPB", "1", V2),
            measure("1", "MSPB", "2", V3),
            measure("1", None, "3"),
        ],
        hcahps=[_stars("1", "4", V2), _stars(None, "5", V4)],
        inpatient_charges=[
            charge("1", 10, 50, "2022"),
            charge("1", 10, 100, "2023"),
            charge("1", 0, 200, "2024"),
        ],
    )
    warehouse = build_models(
        spark,
        _write_partitioned_copy(spark, flat_dir, tmp_path / "raw"),
        str(tmp_path / "models"),
    )
    columns = [
        "provider_ccn",
        "medicare_spending_ratio",
        "patient_experience_stars",
        "release_year",
    ]
    assert (
        rows(warehouse["mart_cost_vs_quality"].select(columns))
        == [("000001", 2.0, 4, 2023)] * 2
    )


@pytest.mark.parametrize("data_dir", ["awkward_dir", "empty_dir"])
def test_partitioned_and_unpartitioned_raw_tables_produce_same_marts(
    spark, request, tmp_path, data_dir
):
    flat_dir = request.getfixturevalue(data_dir)
    warehouse = build_models(
        spark,
        _write_partitioned_copy(spark, flat_dir, tmp_path / "raw"),
        str(tmp_path / "models"),
    )
    for name in ("dim_provider", "mart_cost_vs_quality"):
        assert_same_rows(warehouse[name], Warehouse.open(spark, flat_dir)[name])


@pytest.mark.parametrize("label", ["archive", "2020-02-30", "2020-1-1", ""])
def test_invalid_partition_value_fails_build_before_writing(spark, tmp_path, label):
    flat_dir = write_raw(
        tmp_path / "flat", hcahps=[{"vintage": V4}, {"vintage": label}]
    )
    with pytest.raises(Exception, match="is not a yyyy-MM-dd date"):
        build_models(
            spark,
            _write_partitioned_copy(spark, flat_dir, tmp_path / "raw"),
            str(tmp_path / "models"),
        )
    assert not (tmp_path / "models").exists()


@pytest.mark.parametrize(
    "other, values",
    [("_SUCCESS", [V4]), ("part-0", []), (f"_batch=1/VINTAGE={V3}/part-0", [])],
)
def test_partition_values_are_listed_only_if_partitions_cover_all_data(
    spark, tmp_path, other, values
):
    table_path = write_file_tree(tmp_path, {f"VINTAGE={V4}/part-0": b"", other: b""})
    assert list_partition_values(spark, table_path, "vintage") == values

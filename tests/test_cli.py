"""Tests for the CLI commands, using synthetic source files."""

import pytest

from tests.support import V3, V4, provider, rows, write_raw, write_file_tree
from wardlens.cli import main, get_query_catalog
from wardlens.sources.raw import INFECTIONS, ROSTER


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with two deliveries and the output of a full pipeline run in `out`."""
    folder = tmp_path_factory.mktemp("cli")
    write_file_tree(
        folder,
        {
            f"snapshots/{V3}/{ROSTER.file_name}": b"Facility ID,Hospital overall rating\n1,9\n",
            f"snapshots/{V4}/{ROSTER.file_name}": b"Facility ID,Hospital overall rating\n1,4\n2,2\n",
            f"snapshots/{V4}/{INFECTIONS.file_name}": b"Facility ID,Measure ID,Score\n1,HAI,0.5\n,HAI,1\n",
            "charges/ip_2024.csv": b"Rndrng_Prvdr_CCN,Tot_Dschrgs,Avg_Submtd_Cvrd_Chrg\n1,10,900\n2,10,100\n",
        },
    )
    assert (
        main(["run", f"{folder}/snapshots", f"{folder}/charges", f"{folder}/out"]) == 0
    )
    return folder


def _read_sorted_rows(spark, path, *columns):
    return sorted(rows(spark.read.parquet(str(path)).select(*columns)))


def test_run_writes_findings(spark, home):
    assert _read_sorted_rows(
        spark,
        home / "out/findings/cost_vs_quality_findings.parquet",
        "avg_charge",
        "avg_stars",
    ) == [(100, 2), (900, 4)]


def test_failed_checks_return_nonzero_exit_code(spark, home):
    assert main(["check", f"{home}/out/raw", f"{home}/out/models"]) == 1
    assert _read_sorted_rows(
        spark, home / "out/models/check_violations.parquet", "column_name"
    ) == [("overall_star_rating",)]
    assert main(["build", f"{home}/out/raw", f"{home}/gated", "--gate"]) == 1


def test_accepted_vintages_are_configurable(spark, tmp_path):
    raw_dir = write_raw(
        tmp_path / "raw", hospital_general_info=[provider("1", "2027-03-01")]
    )
    assert main(["build", raw_dir, str(tmp_path), "--gate"]) == 1
    assert (
        main(
            [
                "build",
                raw_dir,
                str(tmp_path),
                "--gate",
                "--vintages",
                f"{V4},2027-03-01",
            ]
        )
        == 0
    )


def test_sql_command_queries_views_and_materialized_marts(spark, home):
    statement = "SELECT quality_tier, score FROM dim_provider JOIN stg_infections USING (provider_ccn)"
    assert (
        main(
            [
                "sql",
                f"{home}/out/raw",
                f"{home}/out/models",
                statement,
                "--save",
                f"{home}/answer",
            ]
        )
        == 0
    )
    assert _read_sorted_rows(spark, home / "answer", "*") == [("High", 0.5)]


def test_save_does_not_overwrite_existing_path(home):
    with pytest.raises(Exception, match="already exists"):
        main(["query", "stg_provider", f"{home}/out/raw", "--save", f"{home}/charges"])
    assert (home / "charges/ip_2024.csv").exists()


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        ("profile {0}/snapshots {0}/profile --charges {0}/charges", "join_coverage"),
        ("inspect encodings {0}/snapshots", "utf-8"),
        ("inspect headers {0}/snapshots", "HOSPITAL_OVERALL_RATING"),
        ("inspect keys {0}/charges", "000002"),
        ("inspect completeness {0}/snapshots", "footnote_crosswalk"),
        ("load-snapshots {0}/snapshots {0}/raw", "TOTAL"),
        ("load-charges {0}/charges {0}/raw", "inpatient_charges"),
        ("analyse {0}/out/raw {0}/out/models {0}/findings", "safety_net_quality_gap"),
        (f"refresh-facts {{0}}/out/raw {{0}}/refreshed {V4}", V4),
        ("history {0}/out/raw {0}/history", V3),
        ("query null_profile {0}/out/raw", "HOSPITAL_OVERALL_RATING"),
    ],
)
def test_commands_print_results(home, capsys, arguments, shown):
    assert main(arguments.format(home).split()) == 0
    assert shown in capsys.readouterr().out


def test_stream_reads_partitioned_raw_tables_from_batch_load(spark, home):
    assert main(["stream", "facts", f"{home}/out/raw", f"{home}/streamed"]) == 0
    assert _read_sorted_rows(
        spark, home / "streamed/fct_quality.parquet", "score", "vintage"
    ) == [(0.5, V4)]


def test_streaming_pipeline_ingests_files_and_exports_dimension(spark, home):
    assert main(["stream", "files", f"{home}/snapshots", f"{home}/ingested"]) == 0
    assert main(["stream", "providers", f"{home}/ingested", f"{home}/streamed"]) == 0
    assert main(["export", "providers", f"{home}/streamed", f"{home}/dimension"]) == 0
    assert _read_sorted_rows(
        spark, home / "dimension", "provider_ccn", "quality_tier"
    ) == [("000001", "High"), ("000002", "Low")]


def test_reconcile_preserves_raw_values_of_dropped_rows(spark, home):
    assert main(["reconcile", f"{home}/out/raw", f"{home}/dropped"]) == 0
    assert _read_sorted_rows(
        spark, home / "dropped/infections_dropped.parquet", "*"
    ) == [(None, "HAI", "1", V4, "null_key")]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__
        for name, query in get_query_catalog().items()
    )

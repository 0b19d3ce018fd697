import datetime
import shutil

import pytest
from pyspark.sql.types import StructType

from tests.support import V1, V2, V3, assert_same_rows, provider, rows, write_raw
from wardlens.jobs import history
from wardlens.queries.models import stg_provider
from wardlens.runtime import create_local_df
from wardlens.sources.upserts import UpsertTable

D1, D2, D3 = map(datetime.date.fromisoformat, (V1, V2, V3))
EXPECTED_PERIODS = [
    ("000001", D1, D3, 3),
    ("000001", D3, None, 4),
    ("000002", D1, D2, None),
    ("000002", D3, None, None),
]


@pytest.fixture
def roster(spark, tmp_path):
    providers = [
        provider("1", V1, "3"),
        provider("1", V2, "3"),
        provider("1", V2, "2"),
        provider("1", V3, "4"),
        provider("2", V1),
        provider("2", V3),
    ]
    return stg_provider(
        spark, write_raw(tmp_path / "raw", hospital_general_info=providers)
    )


def _select_periods(history_df):
    return history_df.select(
        "provider_ccn", "valid_from", "valid_to", "overall_star_rating"
    )


def test_history_update_is_incremental_and_idempotent(spark, roster, tmp_path):
    history.update_history(roster.filter(roster.vintage < V3), str(tmp_path))
    assert_same_rows(
        _select_periods(
            history.update_history(roster.filter(roster.vintage == V3), str(tmp_path))
        ),
        EXPECTED_PERIODS,
    )

    table = history.history_table(spark, str(tmp_path))
    commits_before = table.commits()
    history.update_history(roster, str(tmp_path))
    assert table.commits() == commits_before
    history.merge_vintage(table, roster, D2)
    assert_same_rows(_select_periods(table.read()), EXPECTED_PERIODS)


def test_copied_history_table_supports_incremental_update(roster, tmp_path):
    history.update_history(roster.filter(roster.vintage < V3), str(tmp_path / "first"))
    copy_dir = shutil.copytree(tmp_path / "first", tmp_path / "copy")
    min(copy_dir.rglob("_SUCCESS")).touch()
    assert_same_rows(
        _select_periods(
            history.update_history(roster.filter(roster.vintage == V3), str(copy_dir))
        ),
        EXPECTED_PERIODS,
    )


def test_history_recovers_from_interruption_after_merging_late_vintage(
    spark, roster, tmp_path
):
    history.update_history(roster.filter(roster.vintage != V2), str(tmp_path))
    with pytest.raises(ValueError, match="must be merged again"):
        history.update_history(roster.filter(roster.vintage == V2), str(tmp_path))

    history.merge_vintage(history.history_table(spark, str(tmp_path)), roster, D2)
    assert_same_rows(
        _select_periods(history.update_history(roster, str(tmp_path))), EXPECTED_PERIODS
    )


def test_redo_from_reprocesses_corrected_vintage(roster, tmp_path):
    latest_df = roster.filter(roster.vintage == V3)
    history.update_history(latest_df.filter("provider_ccn = '000001'"), str(tmp_path))
    assert history.update_history(latest_df, str(tmp_path), redo_from=D3).count() == 2


def test_upsert_table_replaces_rows_by_key_compacts_and_skips_uncommitted_versions(
    spark, tmp_path
):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    assert rows(table.read()) == []

    for version, changes in enumerate(
        [
            [("a", 0), ("a", 0), (None, 0)],
            [("a", 1), ("b", 1)],
            [(None, 2), ("b", 2), ("b", 2)],
            [("c", 3)],
        ]
    ):
        table.upsert(create_local_df(spark, changes, schema), version)
    uncommitted_writer = create_local_df(spark, [("a", 4)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "000000000004-changes"))

    rows_at_version_2 = [("a", 1), (None, 2), ("b", 2), ("b", 2)]
    assert_same_rows(table.read(before=3), rows_at_version_2)
    assert_same_rows(table.read(), [*rows_at_version_2, ("c", 3)])
    assert all("3-full" in file for file in table.read().inputFiles())

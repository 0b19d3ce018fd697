"""Tests that streaming results match batch results, including with out-of-order data and replayed micro-batches."""

import functools
import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    TABLE_BY_FILE_NAME,
    V1,
    V2,
    V3,
    V4,
    append_files,
    append_raw,
    assert_same_rows,
    charge,
    run_duckdb,
    get_final_plan,
    parse_csv,
    provider,
    read_file_rows,
    rows,
    rows_scanned,
    write_raw,
    write_file_tree,
)
from wardlens.queries import streams
from wardlens.sources.raw import MEASURE_TABLES, ROSTER, read_raw, read_raw_all_columns
from wardlens.sources.upserts import UpsertTable
from wardlens.streaming import aggregates, ingest
from wardlens.streaming.base import Pace


def _inject_failure_after(patch, target, attr_name):
    """Patch a function to raise after it completes, leaving its micro-batch written but uncommitted."""
    original = getattr(target, attr_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("stopped for the test")

    patch.setattr(target, attr_name, call_then_raise)


@pytest.mark.parametrize(
    ("query", "sources"),
    [
        (streams.stream_provider_costs, ["inpatient_charges"]),
        (streams.stream_survey_pivot, ["hcahps"]),
        (streams.stream_dim_provider, ["hospital_general_info"]),
        (streams.stream_fct_quality, [table.name for table in MEASURE_TABLES]),
    ],
)
def test_resumed_stream_matches_batch_model(
    spark, tmp_path, monkeypatch, query, sources
):
    tables = awkward.generate_raw_tables()
    for name in sources:
        random.Random(1).shuffle(tables[name])
    raw_dir = write_raw(
        tmp_path / "raw",
        footnote_crosswalk=tables["footnote_crosswalk"],
        **{name: tables[name][::2] for name in sources},
    )
    out_dir = str(tmp_path / "out")
    query(spark, raw_dir, out_dir)

    append_raw(raw_dir, **{name: tables[name][1::2] for name in sources})
    if query is streams.stream_fct_quality:
        query(spark, raw_dir, out_dir)
        for commit_file in (tmp_path / "out/progress/fct_quality/commits").glob("*1*"):
            commit_file.unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            _inject_failure_after(patch, UpsertTable, "upsert")
            query(spark, raw_dir, out_dir)
    assert_same_rows(
        query(spark, raw_dir, out_dir),
        run_duckdb(raw_dir, f"SELECT * FROM {query.__name__}"),
    )


def test_backlog_is_committed_in_micro_batches_and_compacted(
    spark, tmp_path, monkeypatch
):
    raw_dir = write_raw(tmp_path / "raw")
    out_dir = str(tmp_path / "out")
    for amount in (100, 200, 400):
        append_raw(
            raw_dir,
            inpatient_charges=[
                charge("1", 10, amount),
                charge(str(amount), 1, amount, year="soon"),
            ],
        )
    monkeypatch.setattr(
        aggregates, "UpsertTable", functools.partial(UpsertTable, compact_every=2)
    )

    aggregates.PROVIDER_COSTS.start(
        spark, raw_dir, out_dir, Pace(bytes_per_batch=1)
    ).awaitTermination()

    table = aggregates.PROVIDER_COSTS.table(spark, out_dir)
    assert len(table.commits()) == 4
    assert_same_rows(
        table.read(), run_duckdb(raw_dir, "SELECT * FROM int_provider_costs")
    )


def test_dim_provider_is_up_to_date_after_each_batch(spark, tmp_path):
    raw_dir = write_raw(tmp_path / "raw")
    batches = [
        [provider("1", V2, "1"), provider("2", V2)],
        [provider("2", V3)],
        [provider("1", V4, "4")],
        [provider("1", V1, "5"), provider("2", V1), provider("3", V4)],
    ]
    for batch in batches:
        append_raw(raw_dir, hospital_general_info=batch)
        assert_same_rows(
            streams.stream_dim_provider(spark, raw_dir, str(tmp_path / "out")),
            run_duckdb(raw_dir, "SELECT * FROM dim_provider"),
        )


def test_ingest_matches_python_csv_parser(spark, tiny_dir):
    expected = []
    for file in read_file_rows(tiny_dir, "snapshot_files"):
        if table := TABLE_BY_FILE_NAME.get(file["file_name"]):
            _, records = parse_csv(file["file_bytes"])
            non_null_fields = [
                field for record in records for field in record if field is not None
            ]
            expected.append(
                (
                    file["file_id"],
                    table,
                    file["vintage"],
                    len(records),
                    len(non_null_fields),
                    len("".join(non_null_fields)),
                )
            )
    assert_same_rows(streams.stream_snapshot_ingest(spark, tiny_dir), expected)


def test_ingest_is_exactly_once_and_supports_schema_evolution(
    spark, tmp_path, monkeypatch
):
    def ingest_file(file_id, vintage, content):
        append_files(
            tmp_path,
            "snapshot_files",
            [
                {
                    "file_id": file_id,
                    "vintage": vintage,
                    "file_name": ROSTER.file_name,
                    "file_bytes": content,
                }
            ],
        )
        return streams.stream_snapshot_ingest(spark, str(tmp_path), raw_dir)

    raw_dir = str(tmp_path / "raw")
    ingest_file(1, V2, b"Facility ID,State\n")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        _inject_failure_after(patch, ingest, "write_table")
        ingest_file(2, V2, b"Facility ID\n01\n")
    audit_df = ingest_file(3, V1, b"Review Flag,Facility ID\nyes,02\nN/A,03\n")

    assert_same_rows(
        audit_df.drop("table_name"),
        [(1, V2, 0, 0, 0), (2, V2, 1, 1, 2), (3, V1, 2, 3, 7)],
    )
    assert_same_rows(
        read_raw(spark, raw_dir, ROSTER).select("facility_id", "vintage"),
        [("01", V2), ("02", V1), ("03", V1)],
    )
    assert set(read_raw_all_columns(spark, raw_dir, ROSTER).columns) == {
        "FACILITY_ID",
        "STATE",
        "REVIEW_FLAG",
        "vintage",
    }


def test_ingest_limits_source_scans_and_partitions_by_vintage(
    spark, tiny_dir, tmp_path
):
    with rows_scanned(spark, tiny_dir) as scanned_row_counts:
        streams.stream_snapshot_ingest(spark, tiny_dir, str(tmp_path))
    assert scanned_row_counts["snapshot_files"] <= 2 * len(
        read_file_rows(tiny_dir, "snapshot_files")
    )
    latest_df = read_raw(spark, str(tmp_path), ROSTER).filter(f"vintage = '{V4}'")
    assert re.search(rf"PartitionFilters: \[[^\]]*= {V4}", get_final_plan(latest_df))


@pytest.mark.parametrize("delivery", ["folder", "table"])
def test_ingest_splits_large_files_and_loads_each_exactly_once(
    small_blocks, tmp_path, delivery
):
    content = b"Facility ID,Address\n" + b'1,"two\nlines"\n' * 1500
    raw_dir = str(tmp_path / "raw")
    for file_number, vintage in enumerate([V2, V1], 1):
        if delivery == "folder":
            source = write_file_tree(
                tmp_path / "in", {f"{vintage}/{ROSTER.file_name}": content}
            )
        else:
            file = {
                "file_id": file_number,
                "vintage": vintage,
                "file_name": ROSTER.file_name,
                "file_bytes": content,
            }
            source = append_files(tmp_path, "snapshot_files", [file])
        ingest.start_snapshot_ingest(small_blocks, source, raw_dir).awaitTermination()
        assert (
            rows(ingest.audit_ingested_files(small_blocks, raw_dir).select("row_count"))
            == [(1500,)] * file_number
        )
    assert rows(
        read_raw(small_blocks, raw_dir, ROSTER).select("address").distinct()
    ) == [("two\nlines",)]


def test_ingest_rejects_empty_file_until_corrected(spark, tmp_path):
    def ingest_file(content):
        source_dir = write_file_tree(
            tmp_path / "in", {f"{V1}/{ROSTER.file_name}": content}
        )
        ingest.start_snapshot_ingest(
            spark, source_dir, str(tmp_path / "raw")
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="has no header"):
        ingest_file(b"")
    ingest_file(b"Facility ID\n01\n")
    assert rows(
        read_raw(spark, str(tmp_path / "raw"), ROSTER).select("facility_id")
    ) == [("01",)]

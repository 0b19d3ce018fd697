"""Tests for CSV profiling. The invalid byte sequences are synthetic."""

import collections
import datetime

from tests.support import (
    V1,
    V2,
    V3,
    append_files,
    assert_same_rows,
    decode,
    parse_csv,
    read_file_rows,
    rows,
    reference_column_names,
    write_file_tree,
)
from wardlens.analyses.files import KEY_HEADERS
from wardlens.jobs.profile import profile_deliveries
from wardlens.queries import files
from wardlens.sources.raw import ROSTER

DIGIT_PREFIX_BY_SOURCE = {"snapshot_files": "C_", "charge_files": ""}


def _extract_key_column(file):
    header, records = parse_csv(file["file_bytes"])
    name = next((name for name in KEY_HEADERS if name in header), None)
    values = [record[header.index(name)] for record in records] if name else []
    return name, [
        value.strip().removesuffix(".0").rjust(6, "0")
        for value in values
        if value is not None
    ]


def test_missing_and_late_files_are_reported(spark, tmp_path):
    def make_arrival(vintage, file_name, delay_days):
        arrived_at = datetime.datetime.fromisoformat(
            f"{vintage}T23:00Z"
        ) + datetime.timedelta(delay_days)
        return {"vintage": vintage, "file_name": file_name, "arrived_at": arrived_at}

    arrivals = [make_arrival(V1, ROSTER.file_name, days) for days in (0, 30, 31)] + [
        make_arrival(V2, "Bed_Counts.csv", 99)
    ]
    append_files(tmp_path, "snapshot_files", arrivals)
    report = rows(files.delivery_completeness(spark, str(tmp_path)))
    report.remove((V1, ROSTER.name, 3, 1, 31, False))
    assert [row[2:] for row in report] == [(0, 0, None, True)] * 13


def test_invalid_utf8_byte_triggers_latin1_fallback_for_whole_file(spark, tmp_path):
    bom = b"\xef\xbb\xbf"
    accented_char = "é".encode()
    contents = [
        b"",
        b"abc",
        accented_char + "\U0001f3e5".encode(),
        bom + accented_char,
        accented_char + b"\xe9",
        bom + b"\xe9",
        b"\xed\xa0\x80",
    ]
    append_files(
        tmp_path,
        "charge_files",
        [{"file_id": 0, "file_name": "notes.txt", "file_bytes": b"x"}],
    )
    append_files(
        tmp_path,
        "snapshot_files",
        [
            {"file_id": n, "file_name": "f.csv", "file_bytes": c}
            for n, c in enumerate(contents)
        ],
    )
    assert sorted(
        rows(files.file_encoding_report(spark, str(tmp_path)).drop("source"))
    ) == [
        (0, "utf-8", 0, 0, 0),
        (1, "utf-8", 3, 3, 0),
        (2, "utf-8", 6, 2, 2),
        (3, "utf-8-bom", 5, 1, 1),
        (4, "latin-1", 3, 3, 3),
        (5, "latin-1", 4, 4, 4),
        (6, "latin-1", 3, 3, 3),
    ]


def test_character_counts_match_python(spark, small_dir):
    expected = [
        (
            source,
            file["file_id"],
            len(text := decode(file["file_bytes"])),
            sum(not char.isascii() for char in text),
        )
        for source in DIGIT_PREFIX_BY_SOURCE
        for file in read_file_rows(small_dir, source)
    ]
    assert_same_rows(
        files.file_encoding_report(spark, small_dir).drop("encoding", "byte_count"),
        expected,
    )


def test_header_names_match_python(spark, small_dir):
    expected = []
    for source, prefix in DIGIT_PREFIX_BY_SOURCE.items():
        for file in read_file_rows(small_dir, source):
            header, _ = parse_csv(file["file_bytes"])
            pairs = enumerate(
                zip(header, reference_column_names(header, prefix), strict=True), 1
            )
            expected += [
                (source, file["file_id"], position, *pair) for position, pair in pairs
            ]
    assert_same_rows(files.normalize_headers(spark, small_dir), expected)


def test_key_sets_match_python(spark, small_dir):
    counts = collections.Counter(
        (
            file["vintage"],
            file["file_name"],
            key,
            "General_Information" in file["file_name"],
        )
        for file in read_file_rows(small_dir, "snapshot_files")
        for key in _extract_key_column(file)[1]
    )
    assert_same_rows(
        files.extract_provider_keys(spark, small_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_file_profile_matches_python(spark, small_dir):
    expected = []
    for file in read_file_rows(small_dir, "snapshot_files"):
        (header, records), (key_column, keys) = parse_csv(
            file["file_bytes"]
        ), _extract_key_column(file)
        max_null_pct = max(
            (
                100 * column.count(None) / len(records)
                for column in zip(*records, strict=True)
            ),
            default=0.0,
        )
        metadata = (file["file_id"], file["vintage"], file["file_name"])
        expected.append(
            (
                *metadata,
                len(records),
                len(header),
                key_column,
                len(set(keys)),
                max_null_pct,
            )
        )
    assert_same_rows(
        files.profile_snapshot_files(spark, small_dir), expected, slack={7: 0.0501}
    )


def test_optional_outputs_are_written_skipped_and_overwritten(spark, tmp_path):
    rosters = {
        f"{V1}/{ROSTER.file_name}": b"Facility ID,Never\n1\n2\n",
        f"{V2}/{ROSTER.file_name}": b"Provider ID\n2.0\n000003\n3\n",
        f"{V3}/{ROSTER.file_name}": b"Provider ID,Facility_ID\n9,1\n9,2\n9,3\n9,N/A\n",
    }
    charges_dir = write_file_tree(
        tmp_path / "charges",
        {
            "z_2023.csv": b"Rndrng_Prvdr_CCN\n1\n",
            "a_2024.csv": b"Rndrng_Prvdr_CCN\n3\n4\n",
        },
    )
    out_dir = str(tmp_path / "out")

    outputs = profile_deliveries(
        spark, write_file_tree(tmp_path / "three", rosters), charges_dir, out_dir
    )
    assert_same_rows(
        outputs["file_profile"].select(
            "vintage", "key_column", "distinct_keys", "worst_null_pct"
        ),
        [
            (V1, "Facility ID", 2, 100.0),
            (V2, "Provider ID", 2, 0.0),
            (V3, "Facility_ID", 3, 25.0),
        ],
    )
    assert_same_rows(
        outputs["roster_churn"], [(V1, 2, None, None), (V2, 2, 1, 1), (V3, 3, 1, 0)]
    )
    assert rows(outputs["roster_stability"]) == [(3, 1, 3, 2)]
    assert rows(outputs["join_coverage"]) == [("2024", V3, 2, 3, 1, 50.0, 1, 2, True)]

    single_vintage_dir = write_file_tree(
        tmp_path / "one", {f"{V1}/{ROSTER.file_name}": b"Facility ID\n"}
    )
    outputs = profile_deliveries(
        spark, single_vintage_dir, str(tmp_path / "absent"), out_dir
    )
    assert list(outputs) == ["file_profile"]
    assert rows(outputs["file_profile"].select("row_count", "worst_null_pct")) == [
        (0, 0.0)
    ]
    assert spark.read.parquet(f"{out_dir}/join_coverage.parquet").isEmpty()

"""Tests for CSV loading. The malformed files and encoding edge cases are synthetic."""

import collections
import csv
import io
import random
import re

import pytest

from tests.support import (
    TABLE_BY_FILE_NAME,
    V1,
    V2,
    assert_same_rows,
    decode,
    reference_raw_records,
    parse_csv_dicts,
    rows,
    write_file_tree,
)
from wardlens.analyses.files import encoding_report, profile_files
from wardlens.jobs import load
from wardlens.queries import files
from wardlens.sources.deliveries import WHOLE_FILE_BYTES_KEY, open_delivery, open_texts
from wardlens.sources.raw import CHARGES, FOOTNOTES, ROSTER, SURVEY, read_raw
from wardlens.sources.stacking import scan_csv


@pytest.fixture(params=["spark", "small_blocks"], ids=["whole", "in_blocks"])
def reader(request):
    return request.getfixturevalue(request.param)


def _project_to_schema(records, table):
    return [
        [record.get(name.upper()) for name in table.schema.names]
        for record in records[table.name]
    ]


def test_snapshot_load_stores_every_value(spark, small_dir):
    columns, records = reference_raw_records(small_dir)
    column_values = collections.defaultdict(list)
    for table in TABLE_BY_FILE_NAME.values():
        for record in records[table]:
            for column in columns[table]:
                column_values[table, record["VINTAGE"], column].append(
                    record.get(column) or ""
                )
    expected = [
        (*key, len(values), sum(map(bool, values)), sum(map(len, values)))
        for key, values in column_values.items()
    ]
    assert_same_rows(files.load_snapshot_files(spark, small_dir), expected)


def test_charge_load_and_roster_union_preserve_records(spark, small_dir):
    _, records = reference_raw_records(small_dir)
    assert_same_rows(
        files.load_charge_files(spark, small_dir), _project_to_schema(records, CHARGES)
    )
    assert_same_rows(
        files.stack_roster_files(spark, small_dir), _project_to_schema(records, ROSTER)
    )


def test_load_audit_reports_row_and_column_counts(spark, tiny_dir):
    columns, records = reference_raw_records(tiny_dir)
    expected = [
        (table, len(records[table]), len(names)) for table, names in columns.items()
    ]
    assert_same_rows(
        files.load_audit(spark, tiny_dir),
        [*expected, ("TOTAL", sum(map(len, records.values())), None)],
    )


def test_nested_files_are_unioned_by_column_name(spark, tmp_path):
    input_dir = write_file_tree(
        tmp_path / "in box+1",
        {
            f"{V1}/{ROSTER.file_name}": 'Facility ID,City,Vintage\r\n010001,Zoé,own\r\n\r\n010002,"NA"'.encode(
                "latin-1"
            ),
            f"{V2}/7/{ROSTER.file_name}": '\ufeffCity/Town,Facility_ID\n"a ""b"",\nZoé",010003\n NA \n'.encode(),
            f"{V2}/8/{ROSTER.file_name}": b"Facility ID,30-Day Note\n",
            f"{V2}/{FOOTNOTES.file_name}": b"Footnote,Footnote Text",
            f"{V2}/Bed_Counts.csv": b"Beds\n1,2,3\n",
            f"{V2}/cover_letter.txt": b"",
            SURVEY.file_name: b"Facility ID\nin no vintage\n",
        },
    )
    loaded = load.load_snapshots(spark, input_dir, str(tmp_path / "raw"))

    assert_same_rows(
        loaded[ROSTER.name].select(
            "FACILITY_ID", "CITY", "CITY_TOWN", "C_30_DAY_NOTE", "VINTAGE"
        ),
        [
            ("010001", "Zoé", None, None, V1),
            ("010002", None, None, None, V1),
            ("010003", None, 'a "b",\nZoé', None, V2),
            (None, None, " NA ", None, V2),
        ],
    )
    assert_same_rows(
        load.audit_tables(spark, loaded),
        [(ROSTER.name, 4, 5), (FOOTNOTES.name, 0, 3), ("TOTAL", 4, None)],
    )
    assert spark.read.parquet(
        str(tmp_path / "raw" / f"{FOOTNOTES.name}.parquet")
    ).columns == ["FOOTNOTE", "FOOTNOTE_TEXT", "VINTAGE"]


def test_load_round_trips_arbitrary_text(reader, tmp_path):
    rng = random.Random(9)
    buffer = io.StringIO(newline="")
    alphabet = 'a ,""\n\r\t\\#é\U0001f3e5\0\ufeff\u2028\uffff'
    records = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(4000)
    ]
    csv.writer(buffer).writerows([["A", "B", "C"], *records[::2]])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records[1::2])
    content = (buffer.getvalue() + '5" pipe,a""b,c"').encode()

    loaded = load.load_charges(
        reader,
        write_file_tree(tmp_path / "in", {"c_2024.csv": content}),
        str(tmp_path / "raw"),
    )
    assert_same_rows(
        loaded[CHARGES.name].select("A", "B", "C"),
        [record.values() for record in parse_csv_dicts(content)],
    )


def test_scan_csv_reads_arbitrary_schemas_without_loading(spark, tmp_path):
    splits = open_delivery(
        spark,
        write_file_tree(
            tmp_path, {"a.csv": b"Beds,File Path\n007,x\n", "b/c.csv": b"Ward\nB\n"}
        ),
    )
    assert_same_rows(scan_csv(splits), [("007", None, "a.csv"), (None, "B", "b/c.csv")])
    assert rows(scan_csv(splits.filter("file_name = 'absent.csv'"))) == []


def test_wide_file_codegen_stays_under_jit_method_size_limit(spark, tmp_path, capsys):
    lines = [
        [f"C{i}" for i in range(30)],
        ["a", "NA", " "] * 10,
        ['"b,c"', '"NA"', "d"] * 9,
    ]
    content = "\n".join(map(",".join, lines)).encode()
    scanned = scan_csv(
        open_delivery(spark, write_file_tree(tmp_path, {"wide.csv": content})), keep=[]
    )
    assert_same_rows(scanned, [record.values() for record in parse_csv_dicts(content)])

    scanned.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_reload_leaves_no_stale_rows(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    header = b"Rndrng_Prvdr_CCN\n"
    load.load_charges(
        spark,
        write_file_tree(
            tmp_path / "first",
            {"c_2022.csv": header + b"1", "c_2023.csv": header + b"2"},
        ),
        raw_dir,
    )
    load.load_charges(
        spark,
        write_file_tree(tmp_path / "second", {"x_2023_rev2025.csv": header + b"3"}),
        raw_dir,
    )
    assert rows(
        read_raw(spark, raw_dir, CHARGES).select(CHARGES.key, "drg_cd", "release_year")
    ) == [("3", None, "2023")]


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("undated.csv", b"A\n", "undated.csv has no year"),
        ("c_2024.csv", b"", "c_2024.csv has no header"),
        ("c_2024.csv", b"\xef\xbb\xbf\r\n\n", "c_2024.csv has no header"),
        ("c_2024.csv", b"A,B\n1,2\n1,2,\n", "c_2024.csv has a record with more fields"),
        (
            "c_2024.csv",
            b'A,B,C\n1,2,"cut off',
            "c_2024.csv has a quote that is never closed",
        ),
        (
            "c_2024.csv",
            b'A,B\n"x""' + b"1,2\n" * 999,
            "c_2024.csv has a quote that is never closed",
        ),
        ("c_2024.csv", b'A,"B\n1,2\n', "c_2024.csv has a quote that is never closed"),
    ],
    ids=lambda value: ascii(value[:30]),
)
def test_invalid_file_fails_load_before_overwriting_data(
    reader, tmp_path, name, content, complaint
):
    existing_file = tmp_path / "raw" / f"{CHARGES.name}.parquet" / "earlier"
    write_file_tree(existing_file.parent, {existing_file.name: b"kept"})
    input_dir = write_file_tree(
        tmp_path / "in", {"good_2023.csv": b"A\n1\n", name: content}
    )
    with pytest.raises(Exception, match=complaint):
        load.load_charges(reader, input_dir, str(tmp_path / "raw"))
    assert existing_file.read_bytes() == b"kept"


def test_empty_delivery_loads_no_tables(spark, tmp_path):
    loaded = load.load_snapshots(
        spark, write_file_tree(tmp_path / "in", {}), str(tmp_path / "raw")
    )
    assert rows(load.audit_tables(spark, loaded)) == [("TOTAL", 0, None)]


def test_large_files_are_split_across_tasks_even_inside_quoted_fields(
    small_blocks, tmp_path
):
    rng, contents = random.Random(5), {}
    values = [
        "plain",
        "a,b",
        'say "x"',
        "two\nlines",
        "\n\n",
        "\r\n",
        "",
        "many\n" * 700,
    ]
    for name, encoding, line_end in [
        ("a_2022.csv", "utf-8-sig", "\r\n"),
        ("b_2023.csv", "latin-1", "\n"),
    ]:
        buffer = io.StringIO(newline="")
        records = [
            [str(i), *rng.choices(values, [30] * 7 + [2], k=2)] for i in range(200)
        ]
        csv.writer(buffer, lineterminator=line_end).writerows(
            [[], ["Id", "Left", "Right"], *records, ["last", "Zoé"]]
        )
        contents[name] = buffer.getvalue().encode(encoding)
    contents["small_2024.csv"] = b"Right,Id\nr,1\n"

    small_blocks.conf.set(WHOLE_FILE_BYTES_KEY, "15")
    splits = open_delivery(small_blocks, write_file_tree(tmp_path, contents))
    assert splits.count() > 10
    unioned = load.union_release_years(splits)[CHARGES.name].select(
        "ID", "LEFT", "RIGHT", "RELEASE_YEAR"
    )
    expected = [
        (record["ID"], record.get("LEFT"), record["RIGHT"], name[-8:-4])
        for name, content in contents.items()
        for record in parse_csv_dicts(content)
    ]
    assert_same_rows(unioned, expected)
    assert_same_rows(
        profile_files(splits).select("row_count", "column_count"),
        [(201, 3), (201, 3), (1, 2)],
    )


EDGE_CASE_FILES = {
    "carriage_returns.csv": b"A,B,C\r" + b'1,"two\nlines",3\r' * 200,
    "no_line_feed.csv": b"A,B,C\r" + b"1,2,3\r" * 400,
    "stray_quotes.csv": b"A,B,C\n" + b'5" a,"two\nlines",6" b\n5" pipe\n' * 100,
    "broken_header.csv": b"\n" * 2000 + b'A,"B' + b"\r\n" * 1000 + b'",C\r\n1,2,3\r\n',
    "quotes_at_line_starts.csv": b"A,B,C\n" + b'"\n","\n""\n",x\n' * 300,
    "mark.csv": "\ufeffA,B,C\né,\uffff,3".encode(),
    "mark_before_latin1.csv": b"\xef\xbb\xbfA,B,C\n" + b"1,2,3\n" * 400 + b"\xe9",
}


def test_whole_file_and_block_reads_give_same_rows_and_reports(reader, tmp_path):
    input_dir = write_file_tree(tmp_path, EDGE_CASE_FILES)
    splits = open_delivery(reader, input_dir)
    records = {name: parse_csv_dicts(data) for name, data in EDGE_CASE_FILES.items()}
    scanned = scan_csv(splits)
    assert set(scanned.columns) == {"A", "B", "C", "Ï_A", "file_path"}
    expected = [
        (*map(record.get, scanned.columns[:-1]), name)
        for name in records
        for record in records[name]
    ]
    assert_same_rows(scanned, expected)
    assert dict(rows(profile_files(splits).select("file_path", "row_count"))) == {
        n: len(r) for n, r in records.items()
    }
    encodings = {"mark.csv": "utf-8-bom", "mark_before_latin1.csv": "latin-1"}
    assert_same_rows(
        encoding_report(open_texts(reader, input_dir)).select(
            "file_path", "encoding", "byte_count", "char_count"
        ),
        [
            (name, encodings.get(name, "utf-8"), len(data), len(decode(data)))
            for name, data in EDGE_CASE_FILES.items()
        ],
    )

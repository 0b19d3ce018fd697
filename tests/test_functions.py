"""Tests for column expressions. All malformed input strings are synthetic."""

import csv
import datetime
import hashlib
import io
import itertools
import math
import random
import re

import pytest
from pyspark.sql.functions import col, explode, lit, transform

from tests.support import assert_same_rows, rows, reference_column_names
from wardlens.functions import csv_text
from wardlens.functions.arithmetic import div0, total_per_weight, weighted_mean
from wardlens.functions.casts import (
    snapshot_date,
    trim_text,
    try_date,
    try_double,
    try_long,
)
from wardlens.functions.headers import column_names
from wardlens.functions.keys import clean_key, normalize_key, surrogate_key
from wardlens.runtime import create_local_df

JULY_FIRST = datetime.date(2021, 7, 1)
INVALID_NUMBERS = [
    "Not Available",
    "",
    " ",
    "1,234",
    "$12.50",
    "1d",
    "1f",
    "NaN",
    "Infinity",
    "0x10",
    "\t5",
    "5\n",
    ".",
    "1e",
    "٣",
    None,
]

CAST_CASES = {
    trim_text: {"  a b ": "a b", "  ": "", "\ta\u00a0": "\ta\u00a0", None: None},
    try_double: {
        "1.5": 1.5,
        " -2 ": -2.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1.2E+04": 12000.0,
        "1e999": None,
        "1e-999": 0.0,
    }
    | dict.fromkeys(INVALID_NUMBERS),
    try_long: {
        "3.0": 3,
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        " +007 ": 7,
        "1.2E+04": 12000,
        "9007199254740993.4": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.5": None,
        "9223372036854775808": None,
        "1e999999999": None,
        "1e-999999999": 0,
        "0e99": 0,
    }
    | dict.fromkeys(INVALID_NUMBERS),
    try_date: dict.fromkeys(["2021-07-01", "07/01/2021", " 7/1/2021 "], JULY_FIRST)
    | dict.fromkeys(
        [
            "02/30/2021",
            "13/01/2021",
            "2021-7-1",
            "7/1/21",
            "2021",
            "2021-07-01 10:00",
            "Q3 2021",
            "",
            None,
        ]
    ),
    clean_key: {
        "10001": "010001",
        " 10001 ": "010001",
        "10001.0": "10001.",
        "1234567": "123456",
        " ": "000000",
        None: None,
    },
    normalize_key: {
        "10001": "010001",
        "\u00a010001.0\t": "010001",
        "1.0.0": "0001.0",
        "12 .0": "00012 ",
        "1234567": "1234567",
        "1a": "00001a",
        "\u3000": "000000",
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CAST_CASES, ids=lambda reader: reader.__name__)
def test_string_casts_and_key_normalization(spark, reader, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = create_local_df(
        session, [[text] for text in CAST_CASES[reader]], "text string"
    ).repartition(1)
    assert dict(rows(df.select("text", reader("text")))) == CAST_CASES[reader]


def test_numeric_casts_match_reference_grammar_on_short_strings(spark):
    texts = [
        "".join(characters)
        for length in range(1, 6)
        for characters in itertools.product("5.e+- ", repeat=length)
    ]
    expected = []
    for text in texts:
        number = (
            float(text)
            if re.fullmatch(r" *[+-]?(5+\.?5*|\.5+)(e[+-]?5+)? *", text)
            else math.inf
        )
        rounded = (
            int(math.copysign(abs(number) + 0.5, number))
            if abs(number) < 2**63
            else None
        )
        expected.append((text, number if math.isfinite(number) else None, rounded))
    df = create_local_df(spark, zip(texts), "text string").repartition(1)
    assert_same_rows(df.select("text", try_double("text"), try_long("text")), expected)


@pytest.mark.parametrize("label", ["2023-02-30", "2023-1-6", "latest", " 2023-01-06"])
def test_snapshot_date_raises_on_invalid_vintage(spark, label):
    with pytest.raises(Exception, match="is not a yyyy-MM-dd date"):
        create_local_df(spark, [[label]], "vintage string").select(
            snapshot_date("vintage")
        ).collect()


def test_div0_returns_zero_only_for_non_null_numerator(spark):
    operands_df = create_local_df(
        spark, [(6, 3), (6, 0), (None, 0), (6, None)], "a double, b double"
    )
    assert rows(operands_df.select(div0(col("a"), col("b")))) == [
        (2,),
        (0,),
        (None,),
        (None,),
    ]


def test_total_per_weight_and_weighted_mean_differ_in_null_handling(spark):
    amounts_df = create_local_df(
        spark, [(800, 10), (None, 10)], "value double, weight bigint"
    )
    assert rows(
        amounts_df.agg(
            total_per_weight("value", "weight"), weighted_mean("value", "weight")
        )
    ) == [(400, 800)]


def test_surrogate_key_distinguishes_null_positions(spark):
    df = create_local_df(
        spark, [("010001", "é"), ("a", None), (None, "a")], "x string, y string"
    )
    non_null_key, null_y_key, null_x_key = (
        key for (key,) in rows(df.select(surrogate_key("x", "y")))
    )
    assert non_null_key == hashlib.md5("010001-é".encode()).hexdigest()
    assert null_y_key != null_x_key


@pytest.mark.parametrize(
    ("header", "prefix", "expected"),
    [
        (
            ["City/Town", "30-day rate", "%%", " Région_(interne) "],
            "C_",
            ["CITY_TOWN", "C_30_DAY_RATE", "UNNAMED", "RÉGION_INTERNE"],
        ),
        (["30-day rate", "", ""], "", ["30_DAY_RATE", "UNNAMED", "UNNAMED_1"]),
        (["A B", "A/B", "a-b"], "", ["A_B", "A_B_1", "A_B_2"]),
        (["A", "A", "A_1", "A_2", "A"], "", ["A", "A_1", "A_1_1", "A_2", "A_3"]),
    ],
)
def test_column_names(spark, header, prefix, expected):
    assert rows(
        create_local_df(spark, [[header]], "h array<string>").select(
            column_names("h", prefix)
        )
    ) == [(expected,)]
    assert reference_column_names(header, prefix) == expected


def _parse_csv_texts(spark, texts):
    records_df = create_local_df(spark, enumerate(texts), "id int, text string").select(
        "id", explode(csv_text.split_records("text")).alias("record")
    )
    tables = [[] for _ in texts]
    for index, fields in rows(
        records_df.select(
            "id", transform(csv_text.split_fields("record"), csv_text.unquote)
        )
    ):
        tables[index].append(fields)
    return tables


def test_csv_parser_round_trips_python_csv_writer_output(spark):
    rng, tables, texts = random.Random(3), [], []
    for _ in range(300):
        table = [
            [
                "".join(rng.choices('a ,""\n\r\\#é\U0001f3e5\0 ', k=rng.randrange(5)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO(newline="")
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(table)
        tables.append(table)
        texts.append(buffer.getvalue().removesuffix(rng.choice(["", "\r\n"])))
    assert _parse_csv_texts(spark, texts) == tables


def test_quote_inside_unquoted_field_is_literal(spark):
    assert _parse_csv_texts(spark, ['5" pipe,a""b\nnext,"x\ny"']) == [
        [['5" pipe', 'a""b'], ["next", "x\ny"]]
    ]


def test_long_fields_and_files_do_not_cause_stack_overflow(spark):
    assert _parse_csv_texts(spark, ['"' + 'ab""' * 200_000 + '",c']) == [
        [['ab"' * 200_000, "c"]]
    ]
    df = create_local_df(spark, [['a,"b,c"\n' * 200_000]], "text string")
    assert rows(
        df.select(
            *[
                csv_text.records_are_well_formed("text", lit(num_fields))
                for num_fields in (1, 2)
            ]
        )
    ) == [(False, True)]

"""Union CSV files with different headers into one table of string columns, in a single scan and without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    format_string,
    from_csv,
    isnull,
    lit,
    posexplode,
    raise_error,
    size,
    split,
    transform,
    when,
)

from wardlens.functions.csv_text import (
    NULL_TOKENS,
    ends_inside_quotes,
    records_are_well_formed,
    split_fields,
    split_records,
    unquote,
)
from wardlens.functions.headers import column_names
from wardlens.runtime import built_once

MAX_COLUMNS = 10_000

# Without the second option, the parser treats a NUL inside quotes as an escape character.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_MISSING_HEADER_ERROR = "%s has no header"
_TOO_MANY_FIELDS_ERROR = "%s has a record with more fields than its header"
_UNCLOSED_QUOTE_ERROR = "%s has a quote that is never closed"


def _raise_file_error(message_template: str) -> Column:
    return raise_error(format_string(message_template, "file_path"))


@built_once
def _values(record: str) -> Column:
    return transform(split_fields(record), unquote)


@built_once
def header_fields() -> Column:
    """Return the unquoted fields of a split's header, or an empty array if the file has no header."""
    header = col("header")
    validated_fields = when(
        ends_inside_quotes(header), _raise_file_error(_UNCLOSED_QUOTE_ERROR)
    ).otherwise(_values("header"))
    return when(header == "", array()).otherwise(validated_fields)


@built_once
def header_names(digit_prefix: str = "") -> Column:
    """Return the column names derived from a split's header."""
    return column_names(header_fields(), digit_prefix)


def scan_records(splits: DataFrame, *keep: str) -> DataFrame:
    """Return one row per record, with the split columns in `keep` and the record's raw `fields`.

    Suitable for inspecting a few fields, since it needs no schema inference pass and does no unquoting. Records with
    fewer fields than the header are padded with empty strings. Extra fields or an unclosed quote fail the job.
    A split with no records yields one row with null `fields`.
    """
    body = col("body")
    fields = col("fields")
    missing_count = expr("width - array_size(fields)")
    validated_body = when(
        ends_inside_quotes(body), _raise_file_error(_UNCLOSED_QUOTE_ERROR)
    ).otherwise(body)
    padded_fields = (
        when(missing_count < 0, _raise_file_error(_TOO_MANY_FIELDS_ERROR))
        .when(missing_count > 0, concat(fields, array_repeat(lit(""), missing_count)))
        .otherwise(fields)
    )
    return (
        splits.withColumn("width", size(header_fields()))
        .withColumn("record", explode_outer(split_records(validated_body)))
        .withColumn("fields", split_fields("record"))
        .select(*keep, padded_fields.alias("fields"))
    )


def validate_and_infer_columns(
    splits: DataFrame, table: Column, digit_prefix: str = ""
) -> dict[str, list[str]]:
    """Infer each table's column names across all of its files, ordered by average header position.

    The same pass fails on a missing header, a record with too many fields or an unclosed quote, so a malformed
    delivery is rejected before any stored table is overwritten.
    """
    names = col("names")
    validated_names = (
        when(size(names) == 0, _raise_file_error(_MISSING_HEADER_ERROR))
        .when(records_are_well_formed("body", size(names)), names)
        .when(ends_inside_quotes(col("body")), _raise_file_error(_UNCLOSED_QUOTE_ERROR))
        .otherwise(_raise_file_error(_TOO_MANY_FIELDS_ERROR))
    )
    column_rows = (
        splits.withColumn("names", header_names(digit_prefix))
        .select(
            table.alias("table"), posexplode(validated_names).alias("position", "name")
        )
        .groupBy("table", "name")
        .agg(avg("position").alias("position"))
        .orderBy("position", "name")
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(column_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_COLUMNS} columns; some probably lack their header"
        )
    columns_by_table: dict[str, list[str]] = {}
    for row in column_rows:
        columns_by_table.setdefault(row["table"], []).append(row["name"])
    return columns_by_table


def union_csv_files(
    splits: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    digit_prefix: str = "",
) -> DataFrame:
    """Return one row per record with `columns` (from `validate_and_infer_columns`), then the split columns in `keep`.

    Values are matched to columns by header name. Null tokens and columns missing from a file become null. A column
    in `keep` overrides a CSV column with the same name.
    """
    data_columns = [name for name in columns if name not in map(str.upper, keep)]
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in data_columns
    )
    # Spark's parser is several times slower on records with fewer fields than the schema.
    padding = expr(f"repeat(',', {len(columns) + 1} - size(names))")
    schema = ", ".join(
        f"field_{position} string" for position in range(len(columns) + 1)
    )
    has_quotes = col("record").contains('"')
    # Spark's parser treats U+FFFF as end of input and would leak the remaining text into the next record.
    parser_input = when(
        has_quotes & ~col("record").contains("\uffff"), concat("record", "padding")
    )
    fields = (
        when(~has_quotes, split("record", ","))
        .when(isnull("parsed"), _values("record"))
        .otherwise(expr("array(parsed.*)"))
    )
    # Use transform, because a check per column makes the generated method too large for the JVM to compile.
    values = transform(fields, lambda field: when(~field.isin(*NULL_TOKENS), field))
    return (
        splits.withColumn("names", header_names(digit_prefix))
        .withColumns({"at": expr(f"array({positions})"), "padding": padding})
        .withColumn("record", explode(split_records("body")))
        .withColumn("parsed", from_csv(parser_input, schema, _CSV_OPTIONS))
        .select(values.alias("fields"), "at", *keep)
        .selectExpr(
            *[
                f"get(fields, get(at, {index})) AS `{name}`"
                for index, name in enumerate(data_columns)
            ],
            *keep,
        )
    )


def scan_csv(splits: DataFrame, keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """Parse a delivery's splits into one table of string columns. Use for files that do not belong to a raw table."""
    columns_by_table = validate_and_infer_columns(splits, lit("all"))
    return (
        union_csv_files(splits, columns_by_table["all"], keep)
        if columns_by_table
        else splits.select(*keep)
    )

"""Profiling of source files before loading: encodings, headers, keys and completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_position,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    transform,
    unix_date,
    unix_seconds,
    when,
)

from wardlens.functions.casts import try_date
from wardlens.functions.csv_text import parse_field, is_null_token
from wardlens.functions.keys import normalize_key
from wardlens.runtime import built_once
from wardlens.sources.raw import SNAPSHOT_TABLES
from wardlens.sources.stacking import header_fields, header_names, scan_records

# Known header names for the provider key column, in order of preference.
KEY_HEADERS = (
    "Facility ID",
    "Facility_ID",
    "Provider ID",
    "Provider_ID",
    "CMS Certification Number (CCN)",
    "Rndrng_Prvdr_CCN",
)
ROSTER_NAME_SUBSTRING = "General_Information"


def is_roster() -> Column:
    """Return a predicate that matches provider roster files."""
    return col("file_name").contains(ROSTER_NAME_SUBSTRING)


@built_once
def key_header() -> Column:
    """Return the header of a file's key column, or null if it has none."""
    return get(array_intersect(lit(list(KEY_HEADERS)), header_fields()), 0)


def _key_column_index() -> Column:
    return array_position(header_fields(), key_header()).cast("int") - 1


def delivery_completeness(files: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Count total and late files per vintage and raw table, setting `is_missing` where no file was delivered.

    The load silently skips a file type missing from a vintage, which leaves nulls in the mart for that domain.
    """
    delay_days = floor(unix_seconds("arrived_at") / 86_400) - unix_date(
        try_date("vintage")
    )
    snapshot_files_df = files.filter(isnotnull("vintage"))
    deliveries_df = snapshot_files_df.groupBy("vintage", "file_name").agg(
        count("*").alias("files"),
        count_if(delay_days > late_after_days).alias("late_files"),
        F.max(delay_days).alias("delay"),
    )
    file_name_by_table = create_map(
        *[
            lit(name)
            for table in SNAPSHOT_TABLES
            for name in (table.name, table.file_name)
        ]
    )
    filter_clause = "FILTER (WHERE file_name = expected_name)"
    return (
        deliveries_df.select(
            "*", explode(file_name_by_table).alias("table_name", "expected_name")
        )
        .groupBy("vintage", "table_name")
        .agg(
            expr(f"coalesce(sum(files) {filter_clause}, 0) AS file_count"),
            expr(f"coalesce(sum(late_files) {filter_clause}, 0) AS late_files"),
            expr(f"max(delay) {filter_clause} AS longest_delay_days"),
        )
        .withColumn("is_missing", col("file_count") == 0)
    )


def encoding_report(texts: DataFrame) -> DataFrame:
    """Report each file's encoding and its byte, character and non-ASCII character counts."""
    return texts.groupBy(
        "file_id", "file_path", "encoding", col("length").alias("byte_count")
    ).agg(
        F.sum(length("text")).alias("char_count"),
        F.sum(length(regexp_replace("text", r"\p{ASCII}++", ""))).alias(
            "non_ascii_count"
        ),
    )


def header_map(pieces: DataFrame, digit_prefix: str = "") -> DataFrame:
    """Map each file's raw headers to their 1-based positions and normalized column names."""
    header_pairs = arrays_zip(
        header_fields().alias("raw_header"),
        header_names(digit_prefix).alias("column_name"),
    )
    headers_df = pieces.filter("is_first").select(
        "file_id", "file_path", posexplode(header_pairs)
    )
    return headers_df.selectExpr(
        "file_id", "file_path", "pos + 1L AS position", "col.*"
    )


def extract_provider_keys(pieces: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract `provider_key` from every record of the files that have one of the `KEY_HEADERS`.

    A file with a key column but no records yields a null key, so that empty snapshots are still counted.
    """
    # Drop files without a key column using explode; a filter would be pushed down and decode every file twice.
    keyed_df = pieces.withColumn(
        "key_at", explode(array_compact(array(_key_column_index())))
    )
    return (
        scan_records(keyed_df, "key_at", *passthrough_cols)
        .withColumn("field", get("fields", "key_at"))
        .withColumn("value", parse_field(col("field")))
        .select(*passthrough_cols, normalize_key("value").alias("provider_key"))
    )


def provider_key_sets(pieces: DataFrame) -> DataFrame:
    """Count records per vintage, file name and provider key."""
    # Drop null keys by their zero count; a null filter would be pushed down and parse every file twice.
    return (
        extract_provider_keys(pieces, "vintage", "file_name")
        .groupBy("vintage", "file_name", "provider_key")
        .agg(
            is_roster().alias("is_roster"), count("provider_key").alias("record_count")
        )
        .filter("record_count > 0")
    )


def profile_files(pieces: DataFrame) -> DataFrame:
    """Report each file's row and column counts, key column, distinct keys and highest column null percentage.

    Files are profiled individually because a renamed column would appear entirely null after a union.
    """
    file_cols = ["file_id", "vintage", "file_name", "file_path", "width", "key_column"]
    keyed_df = pieces.withColumns(
        {"key_at": _key_column_index(), "key_column": key_header()}
    )
    null_positions = array_compact(
        transform(
            "fields", lambda field, position: when(is_null_token(field), position)
        )
    )
    # Explode each record into one row per null field, plus a null-position row used to count records and keys.
    exploded_positions = explode_outer(concat(array(lit(None)), null_positions)).alias(
        "position"
    )
    raw_key = when(isnull("position"), parse_field(col("field")))
    return (
        scan_records(keyed_df, *file_cols, "key_at")
        .select(
            *file_cols,
            get("fields", "key_at").alias("field"),
            isnotnull("fields").alias("is_record"),
            exploded_positions,
        )
        .groupBy(*file_cols, "position", normalize_key(raw_key).alias("key"))
        .agg(count_if("is_record").alias("records"))
        .groupBy(file_cols)
        .agg(
            expr("sum(records) FILTER (WHERE position IS NULL) AS row_count"),
            expr("max(records) FILTER (WHERE position IS NOT NULL) AS most_nulls"),
            count("key").alias("distinct_keys"),
        )
        .selectExpr(
            "file_id",
            "vintage",
            "file_name",
            "row_count",
            "bigint(width) AS column_count",
            "key_column",
            "distinct_keys",
            "coalesce(round(try_divide(100D * most_nulls, row_count), 1), 0) AS worst_null_pct",
            "file_path",
        )
    )

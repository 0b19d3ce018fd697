"""Column profiling per snapshot. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from wardlens.functions.quoting import identifier, sql_literal
from wardlens.operators.conform import PARSERS_BY_TYPE, read_column


def count_non_null_values(df: DataFrame, label: str) -> DataFrame:
    """Count rows (`row_count`) and non-null values (`filled_count`) per `label` and `column_name`.

    `least_filled` is the minimum non-null count across all columns for that label.
    """
    count_exprs = ", ".join(
        f"{sql_literal(name)}, count({identifier(name)})"
        for name in df.columns
        if name != label
    )
    return (
        df.groupBy(col(label).alias("label"))
        .agg(count("*").alias("row_count"), expr(f"map({count_exprs}) AS filled"))
        .selectExpr(
            "label",
            "explode(filled) AS (column_name, filled_count)",
            "row_count",
            "array_min(map_values(filled)) AS least_filled",
        )
    )


def profile_text_volume(df: DataFrame, label: str) -> DataFrame:
    """Compute `row_count`, `filled_count` and `char_count` per label and `column_name`, including the label column."""
    volume_exprs = ", ".join(
        f"""struct({sql_literal(name)} AS column_name, count(*) AS row_count, count({identifier(name)}) AS filled_count,
                   coalesce(sum(length({identifier(name)})), 0) AS char_count)"""
        for name in df.columns
    )
    return (
        df.groupBy(label)
        .agg(expr(f"array({volume_exprs}) AS volumes"))
        .select(label, inline("volumes"))
    )


def null_profile(df: DataFrame, label: str) -> DataFrame:
    """Compute null counts and percentages per snapshot and column. `is_worst` flags the columns with the most nulls."""
    return count_non_null_values(df, label).selectExpr(
        "label",
        "column_name",
        "row_count",
        "row_count - filled_count AS null_count",
        "100D * (row_count - filled_count) / row_count AS null_pct",
        "filled_count = least_filled AS is_worst",
    )


def detect_column_drift(counts_df: DataFrame, table: str) -> DataFrame:
    """Find columns that are populated in some snapshots but not all.

    `counts_df` is the union of the `count_non_null_values` results for each table.
    """
    populated_filter = "FILTER (WHERE filled_count > 0)"
    return (
        counts_df.groupBy(table, "column_name")
        .agg(
            expr(f"count(*) {populated_filter} AS populated_labels"),
            count("*").alias("total_labels"),
            expr(f"min(label) {populated_filter} AS first_label"),
            expr(f"max(label) {populated_filter} AS last_label"),
            F.sum("filled_count").alias("filled_rows"),
        )
        .filter("populated_labels BETWEEN 1 AND total_labels - 1")
    )


def detect_definition_drift(
    lookup_df: DataFrame, code: str, text: str, label: str
) -> DataFrame:
    """Find codes with multiple definitions, and return each definition's first label, last label and label count."""
    definitions_df = (
        lookup_df.filter(isnotnull(text))
        .groupBy(code, text)
        .agg(
            F.min(label).alias(f"first_{label}"),
            F.max(label).alias(f"last_{label}"),
            count_distinct(label).alias(f"{label}_count"),
        )
    )
    return definitions_df.withColumn(
        "definitions", count("*").over(Window.partitionBy(code))
    ).filter("definitions > 1")


def summarize_duplicate_keys(
    df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Count distinct keys, keys with only exact duplicates, keys with conflicting rows, and surplus rows per `label`."""
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return (
        df.select(
            *keys, col(label).cast("string").alias("label"), row_hash.alias("content")
        )
        .groupBy(*keys, "label")
        .agg(
            count("*").alias("filings"), expr("min(content) != max(content) AS differ")
        )
        .groupBy("label")
        .agg(
            count("*").alias("distinct_keys"),
            expr("count_if(filings > 1 AND NOT differ) AS copied_keys"),
            count_if("differ").alias("conflicting_keys"),
            expr("sum(filings - 1) AS surplus_rows"),
        )
    )


def find_cast_failures(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Return the `column_name` and `raw_value` of every non-null value that its type's lenient parser casts to null."""
    failed_values = [
        when(read_column(PARSERS_BY_TYPE[data_type], name).isNull(), col(name)).alias(
            name
        )
        for name, data_type in column_types.items()
    ]
    stack_args = ", ".join(
        f"{sql_literal(name)}, {identifier(name)}" for name in column_types
    )
    return (
        df.select(failed_values)
        .selectExpr(
            f"stack({len(column_types)}, {stack_args}) AS (column_name, raw_value)"
        )
        .filter("raw_value IS NOT NULL")
    )

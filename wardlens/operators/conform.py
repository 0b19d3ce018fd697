"""Conform string-typed tables with differing columns to a common typed schema."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from wardlens.functions.casts import trim_text, try_date, try_double, try_long
from wardlens.runtime import built_once

ColumnParser = Callable[[str], Column]

PARSERS_BY_TYPE: dict[str, ColumnParser] = {
    "string": trim_text,
    "double": try_double,
    "bigint": try_long,
    "date": try_date,
}


@built_once
def read_column(reader: ColumnParser, source: str, name: str | None = None) -> Column:
    """Parse the `source` column with `reader` and alias it to `name`, which defaults to the source name."""
    return reader(source).alias(name or source)


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows in which any key is null. Rows with blank keys are kept."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def is_positive_count(column: str) -> Column:
    """Return a non-null predicate that is true where the string parses as a positive integer."""
    return coalesce(read_column(try_long, column) > 0, lit(False))


def filter_positive_counts(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose count is zero, negative, null or unparseable."""
    return df.filter(is_positive_count(column))


def coalesce_column_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Set each target column to its first non-null alias. Aliases missing from `df` are skipped."""
    existing_columns = {name.lower() for name in df.columns}
    null_string = lit(None).cast("string")
    return df.withColumns(
        {
            target: coalesce(
                *[name for name in names if name.lower() in existing_columns],
                null_string,
            )
            for target, names in aliases.items()
        }
    )


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    *,
    sources: Mapping[str, str] | None = None,
    readers: Mapping[str, ColumnParser] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project a string-typed table onto `schema`, a mapping of column name to data type.

    Each column is read from the source column of the same name, unless overridden in `sources`, and parsed
    with the lenient parser for its type, unless overridden in `readers`. Columns in `constants` become
    literals, and columns whose source is missing become typed nulls.
    """
    sources, readers, constants = sources or {}, readers or {}, constants or {}
    existing_columns = {name.lower() for name in df.columns}

    def build_column(name: str, dtype: str) -> Column:
        source = sources.get(name, name)
        if name in constants or source.lower() not in existing_columns:
            return lit(constants.get(name)).cast(dtype).alias(name)
        return read_column(readers.get(name) or PARSERS_BY_TYPE[dtype], source, name)

    return df.select([build_column(name, dtype) for name, dtype in schema.items()])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping first-seen column order and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_column(
    dfs: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )

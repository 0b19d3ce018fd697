"""Declarative data quality checks. Each check returns its violations as a DataFrame, and a report counts them."""

from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from wardlens.functions.keys import concat_key_columns, surrogate_key
from wardlens.operators.conform import union_by_name
from wardlens.operators.joins import lookup_join
from wardlens.runtime import create_local_df, map_concurrently

PASS, WARN, ERROR = "pass", "warn", "error"

REPORT_SCHEMA = "model string, check_type string, column_name string, severity string, failures bigint, status string"
VIOLATIONS_SCHEMA = (
    "model string, check_type string, column_name string, violation string"
)

Tables = Mapping[str, DataFrame]


def count_values(df: DataFrame, *columns: str) -> DataFrame:
    """Count the `occurrences` of each combination of values. Nulls are treated as equal."""
    return df.groupBy(*columns).agg(F.count("*").alias("occurrences"))


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on one model. Failures with severity 'warn' are reported but do not fail the build."""

    check_type: ClassVar[str]
    model: str
    severity: str = field(default=ERROR, kw_only=True)

    @property
    @abstractmethod
    def column_name(self) -> str:
        """The checked column or columns, as shown in the report."""

    @property
    def needs(self) -> set[str]:
        """The names of the models that the check depends on."""
        return {self.model}

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    def count_failures(self, tables: Tables) -> int:
        """Return the number of violations."""
        return self.violations(tables).count()


@dataclass(frozen=True)
class ColumnCheck(Check):
    """Base class for a check on a single column."""

    column: str

    @property
    def column_name(self) -> str:
        return self.column


@dataclass(frozen=True)
class RowCheck(ColumnCheck):
    """Base class for a check that evaluates each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.model].filter(self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Fails for each row where the column is null."""

    check_type = "not_null"

    def fails(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Fails for each row outside the inclusive bounds. Nulls and rows that do not match `where` pass."""

    check_type = "accepted_range"
    low: float
    high: float
    where: str = "true"

    def fails(self) -> Column:
        return expr(self.where) & ~col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck):
    """Fails once for each distinct value that is not in `values`. Nulls pass."""

    check_type = "accepted_values"
    values: tuple

    def accepts(self) -> Column:
        return col(self.column).isin(*self.values)

    def fails(self) -> Column:
        """Return a predicate that is true for rows whose value is not accepted."""
        return ~self.accepts()

    def violations(self, tables: Tables) -> DataFrame:
        return count_values(tables[self.model].filter(self.fails()), self.column)


class UniqueKeyCheck:
    """Mixin for checks that detect duplicate values in their `columns`."""

    def repeats(self) -> Column:
        """Return a predicate that selects the duplicate keys in the output of `count_values`."""
        return col("occurrences") > 1

    def violations(self, tables: Tables) -> DataFrame:
        return count_values(tables[self.model], *self.columns).filter(self.repeats())

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group the model's rows by key."""
        return df.groupBy(*self.columns)

    def counts_from_groups(self, checks: Sequence[Check]) -> dict[Check, Column]:
        """Map each check computable from the key groups to its failure count aggregate (null if inconclusive)."""
        return {self: count_if(self.repeats())}


@dataclass(frozen=True)
class Unique(UniqueKeyCheck, ColumnCheck):
    """Fails once for each duplicated non-null value."""

    check_type = "unique"

    @property
    def columns(self) -> tuple[str]:
        return (self.column,)

    def repeats(self) -> Column:
        return super().repeats() & isnotnull(self.column)


@dataclass(frozen=True)
class UniqueSurrogateKey(Unique):
    """A `Unique` check for a column expected to contain the `surrogate_key` of `parts`.

    Hashes do not compress in a shuffle, so duplicates are counted on the hash input, assuming no MD5 collisions.
    Falls back to counting the column itself if any row has a null part or a key that differs from the expected hash.
    """

    parts: tuple[str, ...]

    def grouped(self, df: DataFrame) -> GroupedData:
        is_valid = col(self.column) == surrogate_key(*self.parts)
        for part in self.parts:
            is_valid &= isnotnull(part)
        return df.withColumn(
            "_key_text", when(is_valid, concat_key_columns(*self.parts))
        ).groupBy("_key_text")

    def counts_from_groups(self, checks: Sequence[Check]) -> dict[Check, Column]:
        all_valid = F.count("_key_text") == F.count("*")
        # Valid rows have a non-null key and non-null parts, so these NotNull checks need no per-key null counts.
        not_null_checks = [
            c
            for c in checks
            if isinstance(c, NotNull) and c.column in (self.column, *self.parts)
        ]
        failures = dict.fromkeys(not_null_checks, 0) | {
            self: count_if(col("occurrences") > 1)
        }
        return {check: when(all_valid, count) for check, count in failures.items()}


@dataclass(frozen=True)
class UniqueCombination(UniqueKeyCheck, Check):
    """Fails once for each duplicated combination of values. Nulls are treated as equal."""

    check_type = "unique_combination"
    columns: tuple[str, ...]

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class Relationship(ColumnCheck):
    """Fails for each row whose non-null foreign key is missing from the parent model."""

    check_type = "relationships"
    parent: str
    parent_column: str

    @property
    def needs(self) -> set[str]:
        return {self.model, self.parent}

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        return lookup_join(
            tables[self.model].filter(isnotnull(self.column)),
            parent_keys,
            [self.column],
            "anti",
        )

    def count_failures(self, tables: Tables) -> int:
        # Rows with the same value pass or fail together, so pre-aggregate and look up each distinct value once.
        tables_with_counts = ChainMap(
            {"_values": count_values(tables[self.model], self.column)}, tables
        )
        orphans = replace(self, model="_values").violations(tables_with_counts)
        return orphans.agg(F.sum("occurrences")).collect()[0][0] or 0


class CheckResult(NamedTuple):
    """The result of running a check."""

    check: Check
    rows_checked: int
    failures: int

    @property
    def status(self) -> str:
        return self.check.severity if self.failures else PASS


def _count_failures_in_one_pass(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[int, dict[Check, int]]:
    """Return a model's row count and the failure counts of the checks that can be evaluated in a single pass."""
    key_check = next(
        (check for check in checks if isinstance(check, UniqueKeyCheck)), None
    )
    key_aggs = key_check.counts_from_groups(checks) if key_check else {}
    row_checks = [
        check
        for check in checks
        if isinstance(check, RowCheck | AcceptedValues) and check not in key_aggs
    ]
    counts = {"occurrences": F.count("*")} | {
        f"_failed{i}": count_if(c.fails()) for i, c in enumerate(row_checks)
    }
    grouped = key_check.grouped(df) if key_check else df.groupBy()
    group_counts = grouped.agg(*[count.alias(name) for name, count in counts.items()])
    totals = [coalesce(F.sum(name), lit(0)) for name in counts]
    row_count, *failures = group_counts.agg(*totals, *key_aggs.values()).collect()[0]
    by_check = {
        check: n
        for check, n in zip([*row_checks, *key_aggs], failures, strict=True)
        if n is not None
    }
    # AcceptedValues counts distinct values rather than rows, so it needs a separate pass if any row fails.
    return row_count, {
        check: n
        for check, n in by_check.items()
        if not (n and isinstance(check, AcceptedValues))
    }


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> list[CheckResult]:
    """Count the failures of every check. A failing check does not stop the others.

    Row, null, range and uniqueness counts come from a single pass over each model, grouped by its key.
    The passes run concurrently.
    """

    def evaluate(target: str | Check) -> tuple[int, dict[Check, int]] | int:
        if isinstance(target, Check):
            return target.count_failures(tables)
        return _count_failures_in_one_pass(
            tables[target], [check for check in checks if check.model == target]
        )

    # Models built last have the longest job chains, so submit them first.
    models = list(reversed(dict.fromkeys(check.model for check in checks)))
    counts = map_concurrently(
        spark, evaluate, [*[check for check in checks if len(check.needs) > 1], *models]
    )
    failures = ChainMap(counts, *[counts[model][1] for model in models])
    failures.update(
        map_concurrently(
            spark, evaluate, [check for check in checks if check not in failures]
        )
    )
    return [
        CheckResult(check, counts[check.model][0], failures[check]) for check in checks
    ]


def get_overall_status(results: Iterable[CheckResult]) -> str:
    """Return the most severe status among the results."""
    return max(
        (result.status for result in results),
        key=[PASS, WARN, ERROR].index,
        default=PASS,
    )


def build_quality_report(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Build a report with one row per check, including its failure count and status."""
    rows = [
        (
            r.check.model,
            r.check.check_type,
            r.check.column_name,
            r.check.severity,
            r.failures,
            r.status,
        )
        for r in results
    ]
    return create_local_df(spark, rows, REPORT_SCHEMA)


def union_violations(
    spark: SparkSession, tables: Tables, results: Iterable[CheckResult]
) -> DataFrame:
    """Union the violations of all failed checks, serializing each violation as a JSON object."""
    violation_dfs = [
        check.violations(tables).select(
            lit(check.model).alias("model"),
            lit(check.check_type).alias("check_type"),
            lit(check.column_name).alias("column_name"),
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("violation"),
        )
        for check, _, failures in results
        if failures
    ]
    return union_by_name(
        [create_local_df(spark, [], VIOLATIONS_SCHEMA), *violation_dfs]
    )

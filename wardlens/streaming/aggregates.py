"""Streaming aggregates. Spark's state store holds the totals, and each micro-batch upserts only the changed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from wardlens.plans.intermediate import int_provider_costs
from wardlens.plans.marts import survey_headline_aggregates
from wardlens.plans.staging import stg_hcahps, stg_inpatient_charges
from wardlens.sources.raw import CHARGES, SURVEY, RawTable, create_empty_raw
from wardlens.sources.upserts import UpsertTable
from wardlens.streaming.base import DEFAULT_STREAM_OPTIONS, Pace, read_raw_stream, start


@dataclass(frozen=True)
class RunningAggregate:
    """An incrementally maintained aggregate of one raw table, stored with one row per combination of `keys`."""

    name: str
    source: RawTable
    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]

    def table(self, spark: SparkSession, out_dir: str) -> UpsertTable:
        """Return the table that stores the aggregate."""
        schema = self.aggregate(
            create_empty_raw(spark, self.source)
        ).schema.toNullable()
        return UpsertTable(spark, f"{out_dir}/{self.name}", schema, self.keys)

    def start(
        self,
        spark: SparkSession,
        raw_dir: str,
        out_dir: str,
        pace: Pace = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        """Start or resume the stream. The batch ID is used as the table version, so replaying a batch is idempotent."""
        changes = self.aggregate(read_raw_stream(spark, raw_dir, self.source, pace))
        writer = changes.writeStream.outputMode("update").foreachBatch(
            self.table(spark, out_dir).upsert
        )
        return start(writer, out_dir, self.name, pace)


def running_costs(raw_charges: DataFrame) -> DataFrame:
    """Aggregate costs by provider and year. The state holds each key's totals and its set of diagnosis groups."""
    return int_provider_costs(stg_inpatient_charges(raw_charges))


def running_survey_pivot(raw_survey: DataFrame) -> DataFrame:
    """Pivot the headline survey values by provider and vintage, including the source row count."""
    row_count = count("*").alias("rows_seen")
    return (
        stg_hcahps(raw_survey)
        .groupBy("provider_ccn", "vintage")
        .agg(row_count, *survey_headline_aggregates())
    )


PROVIDER_COSTS = RunningAggregate(
    "provider_costs", CHARGES, running_costs, ("provider_ccn", "release_year")
)
SURVEY_PIVOT = RunningAggregate(
    "survey_pivot", SURVEY, running_survey_pivot, ("provider_ccn", "vintage")
)

"""Incrementally maintain the provider dimension from roster rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlens.operators.joins import lookup_join
from wardlens.operators.snapshots import get_first_seen_dates
from wardlens.plans.marts import build_provider_dimension
from wardlens.plans.staging import stg_provider
from wardlens.plans.warehouse import infer_model_schema
from wardlens.runtime import checkpoint_df
from wardlens.sources.raw import ROSTER
from wardlens.sources.upserts import UpsertTable
from wardlens.streaming.base import DEFAULT_STREAM_OPTIONS, Pace, read_raw_stream, start

PROVIDER_KEY = "provider_ccn"


def dimension_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the provider dimension table. A provider listed twice has two rows, which an upsert replaces together."""
    return UpsertTable(
        spark,
        f"{out_dir}/dim_provider",
        infer_model_schema(spark, "dim_provider"),
        [PROVIDER_KEY],
    )


def first_seen_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the table of first-seen dates for all providers, retained in case one leaves the roster and returns."""
    schema = StructType.fromDDL(f"{PROVIDER_KEY} string, first_seen_date date")
    return UpsertTable(spark, f"{out_dir}/provider_first_seen", schema, [PROVIDER_KEY])


def merge_roster_rows(
    batch_df: DataFrame, version: int, dimension: UpsertTable, first_seen: UpsertTable
) -> None:
    """Merge a micro-batch of staged roster rows into the dimension and first-seen tables.

    Both tables are read as they were before `version`, so retrying a batch is idempotent.
    """
    (latest_batch_vintage,) = batch_df.agg(F.max("vintage_date")).collect()[0]
    if latest_batch_vintage is None:
        return

    existing_dates = first_seen.read(before=version).withColumnRenamed(
        "first_seen_date", "known_since"
    )
    first_seen_dates = checkpoint_df(
        get_first_seen_dates(batch_df, PROVIDER_KEY, "vintage_date")
        .join(existing_dates, PROVIDER_KEY, "left")
        .select(
            PROVIDER_KEY,
            least("first_seen_date", "known_since").alias("first_seen_date"),
        )
    )
    first_seen.upsert(first_seen_dates, version)

    existing_rows = dimension.read(before=version)
    current_vintage = next(
        (row.current_as_of for row in existing_rows.select("current_as_of").take(1)),
        None,
    )
    if current_vintage is None or latest_batch_vintage > current_vintage:
        # This batch holds every row received so far for the new vintage, and they supersede all older rows.
        dimension.replace(
            build_provider_dimension(
                batch_df.filter(col("vintage_date") == latest_batch_vintage),
                first_seen_dates,
            ),
            version,
        )
    else:
        updated_rows = lookup_join(
            existing_rows.drop("first_seen_date"), first_seen_dates, [PROVIDER_KEY]
        )
        new_rows = build_provider_dimension(
            batch_df.filter(col("vintage_date") == current_vintage), first_seen_dates
        )
        dimension.upsert(new_rows.unionByName(updated_rows), version)


def start_dimension_stream(
    spark: SparkSession, raw_dir: str, out_dir: str, pace: Pace = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Stream the raw roster into the provider dimension table, which is up to date after every micro-batch."""
    dimension = dimension_table(spark, out_dir)
    first_seen = first_seen_table(spark, out_dir)
    writer = stg_provider(
        read_raw_stream(spark, raw_dir, ROSTER, pace)
    ).writeStream.foreachBatch(
        lambda batch_df, batch_id: merge_roster_rows(
            batch_df, batch_id, dimension, first_seen
        )
    )
    return start(writer, out_dir, "dim_provider", pace)

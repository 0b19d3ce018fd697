"""Incrementally refresh the stored fact table by adding or replacing individual vintages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

from wardlens.functions.casts import snapshot_date
from wardlens.operators.conform import union_by_name
from wardlens.operators.snapshots import list_labels
from wardlens.plans.warehouse import MODELS, Warehouse
from wardlens.runtime import run_concurrently, create_local_df
from wardlens.sources.raw import MEASURE_TABLES
from wardlens.sources.storage import read_table, overwrite_partitions, table_path

FACT_MODEL = MODELS["fct_quality"]


def refresh_facts(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Overwrite the fact partition of each vintage in the delivered raw tables, and return the full table.

    Other partitions are neither read nor written. The load is idempotent, including when it is rerun after an
    interruption.
    """
    facts_df = warehouse[FACT_MODEL.name]
    spark = facts_df.sparkSession
    path = table_path(out_dir, FACT_MODEL.name)
    (partition_col,) = FACT_MODEL.partition_by
    _, empty_vintage_dates = run_concurrently(
        spark,
        lambda: overwrite_partitions(facts_df, path, [partition_col]),
        lambda: _find_vintages_without_facts(warehouse),
    )
    for date in empty_vintage_dates:
        create_local_df(spark, [], facts_df.drop(partition_col).schema).write.parquet(
            f"{path}/{partition_col}={date}", "overwrite"
        )
    return read_table(spark, path, facts_df.schema)


def _find_vintages_without_facts(warehouse: Warehouse) -> list:
    """Return the dates of delivered vintages where every row has a null key, which a partition overwrite would miss."""
    key_flags_df = union_by_name(
        warehouse[table.name].selectExpr(
            "vintage",
            f"{table.key} IS NOT NULL AND {table.measure} IS NOT NULL AS keyed",
        )
        for table in MEASURE_TABLES
    )
    empty_vintages_df = (
        key_flags_df.groupBy("vintage")
        .agg(bool_or("keyed").alias("keyed"))
        .filter("NOT keyed")
    )
    return list_labels(
        empty_vintages_df.select(snapshot_date("vintage").alias("date")), "date"
    )

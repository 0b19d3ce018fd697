"""Queries on provider history and roster changes."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.analyses import roster
from wardlens.jobs.history import update_history
from wardlens.plans.warehouse import Warehouse
from wardlens.queries.models import int_provider_costs, stg_provider
from wardlens.runtime import new_scratch_path


def provider_history_scd2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each vintage into the SCD Type 2 provider history table and return one row per version."""
    return update_history(
        stg_provider(spark, data_dir), out_dir or new_scratch_path(spark, "history")
    )


def roster_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider additions, removals and attribute changes between consecutive rosters."""
    return roster.roster_change_feed(stg_provider(spark, data_dir))


def fact_provider_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each quality fact to its provider's latest attributes known at that time."""
    warehouse = Warehouse.open(spark, data_dir)
    return roster.facts_with_provider_as_of(
        warehouse["fct_quality"], warehouse["stg_provider"]
    )


def unmatched_charge_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing providers missing from the mart, distinguishing closures from keys never seen in a roster."""
    return roster.unmatched_charge_providers(
        int_provider_costs(spark, data_dir), stg_provider(spark, data_dir)
    )


def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provider keys into connected components linked by shared addresses and phone numbers."""
    return roster.facility_identity_groups(stg_provider(spark, data_dir))

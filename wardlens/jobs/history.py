"""Maintain the SCD Type 2 history of the provider dimension, one vintage at a time."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlens.analyses.roster import TRACKED_COLUMNS, deduplicate_roster
from wardlens.functions.casts import snapshot_date
from wardlens.operators.history import compute_scd2_changes
from wardlens.operators.snapshots import list_labels
from wardlens.plans.staging import PROVIDER_SCHEMA
from wardlens.sources.upserts import NO_PARENT, UpsertTable

HISTORY_SCHEMA = ", ".join(
    [
        "provider_ccn string, valid_from date, valid_to date, is_current boolean",
        *[f"{name} {PROVIDER_SCHEMA[name]}" for name in TRACKED_COLUMNS],
    ]
)


def history_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the history table, with one row per provider and validity period of unchanged attributes."""
    schema = StructType.fromDDL(HISTORY_SCHEMA)
    return UpsertTable(
        spark, f"{out_dir}/provider_history", schema, ["provider_ccn", "valid_from"]
    )


def _date_to_version(date: datetime.date) -> int:
    return int(f"{date:%Y%m%d}")


def merge_vintage(
    history: UpsertTable, roster_df: DataFrame, date: datetime.date
) -> None:
    """Upsert one vintage of the staged roster. It is compared with the preceding version, so reruns are idempotent."""
    snapshot_df = deduplicate_roster(
        roster_df.filter(col("vintage") == date.isoformat())
    )
    previous_df = history.read(before=_date_to_version(date))
    history.upsert(
        compute_scd2_changes(
            previous_df, snapshot_df, "provider_ccn", TRACKED_COLUMNS, date
        ),
        _date_to_version(date),
    )


def update_history(
    roster_df: DataFrame, out_dir: str, redo_from: datetime.date | None = None
) -> DataFrame:
    """Merge the vintages missing from the history table and return the updated history.

    Vintages after a late-arriving one are reprocessed, as are those from `redo_from` onward (to apply a correction).
    """
    history = history_table(roster_df.sparkSession, out_dir)
    dates = list_labels(
        roster_df.select("vintage")
        .distinct()
        .select(snapshot_date("vintage").alias("date")),
        "date",
    )
    dates_by_version = {_date_to_version(date): date for date in dates}
    commits = history.commits()

    pending_versions, parent_id = [], NO_PARENT
    for version in sorted(dates_by_version.keys() | commits.keys()):
        commit = commits.get(version)
        # A commit whose parent is not the preceding commit was left stale by an interrupted run.
        is_outdated = commit is None or commit.parent != parent_id
        if (
            pending_versions
            or is_outdated
            or (redo_from is not None and version >= _date_to_version(redo_from))
        ):
            pending_versions.append(version)
        else:
            parent_id = commit.id

    if missing_versions := [
        version for version in pending_versions if version not in dates_by_version
    ]:
        raise ValueError(
            f"The vintages {missing_versions} must be merged again, but the roster does not hold them"
        )
    for version in pending_versions:
        merge_vintage(history, roster_df, dates_by_version[version])
    return history.read()

"""A versioned Parquet table with idempotent upserts, for jobs that must be safe to interrupt and retry."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from wardlens.operators.conform import union_by_name
from wardlens.operators.joins import lookup_join
from wardlens.runtime import create_local_df, checkpoint_df
from wardlens.sources.storage import create_marker, exists, list_names, read_table

FULL, CHANGES = "full", "changes"
COMMIT_MARKER, NO_PARENT = "_commit", "none"


class VersionCommit(NamedTuple):
    """The commit ID of one write of a version, and the ID of the parent commit it was derived from."""

    id: str
    parent: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as numbered versions, each a full snapshot or a delta with the rows of changed keys.

    An upsert writes only the changes, and becomes visible once Spark writes the `_SUCCESS` marker. Rewriting a
    version overwrites it, so a step that derives version n from `read(before=n)` can be retried after an
    interruption. The table is compacted to a full snapshot every `compact_every` versions, which limits how many
    deltas a read must merge. Nothing is deleted: versions before the latest snapshot are used only for time travel.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 16

    def commits(self) -> dict[int, VersionCommit | None]:
        """Map each completed version to its commit, or to None if the job stopped before recording it."""
        completed_versions = [
            entry
            for entry in self._folders()
            if exists(self.spark, self._marker(*entry))
        ]
        return {
            version: self._commit(version, kind) for version, kind in completed_versions
        }

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state before the given version."""
        return self._merge([self._load(*entry) for entry in self._chain(before)])

    def upsert(self, changes: DataFrame, version: int) -> None:
        """For each key in `changes`, replace all stored rows with that key's new rows."""
        chain = self._chain(before=version)
        if 0 < len(chain) < self.compact_every and not exists(
            self.spark, self._folder(version, FULL)
        ):
            self._write(changes, version, CHANGES)
        else:
            # The merge reads the changes twice, so checkpoint them to avoid recomputing a stateful micro-batch.
            layers = [
                *[self._load(*entry) for entry in chain],
                checkpoint_df(changes) if chain else changes,
            ]
            self.replace(self._merge(layers), version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace all stored rows by writing a full snapshot."""
        self._write(df, version, FULL)

    def _merge(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, keeping each key's rows from the latest layer that contains the key."""
        if len(layers) <= 1:
            return layers[0] if layers else create_local_df(self.spark, [], self.schema)
        # Structs with null fields compare equal, so a struct join key is null-safe.
        base, *deltas = (
            layer.withColumns({"_key": struct(*self.keys), "_layer": lit(index)})
            for index, layer in enumerate(layers)
        )
        changes = union_by_name(deltas)
        latest_layer_by_key = changes.groupBy("_key").agg(
            F.max("_layer").alias("_newest")
        )
        return lookup_join(
            base.unionByName(changes),
            latest_layer_by_key,
            ["_key"],
            "anti",
            "_layer < _newest",
        ).drop("_key", "_layer")

    def _chain(self, before: int | None) -> list[tuple[int, str]]:
        """Return the latest completed snapshot and the completed deltas after it."""
        chain: list[tuple[int, str]] = []
        for version, kind in reversed(self._folders()):
            if (before is None or version < before) and exists(
                self.spark, self._marker(version, kind)
            ):
                chain.insert(0, (version, kind))
                if kind == FULL:
                    break
        return chain

    def _folders(self) -> list[tuple[int, str]]:
        name_parts = (name.partition("-") for name in list_names(self.spark, self.path))
        return [
            (int(version), kind)
            for version, _, kind in name_parts
            if kind in (FULL, CHANGES)
        ]

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:012d}-{kind}"

    def _marker(self, version: int, kind: str) -> str:
        return f"{self._folder(version, kind)}/_SUCCESS"

    def _load(self, version: int, kind: str) -> DataFrame:
        return read_table(self.spark, self._folder(version, kind), self.schema)

    def _commit(self, version: int, kind: str) -> VersionCommit | None:
        name_parts = (
            name.split("-")
            for name in list_names(self.spark, self._folder(version, kind))
        )
        return next(
            (
                VersionCommit(*ids)
                for prefix, *ids in name_parts
                if prefix == COMMIT_MARKER
            ),
            None,
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        previous_versions = self._chain(before=version)
        version_dir = self._folder(version, kind)
        parent = self._commit(*previous_versions[-1]) if previous_versions else None
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_dir, "overwrite")
        create_marker(
            self.spark,
            f"{version_dir}/{COMMIT_MARKER}-{uuid.uuid4().hex}-{parent.id if parent else NO_PARENT}",
        )

"""Shared helpers for near-duplicate detection: tiled comparison within buckets, and connected-component grouping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from wardlens.operators.graph import connected_components
from wardlens.operators.joins import lookup_join
from wardlens.runtime import materialize

TILE_KEYS = ("bucket", "low", "high")


def assign_tiles(nodes: DataFrame, rows_per_partition: int) -> DataFrame:
    """Replicate each `node` across the tiles of its `bucket`, so that any two nodes in a bucket share a tile.

    Each bucket is hash-partitioned into partitions of about `rows_per_partition` nodes, and tile (`low`, `high`) holds
    those two partitions. This bounds the tile size regardless of bucket size. `part` is the node's own partition.
    """
    partition_counts = nodes.groupBy("bucket").agg(
        ceil(count("*") / rows_per_partition).cast("int").alias("parts")
    )
    num_partitions = coalesce("parts", lit(1))
    return (
        lookup_join(
            nodes, materialize(partition_counts.filter("parts > 1")), ["bucket"], "left"
        )
        .withColumn("part", pmod(F.hash("node"), num_partitions))
        .withColumn("other", explode(sequence(lit(0), num_partitions - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("parts", "other")
    )


def with_component_min(
    nodes: DataFrame, edges: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum `value` in each distinct `node`'s connected component, given `edges` from `left` to `right`."""
    with_roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min(value).alias(output_col)),
        ["root"],
    ).drop("root")

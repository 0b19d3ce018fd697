"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

In a uniform shuffle, the row counts sent from each source partition to each shard form a matrix with a multivariate
hypergeometric distribution (Gustedt, "Efficient sampling of random permutations", 2008). This module samples that
matrix first. Each partition then permutes its rows and assigns them to shards according to its counts, and each shard
permutes the rows it receives. Rows cross the network once and are neither sampled nor globally sorted.

Source partitions are fixed ranges of row positions in stored files rather than Spark input splits, so the result is
unaffected by executor loss or cluster size. File offsets are held in a lookup table, which Spark broadcasts if it is
below `spark.sql.autoBroadcastJoinThreshold`. Above that, the result is the same but the join adds a second shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from wardlens.llm.expressions import unique_column_name, range_partition, permute_index
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import cumulative_weights
from wardlens.runtime import materialize

PARTITION_ROWS = 4096


def sample_hypergeometric(
    rng: np.random.Generator, good: int, bad: int, draws: int
) -> int:
    """Sample the number of good items in `draws` draws without replacement. NumPy's sampler is limited to a billion items."""
    if not (good and bad and draws):
        return min(good, draws)
    # By Hoeffding's bound, less than 1e-21 of the probability mass lies more than `radius` from the mean.
    mean = draws * good // (good + bad)
    radius = int(5 * min(draws, good) ** 0.5) + 1
    low = max(0, draws - bad, mean - radius)
    high = min(draws, good, mean + radius)
    counts = np.arange(low, high, dtype=float)
    log_ratios = np.log(
        (good - counts) * (draws - counts) / ((counts + 1) * (bad - draws + counts + 1))
    )
    log_pmf = np.append(0, np.cumsum(log_ratios))
    cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return low + int(np.searchsorted(cdf, rng.random() * cdf[-1]))


class CommunicationMatrix:
    """The number of rows that each source partition sends to each shard.

    The matrix is defined by recursively bisecting the partition range, with a separate seed for each split. Any task
    can therefore compute just the matrix rows it needs, and the full matrix is never materialized.
    """

    def __init__(self, rows: int, shards: int, partition_rows: int, seed: int):
        self.rows = rows
        self.partition_rows = partition_rows
        self.seed = seed
        self.shard_sizes = rows // shards + (np.arange(shards) < rows % shards)
        self._splits: dict[tuple[int, int], np.ndarray] = {}

    def _first_half(self, low: int, high: int, counts: np.ndarray) -> np.ndarray:
        if (low, high) not in self._splits:
            rng = np.random.default_rng([self.seed, low, high])
            draws = (high - low) // 2 * self.partition_rows
            remaining = int(counts.sum())
            sampled_counts = []
            for count in counts.tolist():
                remaining -= count
                sampled_counts.append(
                    sample_hypergeometric(rng, count, remaining, draws)
                )
                draws -= sampled_counts[-1]
            self._splits[low, high] = np.array(sampled_counts)
        return self._splits[low, high]

    def row(self, partition: int) -> tuple[np.ndarray, np.ndarray]:
        """Return this partition's row count per shard, and the per-shard totals of all preceding partitions."""
        low = 0
        high = -(-self.rows // self.partition_rows)
        counts = self.shard_sizes
        offsets = np.zeros_like(self.shard_sizes)
        while high - low > 1:
            middle = (low + high) // 2
            first_half = self._first_half(low, high, counts)
            if partition < middle:
                high, counts = middle, first_half
            else:
                low = middle
                counts = counts - first_half
                offsets = offsets + first_half
        return counts, offsets

    def destinations(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map global row positions to their target shards and their arrival indices within those shards."""
        partitions, local_indices = np.divmod(positions, self.partition_rows)
        shard_ids = np.empty_like(positions)
        arrival_indices = np.empty_like(positions)
        for partition in np.unique(partitions).tolist():
            counts, offsets = self.row(partition)
            mask = partitions == partition
            cum_counts = np.cumsum(counts)
            permuted = np.random.default_rng(
                [self.seed, partition, partition + 1]
            ).permutation(cum_counts[-1])[local_indices[mask]]
            shard_ids[mask] = target_shards = np.searchsorted(
                cum_counts, permuted, side="right"
            )
            arrival_indices[mask] = (
                permuted + (offsets + counts - cum_counts)[target_shards]
            )
        return shard_ids, arrival_indices


def _with_row_index(scan: DataFrame, position_col: str) -> tuple[DataFrame, int]:
    """Add a zero-based row index to a file scan, ordered by file and position in the file. Also return the row count."""
    metadata = scan.metadataColumn("_metadata")
    file_col = unique_column_name(scan, "file")
    offset_col = unique_column_name(scan, "first")
    file_counts = cumulative_weights(
        scan.select(metadata["file_path"].alias(file_col)), [], file_col
    )
    file_offsets = materialize(
        file_counts.select(
            file_col,
            expr("weight_through - weight_at").alias(offset_col),
            "group_weight",
        )
    )
    with_metadata = scan.withColumns(
        {file_col: metadata["file_path"], position_col: metadata["row_index"]}
    )
    joined = lookup_join(with_metadata, file_offsets.drop("group_weight"), [file_col])
    indexed = joined.withColumn(position_col, col(offset_col) + col(position_col)).drop(
        file_col, offset_col
    )
    return indexed, file_offsets.agg(F.max("group_weight")).first()[0] or 0


def _shuffle_into_shards(
    scan: DataFrame, shards: int, seed: int, partition_rows: int
) -> DataFrame:
    if shards < 1:
        raise ValueError(f"Need at least one shard, not {shards}")
    position_col = unique_column_name(scan, "position")
    destination_col = unique_column_name(scan, "sent")
    indexed, num_rows = _with_row_index(scan, position_col)

    @arrow_udf("shard int, arrival bigint")
    def destinations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix = CommunicationMatrix(num_rows, shards, partition_rows, seed)
        for positions in batches:
            shard_ids, arrival_indices = matrix.destinations(positions.to_numpy())
            yield pa.StructArray.from_arrays(
                [pa.array(shard_ids, pa.int32()), pa.array(arrival_indices)],
                ["shard", "arrival"],
            )

    shard = col(destination_col)["shard"]
    shard_size = (shard < num_rows % shards).cast("bigint") + num_rows // shards
    assigned = indexed.withColumn(
        destination_col, destinations(position_col)
    ).withColumns(
        {
            "shard": shard,
            "slot": permute_index(
                col(destination_col)["arrival"], shard_size, xxhash64(lit(seed), shard)
            ),
        }
    )
    relative_position = (col("shard") + col("slot") / (num_rows // shards + 1)) / shards
    return range_partition(
        assigned.drop(position_col, destination_col), relative_position
    ).sortWithinPartitions("shard", "slot")


def shuffle_table(
    spark: SparkSession,
    path: str,
    shards: int,
    seed: int = 0,
    partition_rows: int = PARTITION_ROWS,
) -> DataFrame:
    """Shuffle a Parquet table, assigning each row a `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with larger shards first. The output is sorted by shard and slot, ready for
    `write.partitionBy("shard")`. Assignment depends only on row position, so nulls, long texts and duplicate rows get
    no special treatment. Existing `shard` or `slot` columns are overwritten.
    """
    return _shuffle_into_shards(spark.read.parquet(path), shards, seed, partition_rows)


def shuffle_rows(
    df: DataFrame, shards: int, seed: int = 0, partition_rows: int = PARTITION_ROWS
) -> DataFrame:
    """Shuffle any DataFrame like `shuffle_table`, first materializing it to shared storage for stable row positions."""
    return _shuffle_into_shards(materialize(df), shards, seed, partition_rows)

"""Tests for query plan and execution properties that only matter on a cluster."""

import collections
import re
import types

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import VINTAGES, get_final_plan, rows
from wardlens.operators.joins import left_join_lookups
from wardlens.operators.ranking import add_row_numbers
from wardlens.operators.snapshots import filter_latest_snapshot
from wardlens.queries import charges, files, findings, models
from wardlens.runtime import create_local_df, checkpoint_df, get_shared_dir
from wardlens.sources.storage import write_table


def test_chained_joins_to_aggregates_split_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(100_000, numPartitions=10).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    grouped = session.range(100_000).groupBy(col("id").alias("key"))

    joined_rows = rows(
        left_join_lookups(
            skewed_df, [grouped.count(), grouped.max("id")], ["key"]
        ).select("*", spark_partition_id())
    )

    assert len(joined_rows) == 100_000
    assert (
        max(
            collections.Counter(
                partition_id for *_, partition_id in joined_rows
            ).values()
        )
        <= 15_000
    )


def test_latest_snapshot_filter_prunes_partitions(spark, tmp_path):
    df = create_local_df(spark, enumerate(VINTAGES), "id int, vintage string")
    stored_df = write_table(df, str(tmp_path / "table"), ["vintage"])
    assert re.search(
        r"PartitionFilters: \[[^\]]*vintage#\d+ = Subquery",
        get_final_plan(filter_latest_snapshot(stored_df, "vintage")),
    )


def test_scans_push_down_filters_and_prune_columns(spark, tiny_dir):
    plan = get_final_plan(charges.weighting_distortion(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(rndrng_prvdr_ccn)" in plan
    assert "drg_desc" not in plan and "avg_tot_pymt_amt" not in plan


@pytest.mark.parametrize(
    "query",
    [
        findings.cost_vs_quality_findings,
        charges.charge_outliers,
        models.provider_outcome_metrics,
        files.stack_roster_files,
    ],
)
def test_plans_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    split_spark, tiny_dir, query
):
    assert not re.findall(
        "Broadcast|Cartesian|Python|InArrow",
        get_final_plan(query(split_spark, tiny_dir)),
    )


def test_row_numbers_are_correct_after_shuffle_output_loss(split_spark):
    unsorted_df = split_spark.range(20_011, numPartitions=4).selectExpr(
        "id * 7919 % 20011 AS value"
    )
    numbered_df = add_row_numbers(unsorted_df, ["value"])

    spark_env = split_spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert numbered_df.filter("position = value + 1").count() == 20_011


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpointed_rdd = (
        checkpoint_df(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert get_shared_dir(spark) in checkpointed_rdd.getCheckpointFile().get()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(types.SimpleNamespace(sparkContext=spark_context, conf={}))

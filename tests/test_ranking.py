import collections
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, lit, ntile, spark_partition_id

from tests.support import assert_same_rows, rows
from wardlens.operators.ranking import (
    exact_quantiles,
    add_row_numbers,
    assign_quantile_buckets,
)
from wardlens.runtime import create_local_df

_rng = random.Random(11)
SKEWED_ROWS = [
    (
        _rng.choice(["hot"] * 6 + ["a", "b", None]),
        _rng.choice([None, 7.0, _rng.randrange(99) / 4]),
        _rng.randint(1, 9),
    )
    for _ in range(503)
] + [("lone", 1.0, 1)]


@pytest.fixture(scope="module")
def skewed(split_spark):
    return create_local_df(
        split_spark, SKEWED_ROWS, "team string, value double, weight bigint"
    )


@pytest.mark.parametrize(
    ("buckets", "group"), [(1, []), (5, []), (1000, []), (4, ["team"])]
)
def test_quantile_buckets_match_ntile(skewed, buckets, group):
    order_cols = ["value", "weight", "team"]
    window = Window.partitionBy(*group).orderBy(*map(asc_nulls_last, order_cols))
    assert_same_rows(
        assign_quantile_buckets(skewed, order_cols, buckets, "bucket", group),
        skewed.withColumn("bucket", ntile(buckets).over(window)),
    )


def test_row_numbering_spreads_duplicates_across_partitions(split_spark):
    duplicates_df = split_spark.range(1000, numPartitions=10).select(
        lit("same").alias("value")
    )
    numbered_rows = rows(
        add_row_numbers(duplicates_df, ["value"]).select(
            "position", spark_partition_id()
        )
    )
    assert sorted(position for position, _ in numbered_rows) == list(range(1, 1001))
    assert (
        max(
            collections.Counter(
                partition_id for _, partition_id in numbered_rows
            ).values()
        )
        <= 300
    )


@pytest.mark.parametrize("weight", [None, "weight"])
def test_exact_quantiles_match_python_reference(skewed, weight):
    quantiles = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}
    values_by_team = collections.defaultdict(list)
    for team, value, row_weight in SKEWED_ROWS:
        if value is not None:
            values_by_team[team] += [value] * (row_weight if weight else 1)
    expected = [
        (
            team,
            *[
                sorted(values)[-(-quantile * len(values) // 1) - 1]
                for quantile in quantiles.values()
            ],
        )
        for team, values in values_by_team.items()
    ]
    assert_same_rows(
        exact_quantiles(skewed, ["team"], "value", quantiles, weight), expected
    )

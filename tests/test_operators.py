"""Tests for the generic operators, using non-hospital data and hand-computed results."""

import pytest
from pyspark.sql.functions import hll_sketch_estimate

from tests.support import assert_same_rows, rows
from wardlens.operators import profile, sketches, snapshots
from wardlens.operators.checks import Relationship
from wardlens.operators.history import build_change_feed
from wardlens.operators.joins import as_of_join, left_join_lookups
from wardlens.runtime import create_local_df

SPECIAL_CHAR_NAME = "Buyer's `note`.\\"


def _make_prices_df(spark):
    records = [
        ("a", 1, 5),
        ("b", 1, 5),
        ("b", 2, None),
        ("c", 2, 7),
        ("a", 4, 5),
        ("b", 4, None),
        ("c", 4, 8),
    ]
    return create_local_df(spark, records, "item string, week int, price int")


def test_churn_and_stability(spark):
    prices = _make_prices_df(spark)
    assert_same_rows(
        snapshots.key_churn(prices, "item", "week"),
        [(1, 2, None, None), (2, 2, 1, 1), (4, 3, 1, 0)],
    )
    assert rows(snapshots.key_stability(prices, "item", "week")) == [(3, 1, 3, 2)]
    for operator in (snapshots.key_churn, snapshots.key_stability):
        assert rows(operator(prices.filter("week = 1"), "item", "week")) == []


def test_overlap_is_zero_for_snapshot_with_only_null_keys(spark):
    orders = create_local_df(
        spark, [("a", 2023), (None, 2024)], "item string, year int"
    )
    overlap = snapshots.latest_key_overlap(
        orders, _make_prices_df(spark), "item", "year", "week"
    )
    assert rows(overlap) == [(2024, 4, 0, 3, 0, 0.0, 0, 3)]


def test_change_feed(spark):
    prices = _make_prices_df(spark)
    assert_same_rows(
        build_change_feed(
            prices, "item", "week", ["price"], snapshots.build_timeline(prices, "week")
        ),
        [
            ("a", 2, "dropped", None, None, None),
            ("a", 4, "returned", None, None, None),
            ("b", 2, "changed", "price", "5", None),
            ("c", 2, "added", None, None, None),
            ("c", 4, "changed", "price", "7", "8"),
        ],
    )


def test_as_of_join_never_matches_future_rows(spark):
    sales = create_local_df(
        spark,
        [("a", 3), ("a", 3), ("c", 1), ("c", 4), ("b", 9), (None, 2)],
        "item string, sold int",
    )
    assert_same_rows(
        as_of_join(
            sales, _make_prices_df(spark), "item", at="sold", valid_from="week"
        ).drop("sold"),
        [
            ("a", 1, 5),
            ("a", 1, 5),
            ("c", None, None),
            ("c", 4, 8),
            ("b", 4, None),
            (None, None, None),
        ],
    )


def test_profiles_support_special_column_names_and_count_empty_strings_as_non_null(
    spark,
):
    notes = create_local_df(
        spark, [(1, ""), (1, "ok"), (1, None), (1, "ok")], "week int, note string"
    )
    notes = notes.withColumnRenamed("note", SPECIAL_CHAR_NAME)
    assert rows(profile.null_profile(notes, "week")) == [
        (1, SPECIAL_CHAR_NAME, 4, 1, 25.0, True)
    ]
    assert (1, SPECIAL_CHAR_NAME, 4, 3, 4) in rows(
        profile.profile_text_volume(notes, "week")
    )
    estimates = sketches.build_hll_sketches(notes, "week").select(
        "column_name", hll_sketch_estimate("sketch")
    )
    assert rows(estimates) == [(SPECIAL_CHAR_NAME, 2)]


@pytest.mark.parametrize("other_type", ["bigint", "double", "decimal(12, 2)", "string"])
def test_join_keys_of_different_types_match(spark, other_type):
    orders = spark.range(5).selectExpr("int(id) AS item")
    prices = spark.range(1, 9).selectExpr(
        f"CAST(id AS {other_type}) AS item", "10 * id AS price"
    )
    assert_same_rows(
        left_join_lookups(orders, [prices], ["item"]),
        [(0, None), (1, 10), (2, 20), (3, 30), (4, 40)],
    )
    orphans = Relationship("orders", "item", "prices", "item").violations(
        {"orders": orders, "prices": prices}
    )
    assert rows(orphans) == [(0,)]

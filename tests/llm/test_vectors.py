import re

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    get_physical_plan,
    records,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from wardlens.llm import queries, statements
from wardlens.llm.embedding_dedup import (
    cosine_upper_bounds,
    group_by_cosine_similarity,
    quantise,
)
from wardlens.llm.search import MAX_SCORE, top_inner_products
from wardlens.runtime import create_local_df

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [None, [1.0, None], [NAN, 1.0], [1.0, -INFINITY]]
INTEGER_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<bigint>"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_embeddings, statements.NEAR_DUPLICATE_EMBEDDINGS_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["near_duplicates", "nearest"],
)
def test_queries_match_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    assert (
        actual.schema.names == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(width):
    vectors = np.random.default_rng(width).standard_t(4, (300, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    gaps = (
        cosine_upper_bounds(quantise(unit_vectors), slice(None), slice(None))
        - unit_vectors @ unit_vectors.T
    )
    assert gaps.min() >= 0 and np.median(gaps) < 0.05


@pytest.mark.parametrize("part_rows", [40, 4096])
def test_grouping_near_threshold_matches_full_precision(spark, part_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4, 16))[rng.integers(4, size=700)] + 0.2 * rng.normal(
        size=(700, 16)
    )
    vectors = vectors.astype(np.float32).astype(float)
    vectors[600:] = vectors[0]
    labels = (rng.random(700) < 0.2).astype(int)
    ids = rng.permutation(700).tolist()
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(ids, lambda a, b: adjacency[a, b])
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
        strict=True,
    )
    rows = zip(ids, vectors.tolist(), labels.tolist(), strict=True)
    assert_same_rows(
        group_by_cosine_similarity(
            create_local_df(spark, rows, EMBEDDINGS_SCHEMA), part_rows=part_rows
        ),
        expected,
    )


def test_invalid_or_incomparable_vectors_form_singleton_groups(spark):
    singletons = [(vector, 1) for vector in [*INVALID_VECTORS, [], [0.0, -0.0]] * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    duplicates = [
        (100, [1.0, 2.0]),
        (100, [1.0, 2.0]),
        (None, [1e30, 2e30]),
        (101, [1e-30, 2e-30]),
    ]
    rows = [(key, *row) for key, row in enumerate(singletons)] + [
        (*row, 1) for row in duplicates
    ]
    actual = group_by_cosine_similarity(
        with_colliding_columns(create_local_df(spark, rows, EMBEDDINGS_SCHEMA), "kept"),
        part_rows=1,
    )
    expected = [(key, 0, key, True) for key in range(len(singletons))] + [
        (key, 3, 100, key == 100) for key, _ in duplicates
    ]
    assert_same_rows(actual, expected)


def brute_force_search(corpus_rows, query_rows, k):
    for query_id, query_vector in query_rows:
        scored = [
            (-sum(map(int.__mul__, query_vector, vector)), key)
            for key, vector in corpus_rows
            if key != query_id
        ]
        yield from (
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(sorted(scored)[:k], 1)
        )


def test_search_breaks_ties_by_key_across_tiles_and_merges(split_spark):
    rng = np.random.default_rng(2)
    rows = list(
        zip(
            rng.permutation(300).tolist(),
            rng.integers(-2, 3, (300, 3)).tolist(),
            strict=True,
        )
    )
    query_df, corpus_df = (
        create_local_df(split_spark, subset, INTEGER_EMBEDDINGS_SCHEMA)
        for subset in (rows[:70], rows)
    )
    actual = top_inner_products(query_df, corpus_df, 7, tile_rows=30, fan_in=3)
    assert not re.search("Cartesian|Broadcast|Window", get_physical_plan(actual))
    assert_same_rows(actual, brute_force_search(rows, rows[:70], 7))


@pytest.mark.parametrize("tile_rows", [1, 100])
def test_search_ignores_invalid_and_duplicate_rows(spark, tile_rows):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [-5]),
        (4, []),
        (5, [0, 0, 7]),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [9, 9]), (6, None), (7, [1, None])]
    df = with_colliding_columns(
        create_local_df(spark, rows, INTEGER_EMBEDDINGS_SCHEMA),
        "rank",
        "score",
        "shard",
    )
    assert_same_rows(
        top_inner_products(df, df, 5, tile_rows=tile_rows),
        brute_force_search(valid_rows, valid_rows, 5),
    )


def test_scores_are_clamped_on_integer_overflow(spark):
    df = create_local_df(
        spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])], INTEGER_EMBEDDINGS_SCHEMA
    )
    actual = top_inner_products(df.filter("vec_id = 1"), df, 2)
    assert_same_rows(actual, [(1, 1, 2, MAX_SCORE), (1, 2, 3, -MAX_SCORE)])


def test_search_supports_float_vectors_and_self_matches(spark):
    rows = [
        (key, vector, None)
        for key, vector in enumerate([[0.5, 1.0], [2.0, 0.25], *INVALID_VECTORS])
    ]
    df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    actual = top_inner_products(df, df, 1, skip_own=False)
    assert_same_rows(actual, [(0, 1, 0, 1.25), (1, 1, 1, 4.0625)])


def test_empty_tables(spark):
    empty_df = create_local_df(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = create_local_df(spark, [(1, [1.0], 1)], EMBEDDINGS_SCHEMA)
    assert records(group_by_cosine_similarity(empty_df)) == []
    assert not any(
        records(top_inner_products(*inputs, 5))
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )

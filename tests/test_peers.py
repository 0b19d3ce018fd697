"""Test price effects, nearest-neighbour peers and peer clusters against dense NumPy reference solutions."""

import collections
import random

import numpy as np
import pytest

from tests.support import assert_same_rows, run_duckdb, rows
from wardlens.operators import neighbours
from wardlens.operators.clustering import cluster_points
from wardlens.operators.effects import fit_two_way_fixed_effects
from wardlens.operators.neighbours import nearest_neighbours
from wardlens.queries import learning
from wardlens.runtime import create_local_df

LATEST_ROWS_SQL = """FROM stg_inpatient_charges
                 WHERE release_year = (SELECT max(release_year) FROM stg_inpatient_charges) AND drg_code IS NOT NULL"""
DATA_DIRS = ["small_dir", "awkward_dir"]


def _one_hot_encode(labels):
    names, codes = np.unique(labels, return_inverse=True)
    return names.tolist(), np.eye(len(names))[codes]


def _reference_effects(observations):
    units, items, values, weights = map(np.array, zip(*observations, strict=True))
    (names, unit_dummies), (_, item_dummies) = _one_hot_encode(units), _one_hot_encode(
        items
    )
    scale = np.sqrt(weights)
    effects = np.linalg.lstsq(
        np.hstack([unit_dummies, item_dummies]) * scale[:, None], values * scale
    )[0][: len(names)]
    connected = (unit_dummies.T @ item_dummies) @ (item_dummies.T @ unit_dummies) > 0
    for _ in range(len(names).bit_length()):
        connected = connected @ connected
    unit_weights = weights @ unit_dummies
    return dict(
        zip(
            names,
            effects - connected @ (unit_weights * effects) / (connected @ unit_weights),
            strict=True,
        )
    )


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_price_effects_match_least_squares_solution(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    priced_sql = f"{LATEST_ROWS_SQL} AND avg_submitted_charge > 0"
    observations = run_duckdb(
        data_dir,
        f"SELECT provider_ccn, drg_code, ln(avg_submitted_charge), discharges {priced_sql}",
    )
    totals = run_duckdb(
        data_dir,
        f"SELECT provider_ccn, count(DISTINCT drg_code), sum(discharges)::INT {priced_sql} GROUP BY 1",
    )
    effects = _reference_effects(rows(observations))
    assert_same_rows(
        learning.provider_price_effects(spark, data_dir),
        [(*row, float(np.exp(effects[row[0]]))) for row in rows(totals)],
    )


def test_fixed_effects_handle_chains_and_disconnected_components(spark):
    rng = random.Random(4)
    chain = [(f"u{n}", f"i{n + step}") for n in range(4) for step in (0, 1)]
    edges = [
        *chain,
        ("u9", "i0"),
        ("u9", "i2"),
        ("x", "p"),
        ("y", "p"),
        ("y", "p"),
        ("alone", "q"),
        ("alone", "r"),
    ]
    observations = [
        (*edge, rng.gauss(10, 1), rng.choice([1, 30, 900])) for edge in edges
    ]
    df = create_local_df(
        spark, observations, "who string, what string, level double, cases bigint"
    )
    fitted = fit_two_way_fixed_effects(df, "who", "what", "level", "cases")
    assert dict(rows(fitted.select("unit", "effect"))) == pytest.approx(
        _reference_effects(observations), abs=1e-6
    )


def _check_matches_and_get_similarity_ratio(entries, matches, k=5):
    """Validate the matches and return the ratio of their total cosine similarity to that of the exact top k."""
    keys, features, weights = zip(*entries, strict=True)
    (names, key_idx), (codes, feature_idx) = (
        np.unique(labels, return_inverse=True) for labels in (keys, features)
    )
    vectors = np.zeros((len(names), len(codes)))
    np.add.at(vectors, (key_idx, feature_idx), weights)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, 0)

    index = {name: i for i, name in enumerate(names)}
    similarities = collections.defaultdict(list)
    for key, peer, rank, similarity in sorted(matches, key=lambda match: match[2]):
        assert (
            similarity == pytest.approx(exact[index[key], index[peer]])
            and similarity > 0
        )
        similarities[key].append(similarity)
        assert rank == len(similarities[key]) and similarity == min(similarities[key])
    assert len({match[:2] for match in matches}) == len(matches)
    assert all(
        bool(similarities[name]) == exact[i].any() and len(similarities[name]) <= k
        for name, i in index.items()
    )
    return sum(match[3] for match in matches) / np.sort(exact)[:, -k:].sum()


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_case_mix_peers_approximate_exact_nearest_neighbours(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    entries = rows(
        run_duckdb(
            data_dir, f"SELECT provider_ccn, drg_code, discharges {LATEST_ROWS_SQL}"
        )
    )
    assert (
        _check_matches_and_get_similarity_ratio(
            entries, rows(learning.similar_case_mix_peers(spark, data_dir))
        )
        >= 0.98
    )


@pytest.mark.parametrize("quality", [0.97, 1.0])
def test_neighbour_search_expands_until_target_quality_is_reached(spark, quality):
    rng = random.Random(6)
    entries = [
        (key, feature, rng.randint(5, 9))
        for key in range(250)
        for feature in rng.sample(range(25), 5)
    ]
    entries += [(key, 0, 1) for key in range(300, 420)] + [
        (500, 90, 1),
        (501, 91, 9),
        (501, 92, 1),
        (502, 92, 4),
    ]
    df = create_local_df(spark, entries, "who int, what int, amount int")
    matches = rows(
        nearest_neighbours(df, "who", "what", "amount", 5, quality, block_size=8)
    )
    assert _check_matches_and_get_similarity_ratio(entries, matches) >= quality - 1e-9


def test_search_passes_stay_nearly_constant_when_near_uniform_input_doubles(
    spark, monkeypatch
):
    rng = random.Random(7)
    call_counts = collections.Counter()
    block_matches = neighbours._block_matches
    for size in (2000, 4000):

        def spy_block_matches(*args, size=size):
            call_counts[size] += 1
            return block_matches(*args)

        monkeypatch.setattr(neighbours, "_block_matches", spy_block_matches)
        entries = [
            (key, code, rng.randint(11, 14))
            for key in range(size)
            for code in rng.sample(range(200), 12)
        ]
        df = create_local_df(spark, entries, "who int, what int, amount int")
        assert (
            _check_matches_and_get_similarity_ratio(
                entries,
                rows(nearest_neighbours(df, "who", "what", "amount", 5, block_size=64)),
            )
            >= 0.95
        )
    assert call_counts[4000] <= call_counts[2000] + 1 <= 5


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_peer_clusters_converge_and_are_numbered_by_charge(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    clustered = rows(learning.provider_peer_clusters(spark, data_dir))
    log_sql = "ln(COLUMNS(['total_discharges', 'drg_count', 'weighted_avg_charge', 'weighted_avg_medicare_payment']))"
    standardized_sql = f"""SELECT provider_ccn, ({log_sql} - avg({log_sql}) OVER ()) / stddev_pop({log_sql}) OVER ()
                       FROM (SELECT provider_ccn, total_discharges, drg_count, COLUMNS('^weighted')
                             FROM int_provider_costs QUALIFY release_year = max(release_year) OVER ())
                       WHERE COLUMNS(* EXCLUDE (provider_ccn)) > 0"""
    assert_same_rows(
        [row[:-1] for row in clustered], run_duckdb(data_dir, standardized_sql)
    )

    points = np.array([row[1:-1] for row in clustered])
    labels = np.array([row[-1] for row in clustered])
    assert set(labels) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
            == labels
        )
        >= 0.98
    )


def test_clusters_do_not_depend_on_input_order(spark):
    rng = random.Random(8)
    points = [(key, rng.random(), rng.random()) for key in range(80)]
    first, second = (
        cluster_points(
            create_local_df(spark, ordered, "key int, x double, y double"),
            "key",
            ["x", "y"],
            5,
            "x",
        )
        for ordered in (points, points[::-1])
    )
    assert_same_rows(first, second)


@pytest.mark.parametrize("values", [[3.0], [3.0, 1.0], [0.0, 0.001, 0.002, 5.0, 1e6]])
def test_at_most_k_distinct_points_get_one_cluster_each(spark, values):
    points = create_local_df(
        spark, enumerate(values + values[:1] * 200), "key int, x double"
    )
    assert set(
        rows(cluster_points(points, "key", ["x"], 5, "x").select("cluster", "x"))
    ) == set(enumerate(sorted(values), 1))


@pytest.mark.parametrize(
    "query",
    [
        learning.provider_price_effects,
        learning.similar_case_mix_peers,
        learning.provider_peer_clusters,
    ],
)
def test_empty_charges_return_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []

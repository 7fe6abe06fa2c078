from functools import reduce

import numpy as np
import pytest

from promolens.llm import embedding_dedup
from promolens.llm.cap_filters import ProductCode, compute_filter_keys, plan_codes
from promolens.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import documents, reference_connected_components
from tests.support import assert_same_rows, collect_rows


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors whose cosine similarity to the given ones is exactly ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(vectors * orthogonal, axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("directions", [5000, 400_000])
def test_list_decoding_matches_brute_force(directions):
    rng = np.random.default_rng(1)
    code = ProductCode(64, directions, rng)
    vectors = l2_normalize(rng.standard_normal((40, 64)))
    code.height *= 0.85
    inner_products = [
        reduce(np.add.outer, vector @ code.books).ravel() for vector in vectors
    ]
    expected = np.argwhere(np.array(inner_products) >= code.height)
    assert len(expected) > 40 and np.array_equal(
        np.column_stack(code.decode(vectors)), expected
    )


@pytest.mark.parametrize(
    ("dimensions", "population"), [(3, 100), (64, 50_000), (64, 10**9), (384, 10**6)]
)
def test_filter_keys_collide_for_threshold_pairs_but_rarely_for_unrelated_pairs(
    dimensions, population
):
    rng = np.random.default_rng(2)
    codes = plan_codes(dimensions, population, 0.95, 1e-3, 0)
    vectors = l2_normalize(rng.standard_normal((1000, dimensions)))
    left_keys, right_keys = (
        list(map(set, compute_filter_keys(side, codes)))
        for side in (vectors, rotate_to_cosine(vectors, 0.95, rng))
    )
    assert (
        np.mean([bool(a & b) for a, b in zip(left_keys, right_keys, strict=True)])
        >= 0.99
    )
    assert (
        dimensions < 64
        or np.mean(
            [bool(a & b) for a, b in zip(left_keys[1:], right_keys, strict=False)]
        )
        < 0.01
    )


def test_neighbor_counts_and_components_match_brute_force(spark, scattered):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((60, 64)))
    chain = [base_vectors[0]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cluster = rotate_to_cosine(np.tile(base_vectors[1], (70, 1)), 0.975, rng)
    dense_clusters = [
        rotate_to_cosine(np.tile(base_vectors[1], (80, 1)), cosine, rng)
        for cosine in (0.999, 0.987)
    ]
    near_threshold = [
        rotate_to_cosine(base_vectors[2:12], 0.9501, rng),
        rotate_to_cosine(base_vectors[12:22], 0.9499, rng),
    ]
    matrix = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            *dense_clusters,
            *near_threshold,
            np.tile(cluster[0], (40, 1)),
            7 * base_vectors[30],
        ]
    )
    matrix = rng.permutation(matrix).astype(np.float32).astype(np.float64)
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )

    vectors = documents(
        spark, list(enumerate(matrix.tolist())), "vec_id long, embedding array<float>"
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component, vec_id == component)
        for vec_id, component in components.items()
    ]
    assert_same_rows(
        find_near_duplicate_vectors(vectors, miss_rate=1e-6, block_rows=16), expected
    )


def test_dense_cluster_is_grouped_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    cluster = rotate_to_cosine(
        np.tile(l2_normalize(rng.standard_normal(64)), (2000, 1)), 0.9999, rng
    )
    monkeypatch.setattr(embedding_dedup, "_link", lambda *_: 1 / 0)
    actual = find_near_duplicate_vectors(
        documents(
            spark,
            list(enumerate(cluster.tolist())),
            "vec_id long, embedding array<float>",
        )
    )
    assert_same_rows(actual, [(vec_id, 1999, 0, vec_id == 0) for vec_id in range(2000)])


def test_zero_and_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    schema = "vec_id long, embedding array<double>"
    actual = find_near_duplicate_vectors(
        documents(spark, [*enumerate(invalid_vectors), *valid_rows], schema)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, None]
    ]
    assert_same_rows(
        actual, [*singletons, (20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    )
    assert collect_rows(find_near_duplicate_vectors(documents(spark, [], schema))) == []

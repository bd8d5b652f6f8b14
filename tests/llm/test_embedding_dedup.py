"""Tests for embedding deduplication, checked against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from casetrends.llm.embedding_dedup import GraphSearchConfig, near_duplicate_vectors
from casetrends.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    greedy_search,
    find_medoids,
    robust_prune,
)
from casetrends.llm.vector_shards import quantize_direction, decode_directions
from casetrends.sources.tables import literal_table
from tests.llm.corpus import sorted_tuples, component_min_ids, with_clashing_columns


def _vectors(spark, rows, element_type: str = "double"):
    return with_clashing_columns(
        literal_table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def _perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * _l2_normalize(noise)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _run_with_ground_truth(
    spark, vectors: np.ndarray, config: GraphSearchConfig
) -> tuple[list, np.ndarray, list]:
    """Return the search results sorted by ID, plus the exact link counts and component IDs."""
    vectors = vectors.astype(np.float32)
    vectors_df = _vectors(spark, enumerate(vectors.tolist()), "float")
    unit_vectors = _l2_normalize(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= config.min_cosine
    components = component_min_ids(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    actual = sorted(near_duplicate_vectors(vectors_df, config).collect())
    return actual, adjacency.sum(axis=1) - 1, components


def test_handles_near_threshold_pairs_and_cluster_larger_than_shard(spark):
    rng = np.random.default_rng(9)
    base_vectors = _l2_normalize(rng.normal(size=(1500, 64)))
    above_threshold = _perturb_to_cosine(base_vectors[:400], 0.951, rng)
    below_threshold = _perturb_to_cosine(base_vectors[400:600], 0.949, rng)
    dense_cluster = _perturb_to_cosine(np.tile(base_vectors[-1], (900, 1)), 0.995, rng)
    scaled = base_vectors[-2] * np.arange(1, 400)[:, None]
    vectors = np.vstack(
        [base_vectors, above_threshold, below_threshold, dense_cluster, scaled]
    )
    actual, expected_counts, components = _run_with_ground_truth(
        spark, vectors, GraphSearchConfig(shard_size=384)
    )

    link_counts = np.array([row.n_links for row in actual])
    assert (link_counts <= expected_counts).all()
    assert link_counts[:400].mean() >= 0.95
    assert (
        link_counts.sum() >= 0.99 * expected_counts.sum() and link_counts.sum() % 2 == 0
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in actual)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in actual]) >= 0.99
    )


def test_links_all_vectors_with_identical_quantized_codes(spark):
    rng = np.random.default_rng(13)
    vectors = np.repeat(rng.normal(size=(3, 64)), [600, 40, 2], axis=0)
    vectors += 1e-4 * rng.normal(size=vectors.shape)
    actual, expected_counts, components = _run_with_ground_truth(
        spark, vectors, GraphSearchConfig(shard_size=384)
    )
    assert [row.n_links for row in actual] == expected_counts.tolist()
    assert [row.component_id for row in actual] == components


def test_failed_recall_audit_widens_search(spark):
    rng = np.random.default_rng(10)
    base_vectors = _l2_normalize(rng.normal(size=(300, 64)))
    vectors = np.vstack([base_vectors, _perturb_to_cosine(base_vectors, 0.951, rng)])
    actual, expected_counts, _ = _run_with_ground_truth(
        spark, vectors, GraphSearchConfig(shard_size=256, reach=0.5)
    )
    recall = sum(row.n_links for row in actual) / expected_counts.sum()
    assert recall >= 0.95
    assert actual[0].audited_recall == pytest.approx(recall)


def test_handles_edge_case_vectors(spark):
    def make_vector(degrees: float, norm: float = 1.0) -> list[float]:
        return [
            norm * math.cos(math.radians(degrees)),
            norm * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ] * 2
    cases = [
        (5, make_vector(0), 2, 3),
        (4, make_vector(15, 1e200), 3, 3),
        (3, make_vector(30, 1e-200), 1, 3),
        (None, make_vector(0), 2, 3),
        (None, make_vector(90), 0, None),
        *[(6, make_vector(180), 1, 6)] * 2,
        (7, [*make_vector(0), 0.0], 0, 7),
        *(
            (vec_id, vector, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors, 10)
        ),
    ]
    actual = near_duplicate_vectors(
        _vectors(spark, [case[:2] for case in cases])
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (vec_id, n_links, min_id, vec_id == min_id, 1.0)
        for vec_id, _, n_links, min_id in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(_vectors(spark, [])).collect() == []


def test_quantization_preserves_direction_at_any_scale(spark):
    unit_vectors = _l2_normalize(np.random.default_rng(11).normal(size=(61, 64)))
    vectors_df = _vectors(
        spark, enumerate((unit_vectors * np.logspace(-300, 300, 61)[:, None]).tolist())
    )
    quantized = vectors_df.select(
        "vec_id", quantize_direction(vectors_df.embedding).alias("code")
    ).toArrow()
    assert (decode_directions(quantized.sort_by("vec_id")["code"]) * unit_vectors).sum(
        axis=1
    ).min() > 0.9999


def test_greedy_search_from_medoids_returns_nearest_neighbors_in_order():
    vectors = _l2_normalize(np.random.default_rng(12).normal(size=(1000, 16))).astype(
        np.float32
    )
    points, queries = vectors[:800], vectors[800:]
    entry_points = np.tile(find_medoids(points), (len(queries), 1))
    neighbors, cosines = greedy_search(
        points, build_graph(points, 24, 24), queries, entry_points, 24
    )

    exact_cosines = queries @ points.T
    assert cosines == pytest.approx(
        np.take_along_axis(exact_cosines, neighbors, axis=1), abs=1e-6
    )
    assert (
        neighbors[:, :5] == np.argsort(-exact_cosines, axis=1)[:, :5]
    ).mean() >= 0.98


@pytest.mark.parametrize("factor, kept", [(1.0, [1, 3, NO_NODE]), (1.5, [1, 3, 4])])
def test_robust_prune_drops_candidates_occluded_by_closer_neighbor(factor, kept):
    angles = np.radians([0, 10, 20, -30, 90])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 3, 2, 1, 1, 0, NO_NODE]])
    assert robust_prune(vectors, np.array([0]), candidates, factor, 3).tolist() == [
        kept
    ]

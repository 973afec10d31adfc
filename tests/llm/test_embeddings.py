"""Test embedding deduplication and nearest-neighbor search against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from cotravel.llm.binary_codes import Quantizer
from cotravel.llm.embedding_dedup import near_duplicates
from cotravel.llm.neighbors import HashTables, nearest_neighbors
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_clustered_vectors(
    seed: int, sizes: list[int], noise: float, n_dimensions: int = 24
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = np.repeat(rng.standard_normal((len(sizes), n_dimensions)), sizes, axis=0)
    return rng.permutation(centers + noise * rng.standard_normal(centers.shape))


@pytest.mark.parametrize("cosine", [0.3, 0.98])
def test_cosine_estimates_are_unbiased_and_match_predicted_std(cosine):
    vector = np.array([[1.0, 0, 0]])
    query = np.array([[cosine, math.sqrt(1 - cosine**2), 0]])
    errors, predicted_stds = [], []
    for seed in range(400):
        quantizer = Quantizer(3, seed)
        (codes, factors), quantized_query = quantizer.encode(vector), quantizer.round(
            query
        )
        errors.append(quantizer.estimate(codes, factors, quantized_query) - cosine)
        predicted_stds.append(quantizer.deviation(factors, quantized_query, cosine))
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))
    assert 0.7 < np.std(errors) / np.mean(predicted_stds) < 1.1


@pytest.mark.parametrize("block_size", [512, 16])
def test_link_counts_and_components_match_brute_force(embeddings, block_size):
    vectors = generate_clustered_vectors(
        1, [150, 20, 5, 3, 2, 2] + [1] * 100, noise=0.1
    )
    vectors = np.vstack([vectors, vectors[:30], 3 * vectors[:5]])
    labels = np.arange(len(vectors)) % 7 // 5
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = brute_force.smallest_connected(np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in sorted(components.items())
    ]

    vectors_df = embeddings(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert (
        collect_sorted_rows(
            near_duplicates(vectors_df, within="label", block_size=block_size)
        )
        == expected
    )
    assert 0 < np.median(adjacency.sum(axis=1)) - 1 < 100


def test_skewed_duplicates_avoid_pairwise_comparison(spark):
    vector_sql = "array(1F, CAST(id % 3 * (id % 5 + 1) AS FLOAT), CAST(id % 3 DIV 2 * 9 AS FLOAT))"
    result_df = near_duplicates(
        spark.range(90_000).selectExpr("id AS vec_id", f"{vector_sql} embedding")
    )
    counts_df = (
        result_df.filter("vec_id % 3 = 0").groupBy("component_id", "n_links").count()
    )
    assert collect_sorted_rows(counts_df) == [(0, 29_999, 30_000)]


def test_invalid_or_incomparable_vectors_have_no_links(embeddings):
    isolated_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)
    ]
    isolated_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [(2, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    vectors_df = with_conflicting_columns(embeddings(isolated_rows + duplicate_rows))
    assert collect_sorted_rows(near_duplicates(vectors_df, within="label")) == [
        *((None, 2, 2, False), (2, 2, 2, True), (2, 2, 2, True)),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows),
    ]
    assert collect_sorted_rows(near_duplicates(embeddings([]))) == []


@pytest.mark.parametrize("sizes", [[1] * 3_000, [30] * 100])
def test_nearest_neighbors_meets_target_recall_with_exact_scores(embeddings, sizes):
    vectors = generate_clustered_vectors(2, sizes, noise=0.4)
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T - 3 * np.eye(len(vectors))
    vectors_df = embeddings(
        (n, vector, None) for n, vector in enumerate(vectors.tolist())
    )
    actual = collect_sorted_rows(
        nearest_neighbors(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), block_values=2_000
        )
    )

    query_ids = range(0, len(vectors), 20)
    assert [row[:2] for row in actual] == [
        (query, rank) for query in query_ids for rank in range(1, 6)
    ]
    assert all(
        abs(score - cosines[query, neighbor]) < 1e-12
        for query, _, neighbor, score in actual
    )
    expected = {
        (query, neighbor)
        for query in query_ids
        for neighbor in np.argsort(-cosines[query])[:5]
    }
    assert len(
        expected & {(query, neighbor) for query, _, neighbor, _ in actual}
    ) >= 0.93 * len(expected)


def test_probe_sequences_meet_target_recall_and_prune_most_rows():
    rng = np.random.default_rng(3)
    queries, noise = (l2_normalize(rng.standard_normal((n, 32))) for n in (500, 8_000))
    orthogonal = l2_normalize(
        noise[:500] - np.sum(noise[:500] * queries, axis=1, keepdims=True) * queries
    )
    tables = HashTables(
        np.vstack([0.8 * queries + 0.6 * orthogonal, noise[500:]]), 8, seed=0
    )
    candidates = [
        tables.rows_in(buckets[: np.searchsorted(success_probs, 0.9) + 1])
        for buckets, success_probs in zip(
            *tables.probe_sequences(queries, np.full(500, 0.8))
        )
    ]
    assert (
        0.85
        < np.mean([neighbor in rows for neighbor, rows in enumerate(candidates)])
        < 0.97
    )
    assert np.mean([len(rows) for rows in candidates]) < 2_000


def test_nearest_neighbors_handles_ties_and_invalid_rows_with_few_candidates(
    embeddings,
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [2.0, 0.0]),
        (3, [4.0, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (None, [1.0, 0.0]),
        (50, [1.0, 0.0, 0.0]),
        *enumerate(INVALID_VECTORS, start=100),
    ]
    vectors_df = with_conflicting_columns(
        embeddings((*row, None) for row in valid_rows + invalid_rows)
    )
    result_df = nearest_neighbors(vectors_df, vectors_df.filter("vec_id % 50 = 0"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 1, -1.0),
    ]
    assert collect_sorted_rows(nearest_neighbors(embeddings([]), embeddings([]))) == []


def test_nearest_neighbors_breaks_ties_by_smallest_id(spark):
    vectors_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1F, 2F) AS embedding"
    )
    actual = collect_sorted_rows(
        nearest_neighbors(vectors_df, vectors_df.filter("vec_id % 1000 = 999"))
    )
    assert Counter(row[1:3] for row in actual) == {
        (rank + 1, rank): 20 for rank in range(5)
    }

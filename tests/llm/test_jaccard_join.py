"""Test the MinHash LSH forest and the Jaccard similarity join against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cotravel.llm import duplicates
from cotravel.llm import minhash_forest as forest
from cotravel.llm.jaccard_join import drop_near_duplicates, similarity_classes
from cotravel.llm.tiles import iter_pair_chunks
from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_text


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts by successive small edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    shared_prefix = generate_text(rng, 60)
    for cluster_size in (120, 12, 5, 3, 2, 2, *[1] * 40):
        cluster = [
            f"{shared_prefix} {generate_text(rng, rng.randrange(10, 120))}".split()
        ]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = generate_text(rng, 1)
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


def make_numbered_text(n_words: int) -> str:
    return " ".join(f"w{n}" for n in range(n_words))


def test_signature_match_rate_estimates_jaccard_similarity():
    texts = [
        f"{n} ".join(make_numbered_text(size).split()) + str(n)
        for n in range(60)
        for size in (84, 104)
    ]
    signatures = forest.compute_signatures(*forest.hash_shingles(pa.array(texts), 5))
    match_rates = np.mean(signatures[::2] == signatures[1::2], axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() < 1.3 * np.sqrt(0.8 * 0.2 / signatures.shape[1])


def test_emits_each_candidate_pair_once_at_longest_common_prefix():
    signatures = (
        np.random.default_rng(1).choice([0, 200], (60, forest.DEPTH)).astype(np.uint8)
    )
    order = np.argsort(forest.compute_tree_labels(signatures).ravel())
    ranges_by_level = forest.iter_candidate_ranges(
        forest.compute_tree_labels(signatures[order]).ravel(),
        np.arange(60) == 0,
        min_depth=3,
    )
    candidates = [
        (left, right, forest.DEPTH - level)
        for level, ranges in enumerate(ranges_by_level)
        for pairs in iter_pair_chunks(*ranges)
        for left, right in zip(*pairs)
    ]
    depths = np.cumprod(signatures[order, None] == signatures[order], axis=2).sum(
        axis=2
    )
    pairs = combinations(range(60), 2)
    assert sorted(candidates) == [
        (a, b, depths[a, b]) for a, b in pairs if depths[a, b] >= 3
    ]


def test_higher_recall_reduces_min_prefix_length():
    assert [
        forest.min_prefix_length(0.8, miss_prob) for miss_prob in (1e-2, 1e-4, 1e-7)
    ] == [8, 6, 4]
    with pytest.raises(ValueError, match="recall"):
        forest.min_prefix_length(0.1, 1e-6)


@pytest.mark.parametrize(("threshold", "block_size"), [(0.8, 512), (0.6, 25)])
def test_classes_and_link_counts_match_brute_force(frame, threshold, block_size):
    texts = generate_near_duplicate_texts(1)
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    adjacency = np.array(
        [[len(a & b) / len(a | b) >= threshold for b in shingles] for a in shingles]
    )
    components = brute_force.smallest_connected(np.argwhere(adjacency).tolist())
    expected = [
        (n, root, adjacency[n].sum() - 1, n == root)
        for n, root in sorted(components.items())
    ]
    result_df = similarity_classes(
        frame(enumerate(texts), DOCS_SCHEMA), threshold, block_size=block_size
    )
    assert collect_sorted_rows(result_df) == expected


def test_threshold_is_inclusive_and_texts_are_not_truncated(frame):
    prefix = make_numbered_text(200_000)
    suffix = make_numbered_text(30_000)
    texts = [
        make_numbered_text(12),
        make_numbered_text(14),
        make_numbered_text(11),
        "a  B",
        "A\nb",
        "a b c",
    ]
    texts += [f"{prefix} {suffix.replace('w', letter)}" for letter in "xy"] + [
        f"z {prefix}"
    ]
    actual = collect_sorted_rows(
        similarity_classes(frame(enumerate(texts), DOCS_SCHEMA)).drop("kept")
    )
    assert actual[:3] == [(0, 0, 2), (1, 0, 1), (2, 0, 1)]
    assert actual[3:] == [
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 0),
        (6, 6, 1),
        (7, 6, 1),
        (8, 6, 2),
    ]


def test_skewed_duplicates_avoid_pairwise_comparison(spark):
    text_sql = "IF(id % 3 = 1, 'kato misu nero haki toka sumi', CAST(id DIV 100 AS STRING)) AS text"
    result_df = similarity_classes(
        spark.range(60_000).selectExpr("id AS doc_id", text_sql)
    )
    counts_df = (
        result_df.filter("doc_id % 3 = 1").groupBy("class_id", "n_links").count()
    )
    assert collect_sorted_rows(counts_df) == [(1, 19_999, 20_000)]


def test_long_chain_is_not_replicated_to_every_block(frame, monkeypatch):
    words = make_numbered_text(20_000).split()
    copy_into_tiles = duplicates.copy_into_tiles
    row_counts = []

    def copy_and_count(blocked_df, content):
        row_counts.append(copy_into_tiles(blocked_df, content).count())
        return copy_into_tiles(blocked_df, content)

    monkeypatch.setattr(duplicates, "copy_into_tiles", copy_and_count)
    chain_df = frame(
        [(n, " ".join(words[10 * n : 10 * n + 100])) for n in range(1_500)], DOCS_SCHEMA
    )
    counts_df = (
        similarity_classes(chain_df, block_size=10)
        .groupBy("class_id", "n_links")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(0, 1, 2), (0, 2, 1_498)]
    assert row_counts[-1] < 10 * 1_500


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    isolated_rows = [
        (doc_id, doc_id, 0, True)
        for doc_id in (None, None, -(2**63), *range(9001, 9006))
    ]
    expected = [*isolated_rows, *[(9006, 9006, 1, True)] * 2, (9007, 9007, 0, True)]
    assert collect_sorted_rows(similarity_classes(odd_docs)) == expected
    assert collect_sorted_rows(drop_near_duplicates(no_docs)) == []


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(odd_docs):
    extra_columns = [f"`{name}`" for name in odd_docs.columns[2:]]
    uppercase_df = odd_docs.filter("doc_id = 9005").selectExpr(
        "NULL", "upper(text)", *extra_columns
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(uppercase_df))
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        odd_docs.distinct()
    )

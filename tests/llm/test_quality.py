"""Tests for text statistics, kernel approximation, calibration and held-out model accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cotravel.llm import quality
from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, generate_text

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, label INT"

# Both very short and very long texts count as low quality, which a linear model cannot learn.
TEXT_CORRUPTIONS = [
    lambda words: [word.upper() for word in words],
    lambda words: [f"{word}###" for word in words],
    lambda words: [word for word in words[:9] for _ in range(8)],
    lambda words: words[:3],
    lambda words: words * 30,
]


def generate_labelled_texts(seed: int, n_docs: int) -> list[tuple[int, str, int]]:
    rng, docs = random.Random(seed), []
    for doc_id in range(n_docs):
        words = generate_text(rng, rng.randrange(40, 120)).split()
        label = doc_id % 2
        docs.append(
            (
                doc_id,
                " ".join(words if label else rng.choice(TEXT_CORRUPTIONS)(words)),
                label,
            )
        )
    return docs


def with_quality_statistics(docs):
    return docs.withColumn("statistics", quality.text_statistics("text"))


def collect_scores(docs, model) -> list[tuple]:
    return collect_sorted_rows(
        with_quality_statistics(docs).select(
            "doc_id", quality.score("statistics", model)
        )
    )


def test_text_statistics_match_expected_values(frame):
    [(_, _, values)] = collect_sorted_rows(
        with_quality_statistics(frame([(1, "go go\nGO 12 | é.")], DOCS_SCHEMA))
    )
    assert dict(zip(quality.STATISTICS, values)) == pytest.approx(
        {
            "log_words": math.log(6),
            "log_word_length": math.log(1 + 11 / 6),
            "digit_share": 2 / 12,
            "symbol_share": 2 / 12,
            "letterless_word_share": 2 / 6,
            "upper_case_word_share": 1 / 6,
            "sentence_end_share": 1 / 6,
            "line_break_share": 1 / 7,
            "distinct_word_share": 5 / 6,
            "top_word_share": 1 / 6,
            "stutter_share": 1 / 6,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((20, 3))
    feature_map = quality.FourierMap(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 5_000))
    )
    features = feature_map(pa.array(points.tolist()))
    kernel = np.exp(-np.sum((points[:, None] - points) ** 2, axis=2) / (2 * 2**2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_violators_by_weight():
    fitted = quality.isotonic_regression(
        np.array([0.1, 0.6, 0.9, 0.1, 1.0]), np.array([1, 1, 1, 2, 5])
    )
    assert fitted == pytest.approx([0.1, 0.425, 0.425, 0.425, 1.0])


def test_model_classifies_held_out_texts_regardless_of_partitioning(
    frame, odd_docs, no_docs
):
    invalid_rows = [(*row, None) for row in EDGE_CASE_DOCS[:5]] + [(1, None, 1)]
    train_df = with_quality_statistics(
        frame(generate_labelled_texts(1, 400) + invalid_rows, LABELLED_SCHEMA)
    )
    model = quality.fit(train_df)
    held_out = generate_labelled_texts(2, 200)
    scores = collect_scores(frame(held_out, LABELLED_SCHEMA), model)
    assert (
        np.mean([(score >= 0.7) == row[2] for (_, score), row in zip(scores, held_out)])
        >= 0.98
    )
    assert quality.fit(train_df.repartition(3)).weights == pytest.approx(
        model.weights, abs=1e-6
    )

    edge_case_scores = collect_scores(odd_docs, model)
    assert len(edge_case_scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )
    assert [
        score for doc_id, score in edge_case_scores if doc_id in (9001, 9002, 9003)
    ] == [0, 0, 0]
    assert collect_scores(no_docs, model) == []


def test_scores_are_calibrated_to_noisy_label_rates(frame):
    rng = random.Random(3)
    docs = generate_labelled_texts(3, 1_500)
    noisy_docs = [
        (doc_id, text, int(rng.random() < 0.2 + 0.6 * label))
        for doc_id, text, label in docs
    ]
    model = quality.fit(with_quality_statistics(frame(noisy_docs, LABELLED_SCHEMA)))
    scores = [
        score
        for _, score in collect_scores(
            frame(generate_labelled_texts(4, 200), LABELLED_SCHEMA), model
        )
    ]
    assert (np.mean(scores[::2]), np.mean(scores[1::2])) == pytest.approx(
        (0.2, 0.8), abs=0.06
    )


@pytest.mark.parametrize(("examples", "expected"), [([], 0.5), ([(1, "kato", 1)], 1.0)])
def test_insufficient_training_data_yields_constant_score(frame, examples, expected):
    model = quality.fit(with_quality_statistics(frame(examples, LABELLED_SCHEMA)))
    assert collect_scores(frame([(1, "misu nero")], DOCS_SCHEMA), model) == [
        (1, expected)
    ]

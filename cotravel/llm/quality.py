"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel. Each partition
computes partial sums of the normal equations, so training uses all labelled rows while the linear
system stays a fixed size. Calibration uses leave-one-out scores, which have a closed form for ridge
regression, so no holdout set is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.llm.arrays import offsets_to_segment_ids, reduce_segments
from cotravel.llm.tasks import apply_text_kernel
from cotravel.llm.text import (
    LETTER,
    NUMBER,
    OTHER,
    byte_classes,
    spaced_words,
    to_utf8_buffers,
)
from cotravel.scratch import materialize_with_metric
from cotravel.workers import map_batches

THRESHOLD = 0.7

STATISTICS = (
    "log_words",
    "log_word_length",
    "digit_share",
    "symbol_share",
    "letterless_word_share",
    "upper_case_word_share",
    "sentence_end_share",
    "line_break_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
)

_SENTENCE_END_PATTERN = "[.!?。！？]$"
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 6
_BINS_PER_UNIT = 200
_ROWS_PER_CHUNK = 2_048


class FourierMap(NamedTuple):
    """Features whose inner products approximate a Gaussian kernel on standardized statistics."""

    center: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.center))
        z_scores = np.clip(
            (matrix - self.center) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


class QualityModel(NamedTuple):
    """A fitted ridge model and its calibration curve.

    The raw score is ``prior + features @ weights``. Calibration maps the raw scores in ``knots``
    to the probabilities in ``chances``.
    """

    features: FourierMap
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray


def text_statistics(text: Column | str) -> Column:
    """Return ``STATISTICS`` for the full text as an array, or null if it is null or blank."""
    return apply_text_kernel(_compute_statistics, "ARRAY<DOUBLE>", text)


def fit(
    examples: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows with non-null ``statistics`` and a 0/1 ``label``, including duplicates.

    ``bandwidth`` is the kernel bandwidth in standard deviations. With only one class, the model
    predicts that label for every text. With no examples, it predicts 0.5.
    """
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    training_data = examples.select(
        "statistics", F.col("label").cast("double")
    ).dropna()
    summary = F.struct(
        F.avg("label").alias("prior"),
        F.array(*map(F.avg, stat_cols)).alias("center"),
        F.array(*map(F.stddev_pop, stat_cols)).alias("deviation"),
    )
    training_data, (prior, means, stddevs) = materialize_with_metric(
        training_data, summary
    )
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(stat_cols), n_frequencies)
    )
    if prior is None:
        default_features = FourierMap(
            np.zeros(len(stat_cols)), np.ones(len(stat_cols)), frequencies
        )
        return QualityModel(
            default_features, 0.5, np.zeros(2 * n_frequencies), *np.full((2, 1), 0.5)
        )

    features = FourierMap(
        np.array(means), np.maximum(stddevs, _MIN_STDDEV), frequencies
    )
    partial_sums = map_batches(
        training_data, _normal_equations, "cell BIGINT, part DOUBLE", features, prior
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    equations = totals["total"].to_numpy().reshape(2 * n_frequencies, -1)
    inverse = np.linalg.inv(equations[:, :-1] + l2_penalty * np.eye(len(equations)))
    weights = inverse @ equations[:, -1]

    ridge_args = (features, prior, weights, inverse)
    loo_scores = map_batches(
        training_data, _leave_one_out_scores, "score DOUBLE, label DOUBLE", *ridge_args
    )
    score_bin = F.round(F.col("score") * _BINS_PER_UNIT) / _BINS_PER_UNIT
    bins = loo_scores.groupBy(score_bin).agg(F.avg("label"), F.count("*")).collect()
    knots, positive_rates, bin_counts = np.transpose(sorted(bins))
    return QualityModel(
        features, prior, weights, knots, isotonic_regression(positive_rates, bin_counts)
    )


def score(statistics: Column | str, model: QualityModel) -> Column:
    """Return the calibrated probability of label 1 from ``statistics`` alone; 0 for blank text."""

    def predict_proba(stats: pa.Array) -> pa.Array:
        valid = stats.drop_null()
        starts = range(0, len(valid) + 1, _ROWS_PER_CHUNK)
        ridge_scores = [
            model.features(valid.slice(i, _ROWS_PER_CHUNK)) @ model.weights
            for i in starts
        ]
        probs = np.zeros(len(stats))
        is_valid = stats.is_valid().to_numpy(zero_copy_only=False)
        probs[is_valid] = np.interp(
            model.prior + np.hstack(ridge_scores), model.knots, model.chances
        )
        return pa.array(probs.round(6))

    return F.arrow_udf(predict_proba, "DOUBLE")(statistics)


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, using pool adjacent violators."""
    blocks: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        length = 1
        while blocks and blocks[-1][0] > mean:
            prev_mean, prev_weight, prev_length = blocks.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, length = weight + prev_weight, length + prev_length
        blocks.append((mean, weight, length))
    return np.array([mean for mean, _, length in blocks for _ in range(length)])


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = spaced_words(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def sum_by_doc(word_values: pa.Array | np.ndarray) -> np.ndarray:
        return reduce_segments(np.asarray(word_values)[words.slots], words.bounds)

    data, word_offsets = to_utf8_buffers(words.distinct)
    classes = byte_classes(data)
    n_bytes = np.maximum(sum_by_doc(np.diff(word_offsets)), 1)

    doc_word_keys = offsets_to_segment_ids(words.bounds) << 32 | words.slots
    is_adjacent_repeat = np.diff(doc_word_keys, prepend=-1) == 0
    doc_word_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
    doc_offsets = np.searchsorted(doc_word_keys, np.arange(len(texts) + 1) << 32)
    n_line_breaks = pc.count_substring(texts, "\n").to_numpy()

    columns = {
        "log_words": np.log(n_words),
        "log_word_length": np.log1p(
            sum_by_doc(pc.utf8_length(words.distinct)) / n_words
        ),
        "digit_share": sum_by_doc(reduce_segments(classes == NUMBER, word_offsets))
        / n_bytes,
        "symbol_share": sum_by_doc(reduce_segments(classes == OTHER, word_offsets))
        / n_bytes,
        "letterless_word_share": sum_by_doc(
            reduce_segments(classes == LETTER, word_offsets) == 0
        )
        / n_words,
        "upper_case_word_share": sum_by_doc(pc.utf8_is_upper(words.distinct)) / n_words,
        "sentence_end_share": sum_by_doc(
            pc.match_substring_regex(words.distinct, _SENTENCE_END_PATTERN)
        )
        / n_words,
        "line_break_share": n_line_breaks / (n_line_breaks + n_words),
        "distinct_word_share": np.diff(doc_offsets) / n_words,
        "top_word_share": (reduce_segments(term_counts, doc_offsets, np.maximum) - 1)
        / n_words,
        "stutter_share": reduce_segments(is_adjacent_repeat, words.bounds) / n_words,
    }
    matrix = np.column_stack([columns[name] for name in STATISTICS])
    offsets = np.arange(len(texts) + 1) * len(STATISTICS)
    is_blank = np.diff(words.bounds) == 0
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(is_blank))


def _iter_training_batches(
    batches: Iterator[pa.RecordBatch], features: FourierMap
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(start, _ROWS_PER_CHUNK)
            yield features(chunk["statistics"]), chunk["label"].to_numpy()


def _normal_equations(
    batches: Iterator[pa.RecordBatch], features: FourierMap, prior: float
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's Gram matrix augmented with the right-hand side, one row per entry."""
    sums = sum(
        design_matrix.T @ np.column_stack([design_matrix, labels - prior])
        for design_matrix, labels in _iter_training_batches(batches, features)
    )
    if np.ndim(sums):
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})


def _leave_one_out_scores(
    batches: Iterator[pa.RecordBatch],
    features: FourierMap,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each row's leave-one-out score, clipped to limit the number of calibration bins."""
    for design_matrix, labels in _iter_training_batches(batches, features):
        leverage = np.sum(design_matrix @ inverse * design_matrix, axis=1)
        scores = (prior + design_matrix @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch({"score": scores.clip(-1, 2), "label": labels})

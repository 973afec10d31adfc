"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

A token is a run of letters and digits. Its features are the lowercased word and its prefixes, so
unseen forms of a known stem are tagged too. The CRF is trained on token labels. If only document
labels are available, the tokens of toxic documents are weakly labelled using *cue features*:
features that are many times more frequent in toxic documents than in clean ones.

Scoring takes a single scan. Forward-backward computes each token's marginal probability of being
toxic, and consecutive likely tokens form the spans. A document is scored by the passage with the
highest expected number of toxic tokens, so additional clean text cannot dilute the score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.llm import crf
from cotravel.llm.arrays import offsets_to_segment_ids, reduce_segments
from cotravel.llm.labels import sample_documents
from cotravel.llm.optimize import minimize, sigmoid
from cotravel.llm.tasks import (
    SLICE_BYTES,
    sanitize_text,
    apply_text_kernel,
    slice_texts_by_bytes,
)
from cotravel.llm.text import Words, is_continuation, plain_words, to_utf8_buffers
from cotravel.operators.frames import union_all

THRESHOLD = 0.7

_RESULT_TYPE = "STRUCT<score: DOUBLE, spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>>"
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_PASSAGE_WORDS = 200

# Toxic tokens are rare, so the CRF trains on a sample of short chains stratified by token kind.
_CHAIN_WORDS = 6
_KINDS = _ORDINARY, _SUSPECT, _MISTAKEN = range(3)
_NEAR_MISS_THRESHOLD = 0.05

# A cue feature's toxic-to-clean frequency ratio must exceed this value.
_CUE_RATIO = 10
_EXPECTED_FALSE_CUES = 10
_MIN_CUE_EVIDENCE = 4.0
_MAX_CUE_COUNT_PER_TEXT = 2.0

_CALIBRATION_REG_PARAM = 0.02


class Tagger(NamedTuple):
    """A feature vocabulary (``features``) and a CRF (``field``) with one weight per feature."""

    features: pa.Array
    field: crf.CrfModel


class ToxicityModel(NamedTuple):
    """A tagger and the logistic ``calibration`` that maps its marginals to a document score."""

    tagger: Tagger
    calibration: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_documents: int = 4_000,
    max_bytes: int = 4 << 20,
    max_tokens: int = 120_000,
) -> ToxicityModel:
    """Train on the ``text`` of ``docs``, given one 0/1 ``label`` per ``doc_id`` in ``labels``.

    ``spans`` names a column of ``docs`` with annotated spans, in the format returned by
    ``score_toxicity``. If omitted, token labels are derived from cue features.

    The sample is limited to ``max_documents`` ids and ``max_bytes`` of distinct, untruncated texts
    per label. The CRF trains on at most ``max_tokens`` of their tokens. If the sample has no toxic
    tokens, all scores are 0.
    """
    sample = _collect_sample(docs, labels, spans, max_documents, max_bytes)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    # Release unused memory after each step, or Arrow would retain it while the next one allocates.
    words = plain_words(texts)
    pa.default_memory_pool().release_unused()
    feature_names, feature_ids = _extract_features(words.distinct)
    pa.default_memory_pool().release_unused()
    if spans:
        is_suspect = tags = _span_overlap_mask(
            texts, words, sample["spans"].combine_chunks()
        )
    else:
        in_toxic_text = is_toxic[offsets_to_segment_ids(words.bounds)]
        is_suspect = _select_cue_features(words, feature_ids, in_toxic_text)[
            feature_ids
        ].any(axis=1)[words.slots]
        tags = is_suspect & in_toxic_text

    def train_tagger(token_kinds: np.ndarray) -> Tagger:
        token_indices, is_chain_start = _sample_training_chains(
            words.bounds, token_kinds, max_tokens
        )
        seen_words, word_ids = np.unique(
            words.slots[token_indices], return_inverse=True
        )
        seen_features, remapped_ids = np.unique(
            feature_ids[seen_words], return_inverse=True
        )
        return Tagger(
            feature_names.take(seen_features),
            crf.fit(remapped_ids, word_ids, is_chain_start, tags[token_indices]),
        )

    # Hard negative mining: find clean tokens that the first tagger flags, then retrain with them.
    token_kinds = np.where(is_suspect, _SUSPECT, _ORDINARY).astype(np.int8)
    tagger = train_tagger(token_kinds)
    if not tags.any():
        return ToxicityModel(tagger, np.array([-np.inf, 0, 0]))
    is_flagged = np.hstack(
        [
            marginals > _NEAR_MISS_THRESHOLD
            for marginals, _ in _tag_sample(texts, tagger)
        ]
    )
    tagger = train_tagger(np.where(is_flagged & ~tags, _MISTAKEN, token_kinds))
    doc_features = np.vstack(
        [_calibration_features(*batch) for batch in _tag_sample(texts, tagger)]
    )
    return ToxicityModel(tagger, _calibrate(doc_features, is_toxic))


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct with the text's overall ``score`` from 0 to 1 and its toxic ``spans``.

    Spans are zero-based character ranges from ``start`` to ``end`` (exclusive). A text that is null
    or has no tokens scores 0 and has no spans. The result is deterministic, and no other column is
    read.
    """
    return apply_text_kernel(_judge, _RESULT_TYPE, text, model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged."""
    return docs.filter(score_toxicity("text", model)["score"] < threshold)


def _collect_sample(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None,
    max_documents: int,
    max_bytes: int,
) -> pa.Table:
    columns = [
        sanitize_text("text").alias("text"),
        *([F.col(spans).alias("spans")] if spans else []),
    ]
    sample = union_all(
        sample_documents(docs, labels.filter(F.col("label") == label), max_documents)
        .select(*columns)
        .withColumn("label", F.lit(label))
        for label in (0, 1)
    )
    # Sort large texts last so that they cannot exhaust the byte budget ahead of the others.
    n_bytes = F.octet_length("text")
    sort_keys = [n_bytes > max_bytes // 16, F.xxhash64("text")]
    label_window = Window.partitionBy("label").orderBy(*sort_keys)
    eligible = sample.filter(n_bytes <= max_bytes).distinct()
    within_budget = eligible.withColumn(
        "used", F.sum(n_bytes).over(label_window)
    ).filter(F.col("used") <= max_bytes)
    return within_budget.toArrow().sort_by(
        [("label", "ascending"), ("used", "ascending")]
    )


def _extract_features(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the feature vocabulary and one row of feature ids per word.

    Prefix features end in a dash. If a word is too short for a prefix, the feature is a bare dash.
    """
    lowercased = pc.utf8_lower(words)
    lengths = pc.utf8_length(lowercased)
    prefixes = (
        pc.if_else(
            pc.greater(lengths, size), pc.utf8_slice_codeunits(lowercased, 0, size), ""
        )
        for size in _PREFIX_LENGTHS
    )
    columns = [
        lowercased,
        *(pc.binary_join_element_wise(prefix, "", "-") for prefix in prefixes),
    ]
    encoded = pa.concat_arrays(columns).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().reshape(len(columns), -1).T


def _select_cue_features(
    words: Words, feature_ids: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the cue features.

    The significance threshold grows with the vocabulary size to correct for multiple comparisons.
    Words are deduplicated by their left and right neighbors, and feature counts are capped per
    text, so a toxic text's words don't become cues because it is long or has many near-duplicates.
    """
    n_words = len(feature_ids)
    n_features = feature_ids.max(initial=-1) + 1
    word_ids = words.slots.astype(np.int64)
    text_ids = offsets_to_segment_ids(words.bounds)
    context_keys = (
        np.roll(word_ids, 1) * n_words + np.roll(word_ids, -1)
    ) * n_words + word_ids

    def count_features(mask: np.ndarray) -> tuple[np.ndarray, int]:
        token_indices = np.flatnonzero(mask)[
            np.unique(context_keys[mask], return_index=True)[1]
        ]
        counts = np.zeros(n_features)
        for column in feature_ids.T:
            text_feature_keys = (
                text_ids[token_indices] * n_features + column[word_ids[token_indices]]
            )
            text_feature_keys, key_counts = np.unique(
                text_feature_keys, return_counts=True
            )
            np.add.at(
                counts,
                text_feature_keys % n_features,
                np.minimum(key_counts, _MAX_CUE_COUNT_PER_TEXT),
            )
        return counts, len(token_indices) + 1

    (toxic_counts, n_toxic), (clean_counts, n_clean) = count_features(
        in_toxic_text
    ), count_features(~in_toxic_text)
    pooled_rate = np.maximum(toxic_counts + clean_counts, 1) / (n_toxic + n_clean)
    log_likelihood_ratio = toxic_counts * np.log(
        np.maximum(toxic_counts, 1) / (pooled_rate * n_toxic)
    )
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (pooled_rate * n_clean)
    )
    is_significant = log_likelihood_ratio >= max(
        np.log1p(n_words / _EXPECTED_FALSE_CUES), _MIN_CUE_EVIDENCE
    )
    return is_significant & (
        toxic_counts / n_toxic > _CUE_RATIO * clean_counts / n_clean
    )


def _span_overlap_mask(texts: pa.Array, words: Words, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a span in their text."""
    starts, ends = _byte_to_char_offsets(
        texts, offsets_to_segment_ids(words.bounds), words.starts, words.ends
    )
    overlaps = np.zeros(len(starts), bool)
    for token_start, token_end, text_spans in zip(
        words.bounds, words.bounds[1:], spans.to_pylist()
    ):
        for span in text_spans or ():
            if span and None not in (span["start"], span["end"]):
                tokens = slice(token_start, token_end)
                overlaps[tokens] |= (starts[tokens] < span["end"]) & (
                    ends[tokens] > span["start"]
                )
    return overlaps


def _sample_training_chains(
    bounds: np.ndarray, token_kinds: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample short chains with an equal quota per token kind.

    Return the sampled token indices and a mask of those that start a chain.
    """
    is_chain_start = (
        np.arange(len(token_kinds)) - bounds[offsets_to_segment_ids(bounds)]
    ) % _CHAIN_WORDS == 0
    chain_kinds = reduce_segments(
        token_kinds,
        np.append(np.flatnonzero(is_chain_start), len(token_kinds)),
        np.maximum,
    )
    shuffled = np.random.default_rng(0).permutation(len(chain_kinds))
    is_sampled = np.zeros(len(chain_kinds), bool)
    chains_per_kind = max_tokens // (len(_KINDS) * _CHAIN_WORDS)
    for kind in _KINDS:
        is_sampled[shuffled[chain_kinds[shuffled] == kind][:chains_per_kind]] = True
    token_indices = np.flatnonzero(is_sampled[np.cumsum(is_chain_start) - 1])
    return token_indices, is_chain_start[token_indices]


def _compute_marginals(words: Words, tagger: Tagger) -> np.ndarray:
    feature_names, feature_ids = _extract_features(words.distinct)
    weight_indices = (
        pc.index_in(feature_names, tagger.features)
        .fill_null(len(tagger.features))
        .to_numpy()
    )
    scores = (
        np.append(tagger.field.weights, 0)[weight_indices][feature_ids].sum(axis=1)
        + tagger.field.bias
    )
    is_chain_start = _text_boundary_mask(words.bounds)[:-1]
    return crf.forward_backward(
        scores[words.slots], is_chain_start, tagger.field.bond
    ).marginals


def _tag_sample(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token marginals and text bounds of the sample in small batches."""
    for batch_slice in slice_texts_by_bytes(texts, SLICE_BYTES // 4):
        words = plain_words(texts[batch_slice])
        yield _compute_marginals(words, tagger), words.bounds


def _calibration_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, per text, an intercept and the toxic mass and density of its most toxic passage.

    Marginals are squared so that many low probabilities don't add up to one confident detection.
    """
    token_counts = np.diff(bounds)
    positions = np.arange(len(marginals))
    prefix_sums = np.append(0, np.cumsum(marginals**2))
    passage_ends = np.minimum(
        positions + _PASSAGE_WORDS, np.repeat(bounds[1:], token_counts)
    )
    mass = reduce_segments(
        prefix_sums[passage_ends] - prefix_sums[:-1], bounds, np.maximum
    )
    density = mass / np.clip(token_counts, 1, _PASSAGE_WORDS)
    return np.column_stack(
        [np.ones(len(token_counts)), np.log1p(mass), np.log1p(100 * density)]
    )


def _calibrate(doc_features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = doc_features @ weights
        l2_gradient = _CALIBRATION_REG_PARAM * weights
        loss = (
            np.sum(np.logaddexp(0, log_odds) - is_toxic * log_odds)
            + l2_gradient @ weights / 2
        )
        return loss, (sigmoid(log_odds) - is_toxic) @ doc_features + l2_gradient

    return minimize(objective, doc_features.shape[1], max_evaluations=200)


def _judge(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words = plain_words(texts)
    marginals = _compute_marginals(words, model.tagger)
    scores = sigmoid(_calibration_features(marginals, words.bounds) @ model.calibration)
    scores = np.where(np.diff(words.bounds) > 0, scores.round(6), 0)
    spans = _extract_tagged_spans(texts, words, marginals > 0.5)
    return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def _extract_tagged_spans(texts: pa.Array, words: Words, tags: np.ndarray) -> pa.Array:
    """Merge consecutive tagged tokens into spans, as one list of character ranges per text."""
    continues_span = ~_text_boundary_mask(words.bounds)
    continues_span[1:-1] &= tags[1:] & tags[:-1]
    first_tokens = np.flatnonzero(tags & ~continues_span[:-1])
    last_tokens = np.flatnonzero(tags & ~continues_span[1:])
    text_ids = np.searchsorted(words.bounds, first_tokens, "right") - 1
    offsets = _byte_to_char_offsets(
        texts, text_ids, words.starts[first_tokens], words.ends[last_tokens]
    )
    spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(first_tokens, words.bounds), spans)


def _text_boundary_mask(bounds: np.ndarray) -> np.ndarray:
    """Mark the positions before, between and after tokens where a text starts or ends."""
    is_boundary = np.zeros(bounds[-1] + 1, bool)
    is_boundary[bounds] = True
    return is_boundary


def _byte_to_char_offsets(
    texts: pa.Array, text_ids: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert batch-relative byte offsets to character offsets within the texts at ``text_ids``."""
    data, bounds = to_utf8_buffers(texts)
    continuation_offsets = np.flatnonzero(is_continuation(data))
    text_starts = (bounds - np.searchsorted(continuation_offsets, bounds))[text_ids]
    return [
        offsets - np.searchsorted(continuation_offsets, offsets) - text_starts
        for offsets in byte_offsets
    ]

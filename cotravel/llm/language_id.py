"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by a sample of labelled text, stored as a suffix automaton. A text is
split into the longest phrases that occur in the sample. The phrase count times the log of the
sample size estimates the cost of encoding the text in that language, and the language with the
lowest cost is predicted.

Text is normalized to lowercase letters, with each run of other characters collapsed to a single
separator. Texts are parsed in full, in fixed-length chunks (*lanes*) processed in lockstep, so the
cost per byte does not grow with text length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
)
from cotravel.llm.labels import lowest_hash_prefilter
from cotravel.llm.suffix_automaton import PADDING, Parser, build_parser, count_phrases
from cotravel.llm.tasks import sanitize_text, apply_text_kernel
from cotravel.llm.text import LETTER, byte_classes, to_utf8_buffers
from cotravel.scratch import materialize, materialize_with_count

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_RESULT_TYPE = "STRUCT<lang: STRING, score: DOUBLE, match_length: DOUBLE>"
_LANE_BYTES = 256
_PASSAGE_PATTERN = r"\p{L}.{0,100}\p{L}{0,20}"
_HOLDOUT_FRACTION = 0.2
# Names, quotations and code can raise the phrase count to this multiple of the expected count.
_PHRASE_SLACK = 1.5


class LanguageModel(NamedTuple):
    """Languages sorted by name, with their parsers, phrase costs and training samples."""

    languages: list[str]
    parsers: list[Parser]
    phrase_costs: np.ndarray
    samples: list[bytes]


def fit(
    docs: DataFrame,
    max_documents: int = 500,
    sample_bytes: int = 32_000,
    total_bytes: int = 512_000,
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` that have a ``lang`` and a ``text`` containing a letter.

    Sampling is bounded and depends only on hashes of the text. Each language uses up to
    ``max_documents`` distinct texts, and takes ``sample_bytes`` of their distinct passages, or an
    equal share of ``total_bytes`` if that is smaller. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled = (
        docs.select(F.col("lang").cast("string"), sanitize_text("text").alias("text"))
        .filter(F.isnotnull("lang") & _has_letter("text"))
        .withColumn("draw", F.xxhash64("text"))
    )
    text_hashes = materialize(labelled.select("lang", "draw").distinct())
    language_counts, n_languages = materialize_with_count(
        text_hashes.groupBy("lang").count()
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, and a model holds {MAX_LANGUAGES}"
        )
    sampled_hashes = (
        text_hashes.join(F.broadcast(language_counts), "lang")
        .filter(lowest_hash_prefilter(F.col("draw"), max_documents, F.col("count")))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= max_documents)
    )

    texts = labelled.join(F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
    samples = _collect_samples(
        texts, min(sample_bytes, total_bytes // max(n_languages, 1))
    )
    log_sizes = np.log([len(sample) + 1 for sample in samples.values()])
    parsers = [build_parser(sample) for sample in samples.values()]
    costs = log_sizes / log_sizes.max(initial=1)
    return LanguageModel(list(samples), parsers, costs, list(samples.values()))


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of ``lang``, ``score`` and ``match_length`` for the whole text.

    The score is the predicted language's normalized likelihood, and the match length is its mean
    phrase length in bytes. Ties are broken by language name. A text that is null or has no letters
    gets ``und`` with zeros, as does every text if the model has no languages. No other column is
    read.
    """
    return apply_text_kernel(_identify_batch, _RESULT_TYPE, text, model)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_match_length: float = 2.0
) -> DataFrame:
    """Return the rows whose ``text`` is in a language known to the model, unchanged.

    Drops texts without letters, as well as unknown scripts and noise, whose matches average little
    more than one byte. A short text that fits several languages equally well is kept. If the model
    has no languages, every text containing a letter is kept.

    Unknown languages in a known script are also dropped: a text's matches must be at least two
    thirds as long as those of held-out passages in its closest language. Shorter texts get a wider
    tolerance.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    rates = np.array([_holdout_phrase_rate(sample) for sample in model.samples])
    return docs.filter(
        apply_text_kernel(
            _is_known_language, "BOOLEAN", "text", model, rates, min_match_length
        )
    )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _collect_samples(texts: DataFrame, sample_bytes: int) -> dict[str, bytes]:
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0))
    passage_bytes = F.octet_length("passage")
    window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    sampled_passages = (
        texts.select("lang", passage.alias("passage"))
        .distinct()
        .withColumn("before", F.sum(passage_bytes).over(window) - passage_bytes)
        .filter(F.col("before") < sample_bytes)
        .select("lang", "before", "passage")
    )
    passages: dict[str, list[str]] = {}
    for language, _, text in sorted(sampled_passages.collect()):
        passages.setdefault(language, []).append(f"{text} ")
    return {
        name: _extract_letters(pa.array(parts))[0].tobytes()
        for name, parts in passages.items()
    }


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase letter bytes of the texts, and the text offsets.

    Each run of non-letters that follows a letter is replaced by a single zero byte.
    """
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    is_letter = byte_classes(data) == LETTER
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    return (data * is_letter)[keep_mask], sizes_to_offsets(
        reduce_segments(keep_mask, offsets)
    )


def _split_into_lanes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded fixed-length lanes (one per column) and per-text lane offsets."""
    lane_offsets = sizes_to_offsets(-(-np.diff(offsets) // _LANE_BYTES))
    text_ids = offsets_to_segment_ids(lane_offsets)
    starts = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - lane_offsets[text_ids]) * _LANE_BYTES
    )
    lanes = sliding_window_view(np.pad(data, (0, _LANE_BYTES)), _LANE_BYTES)[starts]
    lanes[np.arange(_LANE_BYTES) >= (offsets[text_ids + 1] - starts)[:, None]] = PADDING
    return np.ascontiguousarray(lanes.T), lane_offsets


def _holdout_phrase_rate(sample: bytes) -> float:
    """Return the phrases per byte of a sample's held-out tail, parsed against the rest.

    A holdout shorter than one lane is too small to be reliable, so the maximum rate is returned.
    """
    holdout_bytes = int(len(sample) * _HOLDOUT_FRACTION)
    if holdout_bytes < _LANE_BYTES:
        return 1.0
    lanes, _ = _split_into_lanes(
        np.frombuffer(sample[-holdout_bytes:], np.uint8), np.array([0, holdout_bytes])
    )
    return (
        count_phrases(lanes, build_parser(sample[:-holdout_bytes])).sum()
        / holdout_bytes
    )


def _is_known_language(
    texts: pa.Array, model: LanguageModel, rates: np.ndarray, min_match_length: float
) -> pa.Array:
    """Return whether each text is in a language known to the model.

    Each lane is scored against its own closest language, so a mix of known languages passes.
    """
    data, offsets = _extract_letters(texts)
    lanes, lane_offsets = _split_into_lanes(data, offsets)
    phrase_counts = np.array([count_phrases(lanes, parser) for parser in model.parsers])
    best_language = (phrase_counts * model.phrase_costs[:, None]).argmin(axis=0)
    n_phrases = reduce_segments(
        phrase_counts[best_language, np.arange(len(best_language))], lane_offsets
    )
    expected_phrases = reduce_segments(
        rates[best_language] * (lanes != PADDING).sum(axis=0), lane_offsets
    )
    # A count's standard deviation is about its square root. Allow three sigma for short texts.
    max_phrases = _PHRASE_SLACK * expected_phrases + 3 * np.sqrt(expected_phrases)
    meets_min_length = np.diff(offsets) >= min_match_length * n_phrases
    return pa.array((n_phrases > 0) & (n_phrases <= max_phrases) & meets_min_length)


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    data, offsets = _extract_letters(texts)
    lanes, lane_offsets = _split_into_lanes(data, offsets)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores, match_lengths = np.zeros((2, len(texts)))
    if model.languages:
        has_letters = np.diff(offsets) > 0
        phrase_counts = (count_phrases(lanes, parser) for parser in model.parsers)
        n_phrases = np.transpose(
            [reduce_segments(counts, lane_offsets) for counts in phrase_counts]
        )[has_letters]
        costs = n_phrases * model.phrase_costs
        best_idx = np.arange(len(costs)), costs.argmin(axis=1)
        predictions[has_letters] = np.array(model.languages, object)[best_idx[1]]
        scores[has_letters] = 1 / np.exp(costs[best_idx][:, None] - costs).sum(axis=1)
        match_lengths[has_letters] = np.diff(offsets)[has_letters] / n_phrases[best_idx]
    columns = [pa.array(predictions, pa.string()), scores.round(6), match_lengths]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "match_length"])

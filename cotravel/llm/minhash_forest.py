"""Word shingling, MinHash signatures and an LSH forest over the signatures.

The forest follows Bawa, Condie and Ganesan (WWW 2005). A signature is split into one *label* per
tree, with one byte per MinHash value. Sorted labels form a prefix trie: a branch is a run of labels
with a common prefix. Two sets with Jaccard similarity ``s`` share ``d`` leading bytes with
probability ``s**d``.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cotravel.llm.arrays import (
    sizes_to_offsets,
    balanced_slices,
    concat_ranges,
    run_ends,
)
from cotravel.llm.text import spaced_words

N_TREES = 32
DEPTH = 8
DIGIT_BITS = 8

_N_HASHES = N_TREES * DEPTH
_SKETCH_BITS = 2
_SHINGLES_PER_CHUNK = 1 << 16
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_GOLDEN_RATIO_32 = 0x9E3779B9


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle, and the offsets of each text.

    Texts are lowercased and split on whitespace. A text with fewer than ``width`` words yields a
    single shingle, or none if it has no words.
    """
    words = spaced_words(pc.utf8_lower(texts))
    distinct = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    padded = np.insert(hashes[words.slots], np.repeat(words.bounds[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        rolling_hashes *= _GOLDEN_RATIO_64
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    return rolling_hashes[concat_ranges(starts, n_shingles)], sizes_to_offsets(
        n_shingles
    )


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of MinHash bytes per segment of ``hashes``; empty segments get zeros."""
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=_N_HASHES, dtype=np.uint32) | 1
    )
    values = (hashes >> 32).astype(np.uint32)
    sizes = np.diff(offsets)
    minima = np.zeros((len(sizes), _N_HASHES), np.uint32)
    for chunk in balanced_slices(sizes, _SHINGLES_PER_CHUNK):
        non_empty = chunk.start + np.flatnonzero(sizes[chunk])
        chunk_values = values[offsets[chunk.start] : offsets[chunk.stop]]
        starts = offsets[non_empty] - offsets[chunk.start]
        columns = [
            np.minimum.reduceat(chunk_values * multiplier, starts)
            for multiplier in multipliers
        ]
        minima[non_empty] = np.transpose(columns)
    return (minima * _GOLDEN_RATIO_32 >> 32 - DIGIT_BITS).astype(np.uint8)


def compute_tree_labels(signatures: np.ndarray) -> np.ndarray:
    """Pack each signature into one label per tree, first digit in the most significant byte."""
    return signatures.view(">i8").astype(np.int64)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the lowest bits of each digit into bit planes (b-bit MinHash).

    A sketch is a quarter the size of its signature and nearly as accurate.
    """
    planes = [np.packbits(signatures >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
    return np.hstack(planes).view(np.int64)


def count_mismatches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the digits that differ in each pair of sketches."""
    planes = np.split((left ^ right).view(np.uint64), _SKETCH_BITS, axis=1)
    return np.bitwise_count(np.bitwise_or.reduce(planes)).sum(axis=1)


def max_mismatches(similarity: float, miss_rate: float) -> int:
    """Estimate the mismatch count that pairs at ``similarity`` exceed with probability ``miss_rate``."""
    mismatch_prob = (1 - similarity) * (1 - 2**-_SKETCH_BITS)
    stddev = math.sqrt(_N_HASHES * mismatch_prob * (1 - mismatch_prob))
    quantile = NormalDist().inv_cdf(1 - miss_rate)
    skew_correction = (quantile**2 - 1) / 6
    return math.ceil(_N_HASHES * mismatch_prob + quantile * stddev + skew_correction)


def min_prefix_length(similarity: float, miss_rate: float) -> int:
    """Return the longest prefix length that meets ``miss_rate`` for pairs at ``similarity``."""
    for depth in range(DEPTH, 0, -1):
        if (1 - similarity**depth) ** N_TREES <= miss_rate:
            return depth
    raise ValueError(
        f"the forest cannot reach this recall at a similarity of {similarity}"
    )


def iter_candidate_ranges(
    labels: np.ndarray, is_trie_start: np.ndarray, min_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse tries of sorted labels from the leaves up to ``min_depth``, one digit at a time.

    Each step yields, per label, the range of later labels that first match at that prefix length.
    """
    diff_bits = (labels ^ np.roll(labels, 1)).view(np.uint64)
    range_starts = np.arange(len(labels)) + 1
    for depth in range(DEPTH, min_depth - 1, -1):
        branch_ends = run_ends(
            is_trie_start | (diff_bits >> DIGIT_BITS * (DEPTH - depth) != 0)
        )
        yield range_starts, branch_ends
        range_starts = branch_ends

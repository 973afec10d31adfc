"""NumPy helpers for flat arrays that are split into segments.

``offsets`` always has one more entry than there are segments: segment ``i`` is the half-open range
from ``offsets[i]`` to ``offsets[i + 1]``, and may be empty.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` consecutive integers beginning at ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (sum by default). Empty segments yield 0."""
    result = np.zeros(len(offsets) - 1, np.promote_types(values.dtype, np.int32))
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of similar total size, each over ``limit`` by at most one item."""
    offsets = sizes_to_offsets(sizes)
    n_slices = max(1, -(-offsets[-1] // limit))
    splits = np.searchsorted(offsets, np.arange(1, n_slices) * (offsets[-1] / n_slices))
    return (
        slice(*bounds)
        for bounds in pairwise(np.unique([0, *splits, len(sizes)]).tolist())
    )


def run_ends(is_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run. ``is_start`` marks where runs begin."""
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]

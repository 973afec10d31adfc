"""Task-local pairwise comparison of rows in a tile. See ``duplicates`` for how tiles are built."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa

from cotravel.graph.components import label_local_components
from cotravel.llm.arrays import balanced_slices, concat_ranges, run_ends
from cotravel.llm.tasks import key_changes, rebatch_by_group

MATCHES_SCHEMA = "node BIGINT, root BIGINT, n_links BIGINT"

_PAIRS_PER_CHUNK = 1 << 15


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of complete tiles, each with a mask marking the first row of every tile."""
    is_tile_start = partial(key_changes, keys=[*group_keys, "low", "high"])
    return (
        (chunk, is_tile_start(chunk))
        for chunk in rebatch_by_group(batches, is_tile_start)
    )


def partner_ranges(
    tiles: pa.RecordBatch, is_tile_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``[start, end)`` range of later rows to compare with each row.

    Rows must be sorted by block within each tile.
    """
    is_diagonal = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    block_ends = run_ends(is_tile_start | key_changes(tiles, ["block"]))
    return np.where(is_diagonal, np.arange(len(tiles)) + 1, block_ends), run_ends(
        is_tile_start
    )


def iter_pair_chunks(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs ``(i, j)`` where ``starts[i] <= j < ends[i]``."""
    counts = ends - starts
    for slc in balanced_slices(counts, _PAIRS_PER_CHUNK):
        row_indices = np.arange(slc.start, slc.stop)
        yield np.repeat(row_indices, counts[slc]), concat_ranges(
            starts[slc], counts[slc]
        )


class MatchAccumulator:
    """Track a chunk's connected components and match counts in O(rows), not O(matches), memory."""

    def __init__(self, batch: pa.RecordBatch):
        self._nodes, self._node_of_row = np.unique(
            batch["node"].to_numpy(), return_inverse=True
        )
        self._copies = batch["copies"].to_numpy()
        self._roots = np.arange(len(self._nodes))
        self._n_links = np.zeros(len(self._nodes), np.int64)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose rows are still in different connected components."""
        return self._root_of(left) != self._root_of(right)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a match for each pair of rows and merge their components."""
        np.add.at(self._n_links, self._node_of_row[left], self._copies[right])
        np.add.at(self._n_links, self._node_of_row[right], self._copies[left])
        if (needs_merge := self.apart(left, right)).any():
            endpoints = self._root_of(left[needs_merge]), self._root_of(
                right[needs_merge]
            )
            self._roots = label_local_components(*endpoints, len(self._nodes))[
                self._roots
            ]

    def as_batch(self) -> pa.RecordBatch:
        """Return one ``MATCHES_SCHEMA`` row per node with at least one match."""
        columns = {
            "node": self._nodes,
            "root": self._nodes[self._roots],
            "n_links": self._n_links,
        }
        return pa.record_batch(columns).filter(self._n_links > 0)

    def _root_of(self, row_indices: np.ndarray) -> np.ndarray:
        return self._roots[self._node_of_row[row_indices]]

"""Byte-pair encoding of individual words using a table of merge ranks.

A word in the vocabulary becomes a single token. Any other word is split into bytes, and the adjacent
pair that forms the lowest-ranked token is merged repeatedly, leftmost first on ties, until no merge
is possible. A token's rank is also its id.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cotravel.llm.text import to_utf8_buffers

_NO_TOKEN = np.iinfo(np.int32).max

# Words up to this length use vectorized, quadratic-time merging; longer words use a heap.
_SHORT_WORD_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local ``.tiktoken`` file, with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class WordEncoder:
    """BPE encoder for words. ``ranks`` must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array(list(ranks.values()), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged_ids = np.array([*merges.values(), _NO_TOKEN], np.int32)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must not be null or empty."""
        data, offsets = to_utf8_buffers(words)
        vocab_idx = (
            pc.index_in(words.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        sizes = np.where(vocab_idx < 0, np.diff(offsets), 0)
        results = [
            (
                np.flatnonzero(vocab_idx >= 0),
                self._token_ids[vocab_idx[vocab_idx >= 0], None],
            )
        ]

        long_words = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
        merges = (
            dict(zip(self._pairs, self._merged_ids.tolist())) if len(long_words) else {}
        )
        for row in long_words:
            ids = self._byte_ids[data[offsets[row] : offsets[row + 1]]].tolist()
            results.append(([row], np.array([_merge_by_heap(ids, merges)], np.int32)))

        # One merge shrinks a word from n tokens to n - 1, so it is batched with words of n - 1 bytes.
        rows, token_ids = np.empty(0, np.int64), np.empty(
            (0, _SHORT_WORD_BYTES), np.int32
        )
        for size in range(_SHORT_WORD_BYTES, 0, -1):
            new_rows = np.flatnonzero(sizes == size)
            byte_ids = self._byte_ids[data[offsets[new_rows, None] + np.arange(size)]]
            rows, token_ids = np.append(rows, new_rows), np.vstack(
                [token_ids, byte_ids]
            )
            is_final, merged = self._merge_once(token_ids)
            results.append((rows[is_final], token_ids[is_final]))
            rows, token_ids = rows[~is_final], merged

        id_lists = [
            pa.FixedSizeListArray.from_arrays(ids.ravel(), ids.shape[1])
            for _, ids in results
        ]
        encoded = pa.concat_arrays([ids.cast(pa.list_(pa.int32())) for ids in id_lists])
        return encoded.take(np.argsort(np.concatenate([rows for rows, _ in results])))

    def _merge_once(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of fully merged rows, and the other rows after their lowest-ranked merge."""
        if token_ids.shape[1] == 1:
            return np.ones(len(token_ids), bool), token_ids[:0, :0]
        pairs = token_ids[:, :-1].astype(np.int64) << 32 | token_ids[:, 1:]
        ranks = self._merged_ids[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        positions = ranks.argmin(axis=1, keepdims=True)
        min_ranks = np.take_along_axis(ranks, positions, 1)
        merged = np.where(
            np.arange(pairs.shape[1]) < positions, token_ids[:, :-1], token_ids[:, 1:]
        )
        np.put_along_axis(merged, positions, min_ranks, 1)
        is_final = min_ranks[:, 0] == _NO_TOKEN
        return is_final, merged[~is_final]


def _merge_by_heap(ids: list[int], merges: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to one word using a linked list and a min-heap, skipping stale entries."""
    ids = [_NO_TOKEN, *ids, _NO_TOKEN]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def get_merge_rank(pos: int) -> int | None:
        return merges.get(ids[pos] << 32 | ids[next_pos[pos]])

    positions = range(1, len(ids) - 1)
    heap = sorted(
        (rank, pos) for pos in positions if (rank := get_merge_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_merge_rank(pos) != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos] = rank, _NO_TOKEN
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for neighbor in (prev_pos[pos], pos):
            if (rank := get_merge_rank(neighbor)) is not None:
                heapq.heappush(heap, (rank, neighbor))
    return [token for token in ids if token != _NO_TOKEN]

"""Pack tokenized documents into training sequences using minimum bin slack (MBS) bin packing.

A document is split only when it exceeds the capacity, into full windows plus a remainder. Windows
are then filled one pattern at a time (Gupta and Ho, 1999): take the longest remaining piece, then
solve a bitset subset sum over the other remaining lengths to find the multiset that best fills the
window. Each pattern is repeated as many times as the counts allow.

Planning uses only the histogram of piece lengths, so its size is bounded by the capacity regardless
of corpus size. A piece's placement is derived from its rank among pieces of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cotravel.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from cotravel.llm.tasks import SLICE_BYTES, map_texts
from cotravel.llm.text import pre_tokens
from cotravel.operators.ordering import with_position
from cotravel.scratch import materialize

CAPACITY = 2_048
EOS_ID = 1

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT"
)
_RUN_COLUMNS = (
    "length",
    "first_pos",
    "last_pos",
    "per_window",
    "first_window",
    "first_offset",
)
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 4_096


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = EOS_ID
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split every ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32) and ``doc_tokens``. ``tokenizer_path`` must be a local byte-level
    BPE file in the ``tokenizers`` format. Special tokens in the input are treated as plain text.

    Null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are
    processed like any other row. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_plain_byte_level(Tokenizer.from_str(definition))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    kernel_args = (definition, capacity, end_id)
    return map_texts(
        texts,
        _tokenize_and_split_batches,
        _PIECE_SCHEMA,
        *kernel_args,
        slice_bytes=2 * SLICE_BYTES,
    )


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    The input needs ``doc_id``, ``start`` and ``length``. A length outside 1 to ``capacity`` raises
    ``ValueError``. Pieces of equal length are placed in ``doc_id``, ``start`` order. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all other columns are preserved.
    """
    payload = F.struct(*pieces.drop("sequence_id", "offset")).alias("piece")
    pieces = materialize(
        pieces.select(F.col("length").cast("long"), "doc_id", "start", payload)
    )
    counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"the length of a piece must be from 1 to {capacity}")
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_windows(counts, capacity))
    )

    return (
        with_position(pieces, ["length"], ["doc_id", "start"])
        .join(F.broadcast(placements), "length")
        .filter("pos BETWEEN first_pos AND last_pos")
        .selectExpr(
            "piece.*",
            "first_window + (pos - first_pos) DIV per_window AS sequence_id",
            "first_offset + (pos - first_pos) % per_window * length AS offset",
        )
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed pieces into sequences with ``sequence_id``, ``n_tokens`` and ``ids``.

    Each sequence is padded to ``capacity`` unless its token count is a power of two.
    """
    sorted_piece_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    n_tokens = F.sum("length")
    n_pads = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, _ID_TYPE).tobytes().hex()), n_pads)
    )
    ids = F.concat(
        F.aggregate(sorted_piece_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)),
        padding,
    )
    return placed_pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), ids.alias("ids")
    )


def plan_windows(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (length pattern, window count) pairs that together cover ``counts`` exactly."""
    remaining = {
        length: count for length, count in sorted(counts.items(), reverse=True) if count
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        n_windows = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, n_windows
        for length, count in pattern.items():
            remaining[length] -= count * n_windows
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of lengths from ``counts`` with the largest sum up to ``max_sum``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Lengths are tried in ``counts``
    order until an exact fit exists, so descending order saves short pieces for later gaps.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in counts.items():
        for _ in range(min(count, max_sum // length)):
            if (next_reachable := reachable | reachable << length & mask) == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break

    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_placement_table(plan: Iterator[tuple[Counter[int], int]]) -> pa.Table:
    """Build one row per pattern and length with its rank range, first window and first offset."""
    placements = []
    n_placed = Counter()
    first_window = 0
    for pattern, n_windows in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_pos = n_placed[length] + 1
            n_placed[length] += count * n_windows
            placements.append(
                (length, first_pos, n_placed[length], count, first_window, offset)
            )
            offset += count * length
        first_window += n_windows
    columns = np.array(placements, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return pa.table(dict(zip(_RUN_COLUMNS, columns)))


def _require_plain_byte_level(tokenizer: Tokenizer) -> None:
    """Reject tokenizers where encoding pre-tokens separately may differ from encoding the text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if not (
        isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE, without normalizer or added words"
        )


class _WordCache:
    """Per-task cache of token ids by word. Most words repeat, and tokenization is the main cost."""

    def __init__(self, definition: str):
        # Disable parallelism because a task has one core. Also disable the library's word cache,
        # which would never get a hit and is not freed with its model.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.model._resize_cache(0)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. ``words`` must be distinct."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        id_chunks = [self._ids]
        for word_batch in batched(
            uncached_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                word_batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        ids = pa.concat_arrays(id_chunks)
        self._words = pa.concat_arrays([self._words, uncached_words])[
            :_MAX_CACHED_WORDS
        ]
        self._ids = ids[:_MAX_CACHED_WORDS]
        return ids.take(indices)


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    cache = None
    for batch in batches:
        cache = cache or _WordCache(definition)
        words = pre_tokens(batch["text"])
        ids_by_word = cache.ids_of(words.distinct).take(words.slots)
        text_ends = ids_by_word.offsets.to_numpy()[words.bounds[1:]]
        ids = np.insert(ids_by_word.values.to_numpy(), text_ends, end_id).astype(
            _ID_TYPE, copy=False
        )

        doc_tokens = np.diff(text_ends, prepend=0).astype(np.int64) + 1
        piece_offsets = sizes_to_offsets(-(-doc_tokens // capacity))
        doc_indices = offsets_to_segment_ids(piece_offsets)
        starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        byte_offsets = (sizes_to_offsets(lengths) * _ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
                "doc_tokens": doc_tokens[doc_indices],
            }
        )

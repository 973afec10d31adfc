"""Byte-level BPE encoding and decoding, with every distinct word of the corpus encoded once.

1. Texts are pre-tokenized and dictionary-encoded in blocks. A block stores its distinct words, and
   its *layout* holds the dictionary index (*slot*) of the word at each position. Each word costs
   one shuffle row per block regardless of its frequency, so there is no hot key.
2. The words are exploded with their slots and repartitioned by word. Each distinct word is encoded
   once, and its token ids are joined to all its occurrences.
3. The token ids are joined back to their blocks and reassembled by position. The layouts are stored
   in a bucketed table and are not shuffled.

Decoding joins the ids to a lookup table of token bytes. That table is bounded by the vocabulary
size, so it is shipped to the tasks for a map-side join on whole batches of ids.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.llm.arrays import sizes_to_offsets, balanced_slices
from cotravel.llm.bpe_merges import WordEncoder
from cotravel.llm.tasks import SLICE_BYTES, key_changes, map_texts, rebatch_by_group
from cotravel.llm.text import pre_tokens
from cotravel.scratch import materialize_bucketed
from cotravel.workers import map_batches, spread, get_parallelism

BLOCK_BYTES = 40 << 20

_BLOCK_SCHEMA = (
    "words ARRAY<STRING>, doc_ids ARRAY<BIGINT>, text_sizes BINARY, layout BINARY"
)
_PARCEL_SCHEMA = "block BIGINT, slots BINARY, word_sizes BINARY, ids BINARY"
_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"
_ITEMS_PER_STEP = 1 << 18


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its ``text``, without special tokens.

    Texts are split by ``text.PRE_TOKEN_PATTERN`` and never truncated. Null or empty text yields no
    ids. Duplicate rows and rows with a null ``doc_id`` are encoded too. Other columns are ignored.
    """
    return map_batches(
        _encode_blocks(docs, ranks, block_bytes), _reassemble_documents, _ENCODED_SCHEMA
    )


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes.

    The result is null if the array is null or contains an id that is null or not in ``ranks``.
    """
    token_table = _build_token_table(ranks)
    return F.arrow_udf(
        lambda id_lists: _decode_tokens(id_lists, token_table), "BINARY"
    )(ids)


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return the output of ``encode`` with the result of ``decode`` added as ``decoded``.

    Both steps share one Python worker per task, whereas chaining them would need two.
    """
    token_table = _build_token_table(ranks)

    def reassemble_and_decode(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in _reassemble_documents(blocks):
            yield encoded.append_column(
                "decoded", _decode_tokens(encoded["ids"], token_table)
            )

    blocks = _encode_blocks(docs, ranks, BLOCK_BYTES)
    return map_batches(
        blocks, reassemble_and_decode, f"{_ENCODED_SCHEMA}, decoded BINARY"
    )


def _encode_blocks(
    docs: DataFrame, ranks: Mapping[bytes, int], block_bytes: int
) -> DataFrame:
    """Return each block with its packed token ids in ``parcels``, at most one entry per word."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    slice_bytes = min(block_bytes, SLICE_BYTES)
    blocks = map_texts(
        texts, _split_blocks, _BLOCK_SCHEMA, block_bytes, slice_bytes=slice_bytes
    )
    numbered = blocks.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize_bucketed(numbered, "block", get_parallelism(docs.sparkSession))

    word_slots = blocks.select("block", F.posexplode("words").alias("slot", "word"))
    by_word = spread(word_slots, "word").sortWithinPartitions("word")
    encoded_words = map_batches(
        by_word, _encode_words, _PARCEL_SCHEMA, WordEncoder(ranks)
    )
    collect_expr = F.collect_list(F.struct("slots", "word_sizes", "ids")).alias(
        "parcels"
    )
    encoded_by_block = encoded_words.groupBy("block").agg(collect_expr)
    return blocks.drop("words").join(encoded_by_block.hint("merge"), "block", "left")


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, to about half the size that Spark achieves."""
    planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: pa.Array) -> np.ndarray:
    """Decompress a column of ``_pack`` output and concatenate the integers in row order."""
    rows = (
        np.frombuffer(zstandard.decompress(row.as_buffer()), np.uint8) for row in packed
    )
    return np.vstack([planes.reshape(4, -1).T for planes in rows]).ravel().view("<i4")


def _split_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, n_bytes = [], 0
    for batch in batches:
        words = pre_tokens(batch["text"])
        encoded = pa.DictionaryArray.from_arrays(words.slots, words.distinct)
        # Copy the doc ids so that the input batch can be freed.
        pending.append(
            (pa.concat_arrays([batch["doc_id"]]), np.diff(words.bounds), encoded)
        )
        if (n_bytes := n_bytes + batch.nbytes) >= block_bytes:
            yield _build_block(*zip(*pending))
            pending, n_bytes = [], 0
    if pending:
        yield _build_block(*zip(*pending))


def _build_block(
    doc_ids: Sequence[pa.Array],
    text_sizes: Sequence[np.ndarray],
    chunks: Sequence[pa.DictionaryArray],
) -> pa.RecordBatch:
    """Merge dictionary-encoded chunks into one block row with their distinct words and layout."""
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    dictionary = chunks[0].dictionary
    counts = sum(
        np.bincount(chunk.indices, minlength=len(dictionary)) for chunk in chunks
    )
    # Assign the lowest slots to the most frequent words, since small values compress best.
    order = np.argsort(-counts, kind="stable")
    slots = np.argsort(order).astype(np.int32)
    ids = pa.concat_arrays(doc_ids)
    return pa.record_batch(
        {
            "words": pa.ListArray.from_arrays(
                [0, len(dictionary)], dictionary.take(order)
            ),
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "text_sizes": [_pack(np.concatenate(text_sizes))],
            "layout": [
                _pack(np.concatenate([slots[chunk.indices] for chunk in chunks]))
            ],
        }
    )


def _encode_words(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word of sorted input once, and emit one row per block in each batch."""
    find_word_starts = partial(key_changes, keys=["word"])
    for word_slots in rebatch_by_group(batches, find_word_starts):
        is_new = find_word_starts(word_slots)
        ids = encoder.encode(word_slots["word"].filter(is_new))
        numbered = word_slots.drop_columns("word").append_column(
            "word", np.cumsum(is_new) - 1
        )
        by_block = numbered.sort_by("block")
        offsets = [*np.flatnonzero(key_changes(by_block, ["block"])), len(by_block)]
        yield pa.RecordBatch.from_pylist(
            [_pack_encoded_words(by_block[a:b], ids) for a, b in pairwise(offsets)]
        )


def _pack_encoded_words(
    word_slots: pa.RecordBatch, ids: pa.ListArray
) -> dict[str, int | bytes]:
    token_ids = ids.take(word_slots["word"])
    return {
        "block": word_slots["block"][0].as_py(),
        "slots": _pack(word_slots["slot"].to_numpy()),
        "word_sizes": _pack(token_ids.value_lengths().to_numpy()),
        "ids": _pack(token_ids.flatten().to_numpy()),
    }


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        doc_ids = block["doc_ids"].flatten()
        token_ids = _ids_by_slot(block["parcels"].flatten())
        layout = _unpack(block["layout"])
        text_sizes = _unpack(block["text_sizes"])
        text_offsets = sizes_to_offsets(text_sizes)
        for chunk in balanced_slices(text_sizes, _ITEMS_PER_STEP):
            by_position = token_ids.take(
                layout[text_offsets[chunk.start] : text_offsets[chunk.stop]]
            )
            id_offsets = by_position.offsets.take(sizes_to_offsets(text_sizes[chunk]))
            ids = pa.ListArray.from_arrays(id_offsets, by_position.values)
            yield pa.record_batch({"doc_id": doc_ids[chunk], "ids": ids})


def _ids_by_slot(encoded_words: pa.StructArray) -> pa.ListArray:
    if len(encoded_words) == 0:
        return pa.array([], pa.list_(pa.int32()))
    slots, word_sizes, ids = map(_unpack, encoded_words.flatten())
    return pa.ListArray.from_arrays(sizes_to_offsets(word_sizes), ids).take(
        np.argsort(slots)
    )


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def _decode_tokens(id_lists: pa.Array, token_table: pa.RecordBatch) -> pa.Array:
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    decoded = []
    for chunk in balanced_slices(sizes, _ITEMS_PER_STEP):
        token_bytes = token_table["bytes"].take(
            pc.index_in(id_lists[chunk].flatten(), token_table["id"])
        )
        by_row = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes[chunk]), token_bytes, mask=id_lists[chunk].is_null()
        )
        decoded.append(pc.binary_join(by_row, b""))
    return pa.concat_arrays(decoded)

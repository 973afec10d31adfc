"""Pack integer keys into compressed packets, to shuffle one row per shard instead of one per key.

A key's shard is ``key % n_shards``. Within a shard, sorted keys are delta-encoded, and the small
deltas compress to a fraction of the original size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from cotravel.llm.arrays import sizes_to_offsets

PACKET_SCHEMA = "shard BIGINT, keys BINARY, values BINARY"
_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "keys": pa.binary(), "values": pa.binary()}
)


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes, least significant first, and compress them with zstd."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Decompress each packed entry of a column into an integer array."""
    planes = (
        np.frombuffer(zstandard.decompress(entry.as_py()), np.uint8) for entry in column
    )
    return [plane.reshape(8, -1).T.ravel().view("<i8") for plane in planes]


def to_packets(keys: np.ndarray, values: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Pack sorted ``keys`` and their ``values`` into one row per non-empty ``shard``."""
    shards = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    packets = []
    for shard, (start, stop) in enumerate(
        pairwise(sizes_to_offsets(np.bincount(shards)))
    ):
        if len(indices := order[start:stop]):
            deltas = np.diff(keys[indices] // n_shards, prepend=0)
            packets.append(
                {"shard": shard, "keys": pack(deltas), "values": pack(values[indices])}
            )
    return pa.RecordBatch.from_pylist(packets, _ARROW_SCHEMA)


def unpack_keys(packets: pa.Table, n_shards: int) -> list[np.ndarray]:
    """Decode the delta-encoded keys in each packet."""
    shard_deltas = zip(packets["shard"].to_pylist(), unpack(packets["keys"]))
    return [np.cumsum(deltas) * n_shards + shard for shard, deltas in shard_deltas]

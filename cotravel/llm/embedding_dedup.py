"""Near-duplicate detection for embeddings, using LSH on binary codes.

Each vector is stored with a binary code and a correction factor (``binary_codes``). Two vectors are
a candidate pair if their codes match on all bits of a *band*. Their cosine similarity is estimated
from the codes, and computed exactly only if the upper confidence bound reaches the threshold. A
pair that collides in several bands is counted only in the first.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.llm import duplicates
from cotravel.llm.binary_codes import MIN_WORDS, WORD_BITS, Quantizer, Rounded
from cotravel.llm.tasks import key_changes
from cotravel.llm.tiles import (
    MATCHES_SCHEMA,
    MatchAccumulator,
    iter_pair_chunks,
    partner_ranges,
    rebatch_by_tile,
)
from cotravel.llm.vectors import to_scaled_matrix, rowwise_dot, is_valid_vector
from cotravel.scratch import materialize
from cotravel.workers import map_batches

_BUCKET_KEY = ["scope", "band", "bits"]
_VECTORS_PER_CHUNK = 2_048


class _SearchConfig(NamedTuple):
    threshold: float
    n_deviations: float
    masks: np.ndarray
    seed: int


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.9999,
    n_deviations: float = 5.0,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Match rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the
    row's own id). With ``within``, rows are compared only if that column is equal and not null.

    There are no false positives. A pair exactly at the threshold becomes a candidate with
    probability ``recall``, and more similar pairs with higher probability. The upper confidence
    bound is ``n_deviations`` standard errors above the estimate.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, nor
    do vectors of different dimensions. Repeated rows are exact duplicates. A row with a null id is
    matched normally, but never supplies the component id. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1], and the recall in (0, 1)")
    encoded = materialize(encode(embeddings, within, seed))
    nodes, n_nodes = duplicates.collapse_exact_duplicates(encoded)
    masks = generate_band_masks(n_nodes, threshold, recall, seed)

    bands = (
        F.col("code")[band % MIN_WORDS].bitwiseAND(mask)
        for band, mask in enumerate(masks)
    )
    members = nodes.select(
        "node", "scope", F.posexplode(F.array(*bands)).alias("band", "bits")
    )
    payload = nodes.select("node", "copies", "vector", "code", "factor")
    assignments = duplicates.assign_blocks(
        members, _BUCKET_KEY, F.count("*") / block_size
    )
    search = _SearchConfig(
        threshold, n_deviations, np.array(masks).view(np.uint64), seed
    )
    tiles = duplicates.repartition_tiles(
        duplicates.copy_into_tiles(assignments, payload), _BUCKET_KEY
    )
    matches = map_batches(tiles, _search_tiles, MATCHES_SCHEMA, search)

    return duplicates.assign_duplicate_classes(encoded, nodes, matches).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def encode(
    embeddings: DataFrame, within: str | None = None, seed: int = 0
) -> DataFrame:
    """Return each row's ``id`` and ``vector`` with its binary ``code`` and correction ``factor``.

    Rows with the same ``scope`` are comparable, and rows with the same ``fingerprint`` are exact
    duplicates. Vector, code, factor and fingerprint are null for rows excluded from matching.
    """
    group_key = F.col(within) if within else F.lit(0)
    scoped = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64(group_key, F.size("embedding")).alias("scope"),
        F.when(
            is_valid_vector("embedding") & group_key.isNotNull(), F.col("embedding")
        ).alias("vector"),
    )
    schema = f"{scoped.schema.toDDL()}, code ARRAY<BIGINT>, factor DOUBLE, fingerprint BINARY"
    return map_batches(scoped, _encode_batches, schema, seed)


def generate_band_masks(
    n_vectors: int, threshold: float, recall: float, seed: int = 0
) -> list[int]:
    """Generate random LSH bands as signed bitmasks. Band ``i`` applies to word ``i % MIN_WORDS``.

    Bands are wide enough that most unrelated vectors get a bucket of their own. There are enough
    bands for a pair at the threshold to collide in at least one with probability ``recall``.
    """
    band_width = n_vectors.bit_length() + 2
    flip_prob = math.acos(threshold) / math.pi
    flip_counts = range(WORD_BITS + 1)
    flip_pmf = [
        math.comb(WORD_BITS, n) * flip_prob**n * (1 - flip_prob) ** (WORD_BITS - n)
        for n in flip_counts
    ]
    miss_probs = [
        1 - math.comb(WORD_BITS - n, band_width) / math.comb(WORD_BITS, band_width)
        for n in flip_counts
    ]
    bands_per_word = next(
        n
        for n in count(1)
        if (np.power(miss_probs, n) @ flip_pmf) ** MIN_WORDS <= 1 - recall
    )
    unshuffled = np.tile(
        np.arange(WORD_BITS) < band_width, (bands_per_word * MIN_WORDS, 1)
    )
    mask_bits = np.random.default_rng(seed).permuted(unshuffled, axis=1)
    return np.packbits(mask_bits).view(np.int64).tolist()


def _encode_batches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    get_quantizer = cache(partial(Quantizer, seed=seed))
    chunks = (
        batch.slice(start, _VECTORS_PER_CHUNK)
        for batch in batches
        for start in range(0, len(batch), _VECTORS_PER_CHUNK)
    )
    for chunk in chunks:
        dims = pc.list_value_length(chunk["vector"]).fill_null(0).to_numpy()
        for dim in np.unique(dims).tolist():
            rows = chunk.filter(dims == dim)
            codes = factors = fingerprints = [None] * len(rows)
            if dim:
                vectors, norms = to_scaled_matrix(rows["vector"])
                words, factors = get_quantizer(dim).encode(vectors / norms[:, None])
                codes = list(words.view(np.int64))
                scopes = rows["scope"].to_numpy().view(np.uint64).tolist()
                fingerprints = list(map(xxhash.xxh3_128_digest, vectors, scopes))
            yield (
                rows.append_column("code", pa.array(codes, pa.list_(pa.int64())))
                .append_column("factor", pa.array(factors, pa.float64()))
                .append_column("fingerprint", pa.array(fingerprints, pa.binary()))
            )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    get_quantizer = cache(partial(Quantizer, seed=search.seed))
    for tiles, is_tile_start in rebatch_by_tile(batches, _BUCKET_KEY):
        for start, stop in pairwise(
            [*np.flatnonzero(key_changes(tiles, ["scope"])), len(tiles)]
        ):
            quantizer = get_quantizer(len(tiles["vector"][start]))
            yield _search_scope(
                tiles[start:stop], is_tile_start[start:stop], quantizer, search
            )


def _search_scope(
    tiles: pa.RecordBatch,
    is_tile_start: np.ndarray,
    quantizer: Quantizer,
    search: _SearchConfig,
) -> pa.RecordBatch:
    vectors, norms = to_scaled_matrix(tiles["vector"])
    codes = tiles["code"].flatten().to_numpy().view(np.uint64).reshape(len(tiles), -1)
    factors = tiles["factor"].to_numpy()
    bands = tiles["band"].to_numpy()
    rounded_chunks = map(quantizer.round, _split_into_chunks(vectors / norms[:, None]))
    rounded = Rounded(*map(np.concatenate, zip(*rounded_chunks)))

    matches = MatchAccumulator(tiles)
    for pairs in iter_pair_chunks(*partner_ranges(tiles, is_tile_start)):
        left, right = _filter_first_collisions(*pairs, codes, bands, search.masks)
        right_rounded = rounded.take(right)
        estimates = quantizer.estimate(codes[left], factors[left], right_rounded)
        margins = search.n_deviations * quantizer.deviation(
            factors[left], right_rounded, search.threshold
        )
        for candidates in _split_into_chunks(
            np.flatnonzero(estimates + margins >= search.threshold)
        ):
            first = left[candidates]
            second = right[candidates]
            cosines = rowwise_dot(vectors[first], vectors[second]) / (
                norms[first] * norms[second]
            )
            matches.link(
                first[cosines >= search.threshold], second[cosines >= search.threshold]
            )
    return matches.as_batch()


def _filter_first_collisions(
    left: np.ndarray,
    right: np.ndarray,
    codes: np.ndarray,
    bands: np.ndarray,
    masks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate candidate pairs by dropping those that also collide in an earlier band."""
    for earlier_band in range(bands[left].max(initial=0)):
        words = codes[:, earlier_band % MIN_WORDS]
        is_new = ((words[left] ^ words[right]) & masks[earlier_band] != 0) | (
            bands[left] <= earlier_band
        )
        left, right = left[is_new], right[is_new]
    return left, right


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_VECTORS_PER_CHUNK, len(values), _VECTORS_PER_CHUNK))

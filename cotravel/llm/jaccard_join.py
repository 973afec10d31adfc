"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Compute MinHash signatures in a single scan and collapse exact duplicates.
2. Partition the branches of an LSH forest (``minhash_forest``) across tasks. Each task traverses
   its tries bottom-up, shortening the matched prefix until the target recall is reached. Similar
   texts are connected at long prefixes and not compared again at shorter ones. This step shuffles
   no text, and produces candidate *clusters* of texts with similar signatures.
3. Shuffle only the texts in those clusters. Any two that share a branch are compared exactly in a
   single tile, regardless of how many trees they collide in.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.llm import duplicates
from cotravel.llm import minhash_forest as forest
from cotravel.llm.arrays import balanced_slices, offsets_to_segment_ids, reduce_segments
from cotravel.llm.tasks import SLICE_BYTES, sanitize_text, map_texts
from cotravel.llm.tiles import (
    MATCHES_SCHEMA,
    MatchAccumulator,
    iter_pair_chunks,
    partner_ranges,
    rebatch_by_tile,
)
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.sieve import sieve
from cotravel.scratch import materialize
from cotravel.workers import map_batches

THRESHOLD = 0.8
SHINGLE_WORDS = 5
RECALL = 0.99999
BLOCK_SIZE = 512

_BRANCH_KEY = ["prefix", "tree"]
_CLUSTER_KEY = ["component"]
_SIGNATURE_SCHEMA = "id BIGINT, fingerprint BINARY, n_shingles BIGINT, labels ARRAY<BIGINT>, sketch ARRAY<BIGINT>"

# A text takes one extra slot in its block per this many shingles, which bounds memory per tile.
_SHINGLES_PER_PLACE = 1_000
_SHINGLES_PER_PRODUCT = 4_096


def similarity_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Match rows whose ``text`` values have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows it matches) and ``kept`` (whether ``class_id``
    is the row's own id). There are no false positives apart from 64-bit shingle hash collisions. A
    pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability.

    Texts that are null or contain no words never match. A text of fewer than ``width`` words is a
    single shingle. Repeated rows are exact duplicates. A row with a null id is matched normally,
    but never supplies the class id. Other columns are ignored.
    """
    classes = _classify(docs, threshold, width, recall, block_size)
    return classes.select(
        F.col("id").alias("doc_id"), "class_id", "n_links", _kept().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that ``similarity_classes`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    classes = _classify(docs, threshold, width, RECALL, BLOCK_SIZE)
    candidates = materialize(
        classes.filter((F.col("n_links") > 0) | F.isnull("fingerprint"))
    )
    keys_to_drop = (
        candidates.filter(~_kept()).select(_row_key("id", "fingerprint")).distinct()
    )
    keyed_docs = docs.select(
        _id(), _row_key("doc_id", _fingerprint()), F.struct("*").alias("row")
    )
    candidate_docs, unique_docs = sieve(keyed_docs, candidates, ["id"])
    deduplicated = candidate_docs.dropDuplicates(["key"]).join(
        keys_to_drop, "key", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def _classify(
    docs: DataFrame, threshold: float, width: int, recall: float, block_size: int
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < recall < 1 and width > 0):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and width positive"
        )
    texts = docs.select(_id(), _fingerprint(), "text")
    signatures = map_texts(texts, _compute_signatures, _SIGNATURE_SCHEMA, width)
    fingerprint_or_null = F.when(F.col("n_shingles") > 0, F.col("fingerprint"))
    rows = materialize(signatures.withColumn("fingerprint", fingerprint_or_null))
    nodes, _ = duplicates.collapse_exact_duplicates(rows)
    # Split the false negative budget: a pair can be missed by all trees or by the sketch filter.
    miss_rate = (1 - recall) / 2
    depth = forest.min_prefix_length(threshold, miss_rate)
    clusters = _find_candidate_clusters(
        nodes, depth, forest.max_mismatches(threshold, miss_rate), block_size
    )
    members = materialize(
        sieve(nodes, clusters, ["node"])[0].drop("sketch").join(clusters, "node")
    )

    candidate_texts, _ = sieve(texts, members, ["id"])
    payload = (
        candidate_texts.select(
            _row_key("id", "fingerprint"), sanitize_text("text").alias("text")
        )
        .join(members.select(_row_key("id", "fingerprint"), "node", "copies"), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    tiled = duplicates.copy_into_tiles(
        _assign_cluster_blocks(members, depth, block_size), payload
    )
    tiles = duplicates.repartition_tiles(tiled, _CLUSTER_KEY)
    threshold_ratio = Fraction(threshold).limit_denominator()
    matches = map_batches(
        tiles, _verify_candidates, MATCHES_SCHEMA, width, threshold_ratio
    )
    return duplicates.assign_duplicate_classes(rows, nodes, matches)


def _explode_tree_prefixes(nodes: DataFrame, depth: int, *extra_cols: str) -> DataFrame:
    """Return one row per ``node`` and ``tree``, with the ``prefix`` that identifies its branch."""
    prefix = F.shiftrightunsigned("label", forest.DIGIT_BITS * (forest.DEPTH - depth))
    leaves = nodes.select(
        "node", *extra_cols, F.posexplode("labels").alias("tree", "label")
    )
    return leaves.withColumn("prefix", prefix).drop("label")


def _find_candidate_clusters(
    nodes: DataFrame, depth: int, max_mismatches: int, block_size: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a candidate match."""
    assignments = duplicates.assign_blocks(
        _explode_tree_prefixes(nodes, depth), _BRANCH_KEY, F.count("*") / block_size
    )
    tiled = duplicates.copy_into_tiles(
        assignments, nodes.select("node", "copies", "labels", "sketch")
    )
    labelled = tiled.withColumn("label", F.col("labels")[F.col("tree")]).drop("labels")
    tries = duplicates.repartition_tiles(labelled, _BRANCH_KEY, order="label")
    matches = map_batches(tries, _search_tries, MATCHES_SCHEMA, depth, max_mismatches)
    return duplicates.merge_tile_components(matches)


def _assign_cluster_blocks(
    members: DataFrame, depth: int, block_size: int
) -> DataFrame:
    """Split clusters into blocks, pairing each node only with blocks that share a branch with it.

    This way a large cluster formed by a long chain costs no more per text than a small one.
    """
    n_blocks = F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_PLACE) / block_size
    assignments = duplicates.assign_blocks(members, _CLUSTER_KEY, n_blocks)
    leaves = _explode_tree_prefixes(assignments, depth, *_CLUSTER_KEY, "block")
    join_keys = [*_CLUSTER_KEY, *_BRANCH_KEY]
    blocks = leaves.groupBy(*join_keys).agg(F.collect_set("block").alias("blocks"))
    partners = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("partners")
    return (
        join_on_key_hash(leaves, blocks, join_keys)
        .groupBy(*_CLUSTER_KEY, "node", "block")
        .agg(partners)
    )


def _id() -> Column:
    return F.col("doc_id").cast("long").alias("id")


def _fingerprint() -> Column:
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return F.substring(digest, 1, 16).alias("fingerprint")


def _row_key(id_col: str, fingerprint: Column | str) -> Column:
    """Build a non-null key from fingerprint and id, since ids alone may be duplicated or null."""
    id_string = F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit(""))
    return F.concat(fingerprint, id_string.cast("binary")).alias("key")


def _kept() -> Column:
    return F.col("id").eqNullSafe(F.col("class_id"))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = forest.hash_shingles(batch["text"], width)
        signatures = forest.compute_signatures(hashes, offsets)
        n_shingles = np.diff(offsets)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "fingerprint": batch["fingerprint"],
                "n_shingles": n_shingles,
                "labels": list(forest.compute_tree_labels(signatures)),
                "sketch": list(forest.compute_sketches(signatures)),
            }
        )


def _search_tries(
    batches: Iterator[pa.RecordBatch], min_depth: int, max_mismatches: int
) -> Iterator[pa.RecordBatch]:
    for tries, is_trie_start in rebatch_by_tile(batches, _BRANCH_KEY):
        sketches = tries["sketch"].flatten().to_numpy().reshape(len(tries), -1)
        matches = MatchAccumulator(tries)
        for candidate_ranges in forest.iter_candidate_ranges(
            tries["label"].to_numpy(), is_trie_start, min_depth
        ):
            for left, right in iter_pair_chunks(*candidate_ranges):
                is_unconnected = matches.apart(left, right)
                left = left[is_unconnected]
                right = right[is_unconnected]
                is_similar = (
                    forest.count_mismatches(sketches[left], sketches[right])
                    <= max_mismatches
                )
                matches.link(left[is_similar], right[is_similar])
        yield matches.as_batch()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for tiles, is_tile_start in rebatch_by_tile(batches, _CLUSTER_KEY):
        offsets = np.append(np.flatnonzero(is_tile_start), len(tiles))
        n_bytes = reduce_segments(pc.binary_length(tiles["text"]).to_numpy(), offsets)
        for tile_slice in balanced_slices(n_bytes, SLICE_BYTES):
            row_slice = slice(offsets[tile_slice.start], offsets[tile_slice.stop])
            yield _verify_tiles(
                tiles[row_slice], is_tile_start[row_slice], width, threshold
            )


def _verify_tiles(
    tiles: pa.RecordBatch, is_tile_start: np.ndarray, width: int, threshold: Fraction
) -> pa.RecordBatch:
    hashes, offsets = forest.hash_shingles(tiles["text"], width)
    first_partner, _ = partner_ranges(tiles, is_tile_start)
    matches = MatchAccumulator(tiles)
    for start, stop in pairwise([*np.flatnonzero(is_tile_start), len(tiles)]):
        n_shared = _count_shared_shingles(
            hashes[offsets[start] : offsets[stop]], offsets[start : stop + 1]
        )
        n_union = n_shared.diagonal()[:, None] + n_shared.diagonal() - n_shared
        is_similar = n_shared * threshold.denominator >= n_union * threshold.numerator
        is_partner = np.arange(start, stop) >= first_partner[start:stop, None]
        left, right = np.nonzero(is_similar & is_partner)
        matches.link(start + left, start + right)
    return matches.as_batch()


def _count_shared_shingles(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, with totals on the diagonal."""
    n_texts = len(offsets) - 1
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    flat_indices = np.sort(shingle_ids * n_texts + offsets_to_segment_ids(offsets))
    shingle_ids, text_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_texts
    )
    is_shared = np.bincount(shingle_ids) > 1
    rows = text_ids[is_shared[shingle_ids]]
    columns = np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]]

    n_shared = np.zeros((n_texts, n_texts), np.int64)
    chunk_starts = np.flatnonzero(np.diff(columns // _SHINGLES_PER_PRODUCT, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (n_texts, columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        n_shared += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(n_shared, np.bincount(text_ids, minlength=n_texts))
    return n_shared

"""Approximate nearest neighbors by cosine similarity, using multi-probe p-stable LSH.

Each table hashes a unit vector by quantizing several Gaussian projections into slots (Datar et al.,
2004). A query first probes its own bucket in every table, which gives a lower bound on the
similarity of its neighbors. It then probes buckets that differ by one slot in some projections (Lv
et al., 2007), ordered by their probability of holding a neighbor that similar, until the cumulative
probability reaches the target recall. Candidates from all tables are merged and ranked by exact
cosine similarity.

Vectors are hash-partitioned by id into shards of bounded size, each with its own tables, and
queries are replicated to the shards in blocks. A bucket therefore cannot overload a task, however
many duplicates it holds.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.llm.arrays import concat_ranges
from cotravel.llm.vectors import to_scaled_matrix, rowwise_dot, is_valid_vector
from cotravel.scratch import materialize_with_metric
from cotravel.workers import spread

_SLOT_WIDTH = 3.0
_ROWS_PER_BUCKET = 32
_PROBES_PER_TABLE = 96
_QUERIES_PER_CHUNK = 256
_MIN_SHARDS = 6
_CELL_KEY = ["size", "shard", "block"]


class _SearchConfig(NamedTuple):
    k: int
    recall: float
    n_tables: int
    seed: int


def nearest_neighbors(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    n_tables: int = 8,
    shard_values: int = 1 << 22,
    block_values: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Find the ``k`` nearest ``embeddings`` for each query; both inputs have ``vec_id, embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as
    ``score``. Ties go to the smaller id. A query never matches its own id, and gets all candidates
    if there are fewer than ``k``. ``shard_values`` and ``block_values`` limit the number of
    embedding and query components, respectively, that a task holds.

    Rows are dropped if their id is null, or their vector is null, empty or zero or contains a null
    or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Only vectors
    of the same dimension are compared. Other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall in (0, 1]")
    (corpus_df, n_corpus_values), (query_df, n_query_values) = _usable(
        embeddings
    ), _usable(queries)
    n_shards = max(_MIN_SHARDS, math.ceil(n_corpus_values / shard_values))
    n_blocks = max(1, math.ceil(n_query_values / block_values))

    def assign_partition(n_partitions: int) -> Column:
        return F.pmod(F.hash("id"), n_partitions)

    def explode_partitions(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    corpus_df = corpus_df.withColumns(
        {"is_query": F.lit(False), "shard": assign_partition(n_shards)}
    )
    query_df = query_df.withColumns(
        {"is_query": F.lit(True), "block": assign_partition(n_blocks)}
    )
    cells = corpus_df.withColumn("block", explode_partitions(n_blocks)).unionByName(
        query_df.withColumn("shard", explode_partitions(n_shards))
    )
    config = _SearchConfig(k, recall, n_tables, seed)
    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    candidates = (
        spread(cells, *_CELL_KEY)
        .groupBy(*_CELL_KEY)
        .applyInArrow(lambda c: _search(c, config), schema)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class HashTables:
    """LSH tables for one shard of unit vectors. Bucket keys are randomly weighted sums of slots."""

    def __init__(self, unit_vectors: np.ndarray, n_tables: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (
            n_tables,
            max(2, round(math.log2(len(unit_vectors) / _ROWS_PER_BUCKET))),
        )
        self._directions = (
            rng.standard_normal((unit_vectors.shape[1], *shape)) / _SLOT_WIDTH
        )
        self._shifts = rng.random(shape)
        self._factors = rng.integers(1 << 56, size=shape)
        self._salts = rng.integers(1 << 56, size=n_tables)
        keys = self.home_buckets(unit_vectors).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order // n_tables

    def home_buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        slots = np.floor(
            np.tensordot(unit_vectors, self._directions, 1) + self._shifts
        ).astype(np.int64)
        return (slots * self._factors).sum(axis=-1) + self._salts

    def rows_in(self, buckets: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in the given buckets."""
        starts = np.searchsorted(self._keys, buckets)
        sizes = np.searchsorted(self._keys, buckets, "right") - starts
        return np.flatnonzero(np.bincount(self._rows[concat_ranges(starts, sizes)]))

    def probe_sequences(
        self, unit_vectors: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank each query's buckets by their probability of holding a neighbor at the given cosine.

        Buckets are ranked across all tables. Also returns the cumulative probability of having
        found such a neighbor after each probe.
        """
        buckets, probs = self._likeliest_buckets(unit_vectors, cosines)
        log_miss_probs = np.log(np.maximum(1 - np.cumsum(probs, axis=-1), 1e-12))
        log_miss_deltas = np.diff(log_miss_probs, axis=-1, prepend=0).reshape(
            len(unit_vectors), -1
        )
        order = np.argsort(-probs.reshape(len(unit_vectors), -1), axis=1, kind="stable")
        hit_probs = -np.expm1(
            np.cumsum(np.take_along_axis(log_miss_deltas, order, 1), axis=1)
        )
        return (
            np.take_along_axis(buckets.reshape(len(unit_vectors), -1), order, 1),
            hit_probs,
        )

    def _likeliest_buckets(
        self, unit_vectors: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top buckets and their probabilities per query and table, most likely first.

        Given the query's projection ``p``, that of a neighbor at cosine ``c`` is normal with mean
        ``c * p`` and variance ``1 - c**2``. Projections are independent, so a beam search over
        them finds the most likely buckets.
        """
        cosines = cosines[:, None, None]
        means = cosines * np.tensordot(unit_vectors, self._directions, 1) + self._shifts
        stddevs = np.sqrt(np.maximum(1 - cosines**2, 1e-12))[..., None] / _SLOT_WIDTH
        edges = np.floor(means)[..., None] + np.arange(-1, 3)
        slot_probs = np.diff(_normal_cdf((edges - means[..., None]) / stddevs), axis=-1)
        slot_keys = edges[..., :-1].astype(np.int64) * self._factors[..., None]

        flat_shape = (*means.shape[:2], -1)
        buckets = np.broadcast_to(self._salts[:, None], (*means.shape[:2], 1))
        probs = np.ones(buckets.shape)
        for projection in range(means.shape[2]):
            buckets = (
                slot_keys[:, :, projection, :, None] + buckets[:, :, None]
            ).reshape(flat_shape)
            probs = (slot_probs[:, :, projection, :, None] * probs[:, :, None]).reshape(
                flat_shape
            )
            top_indices = np.argsort(-probs, axis=-1, kind="stable")[
                ..., :_PROBES_PER_TABLE
            ]
            buckets, probs = (
                np.take_along_axis(arr, top_indices, -1) for arr in (buckets, probs)
            )
        return buckets, probs


def _usable(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Return one valid ``vector`` and its ``size`` per ``id``, and the total component count."""
    return materialize_with_metric(
        embeddings.filter(F.isnotnull("vec_id") & is_valid_vector("embedding"))
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn("size", F.size("vector")),
        F.zeroifnull(F.sum("size")),
    )


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.vectorize(math.erfc, otypes=[float])(-values / math.sqrt(2))


def _search(cell: pa.Table, config: _SearchConfig) -> pa.Table:
    """Find the top-k neighbors in one shard for each query in one block."""
    is_query = cell["is_query"].to_numpy()
    shard = cell.filter(~is_query).sort_by("id")
    block = cell.filter(is_query)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        index = _Shard(shard, config)
        for batch in block.combine_chunks().to_batches(_QUERIES_PER_CHUNK):
            results += index.answer(
                batch["id"].to_numpy(), *to_scaled_matrix(batch["vector"])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


class _Shard:
    """In-memory index of one shard: its vectors, sorted by id, and their hash tables."""

    def __init__(self, rows: pa.Table, config: _SearchConfig):
        self._search = config
        self._ids = rows["id"].to_numpy()
        self._vectors, self._lengths = to_scaled_matrix(rows["vector"].combine_chunks())
        unit_vectors = self._vectors / self._lengths[:, None]
        self._tables = HashTables(unit_vectors, config.n_tables, config.seed)

    def answer(
        self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray
    ) -> list[tuple]:
        """Return arrays of the repeated query id, top-k neighbor ids and cosines for each query.

        Falls back to a full scan if probing misses the target recall or finds fewer than ``k`` rows
        with a non-negative cosine.
        """
        k, recall = self._search.k, self._search.recall
        unit_vectors = vectors / norms[:, None]
        queries = list(zip(ids, vectors, norms))
        min_cosines = np.zeros(len(queries))
        home_buckets = self._tables.home_buckets(unit_vectors)
        for i, (query, home_keys) in enumerate(zip(queries, home_buckets)):
            _, cosines = self._best(self._tables.rows_in(home_keys), *query)
            min_cosines[i] = max(cosines[-1], 0) if len(cosines) == k else 0

        results = []
        sequences = zip(*self._tables.probe_sequences(unit_vectors, min_cosines))
        for query, home_keys, (buckets, hit_probs) in zip(
            queries, home_buckets, sequences
        ):
            probe_keys = np.append(
                home_keys, buckets[: np.searchsorted(hit_probs, recall) + 1]
            )
            rows, cosines = self._best(self._tables.rows_in(probe_keys), *query)
            if hit_probs[-1] < recall or len(rows) < k or cosines[-1] < 0:
                rows, cosines = self._best(np.arange(len(self._ids)), *query)
            results.append((np.full(len(rows), query[0]), self._ids[rows], cosines))
        return results

    def _best(
        self, rows: np.ndarray, query_id: int, vector: np.ndarray, norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        k = self._search.k
        rows = rows[self._ids[rows] != query_id]
        cosines = rowwise_dot(self._vectors.take(rows, axis=0), vector) / (
            self._lengths[rows] * norm
        )
        if len(rows) > k:
            meets_cutoff = cosines >= np.partition(cosines, -k)[-k]
            rows = rows[meets_cutoff]
            cosines = cosines[meets_cutoff]
        top_k = np.argsort(-cosines, kind="stable")[:k]
        return rows[top_k], cosines[top_k]

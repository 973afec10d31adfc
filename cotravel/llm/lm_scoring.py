"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

Two bigram models are trained, one on a target corpus and one on a background corpus. They share a
vocabulary (words repeated in the target), map all other words to a single unknown token, and use
the same smoothing,

    P(b | a) = (max(count(a b) - 1, 0) + spare(a) * P(b)) / (count(a) + 1),

where ``spare(a)`` is the backoff mass freed by discounting, and ``P(b)`` is add-one smoothed.
Discounting every bigram by one keeps an occurrence from boosting its own probability. A document's
score is its mean token loss under the target model minus that under the background model, so lower
scores are more similar to the target.

The bigram table grows with the corpus and is never truncated. A token's loss is its backoff loss
minus the *gain* of its bigram, if that is in the table. Gains of the most frequent bigrams are
broadcast, which keeps hot keys out of the shuffle. For the rest, each *block* of documents sends a
packet of keys to every shard of the table, and the counts are shuffled back to the block's
partition. Partial counts and the table itself are also shuffled as packets.

The vocabulary is not truncated either. The most frequent words, the *head*, are broadcast. The
*tail* is a table keyed by word hash. A fixed-size bitmap tells tasks which words may be in the
tail, and bigrams containing such a word stay unresolved (*open*) until joined against it.

Lookup data is broadcast once. Captured in a UDF closure, it would be resent on every pass, and each
worker would hold both a pickled and an unpickled copy.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cotravel.llm.arrays import (
    sizes_to_offsets,
    balanced_slices,
    offsets_to_segment_ids,
    reduce_segments,
)
from cotravel.llm.packets import PACKET_SCHEMA, unpack_keys, pack, to_packets, unpack
from cotravel.llm.tasks import map_texts, rebatch_by_group
from cotravel.llm.text import plain_words
from cotravel.scratch import materialize, materialize_bucketed
from cotravel.workers import map_batches, get_parallelism

MODELS = ("target", "background")

# Token 0 is the document boundary and 1 is the unknown token, followed by head and tail words.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = range(3)
_SIDES = ("first", "second")
_TOKENS_PER_TALLY = 6_000_000
_LANES_PER_TALLY = 16
_KEYS_PER_BLOCK = 1_000_000
_PACKED_BYTES_PER_RUN = 200_000
_TEXT_BYTES_PER_SHARD = 8_000_000
_BIGRAMS_PER_SHARD = 1_000_000
_BITMAP_WORDS = 1 << 20
_LOTS_PER_COUNT = 32
_GAINS = "target DOUBLE, background DOUBLE"

# Each row is either a text or a packet for the block of texts starting at ``row``.
_SCORED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("row", "doc_id", "n_tokens", "shard"), pa.int64()),
        **dict.fromkeys(MODELS, pa.float64()),
        **dict.fromkeys(("keys", "values"), pa.binary()),
        "open": pa.list_(pa.struct(dict.fromkeys(_SIDES, pa.int64()))),
    }
)


class HeadVocabulary(NamedTuple):
    """Vocabulary data broadcast to tasks. ``n_tokens`` includes the tail tokens."""

    words: Broadcast[pa.Array]
    tail_bitmap: Broadcast[np.ndarray]
    tail_start: int
    n_tokens: int


class Smoothing(NamedTuple):
    """Backoff mass (``spare``) and probabilities (``chances``) of head tokens, one row per model."""

    spare: Broadcast[np.ndarray]
    chances: Broadcast[np.ndarray]
    n_tokens: int

    def gains(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute the gains of head-only bigrams, given one row of counts per model."""
        first, second = np.divmod(keys, self.n_tokens)
        return _gain(counts, self.spare.value[:, first] * self.chances.value[:, second])


class MatchedModels(NamedTuple):
    """The target and background models, with one column or row for each of ``MODELS``.

    ``tail`` maps the hash (``code``) of each tail word to its ``token``. ``losses`` holds the
    combined cost of backing off to and from each head token. ``bigrams`` holds the ``key`` and
    counts of head-only bigrams. ``open_gains`` holds the gains of all bigrams that an unresolved
    bigram can resolve to. Under the ``key`` ``-1 - t``, it also holds the reduction in backoff loss
    for tail token ``t`` relative to the unknown token.
    """

    head: HeadVocabulary
    tail: DataFrame
    losses: Broadcast[np.ndarray]
    smoothing: Smoothing
    bigrams: DataFrame
    open_gains: DataFrame


def fit(
    target: DataFrame, background: DataFrame, max_head: int = 500_000
) -> MatchedModels:
    """Fit both models on the full ``text`` of every row, including duplicate rows.

    A token is a lowercased run of letters and digits, or the end of a document. The vocabulary is
    every word that occurs at least twice in the target. ``max_head`` limits the number of broadcast
    words and does not affect the result.
    """
    head, tail = _build_vocabulary(target, max_head)
    n_shards = _shard_count(
        target.select("text").union(background.select("text")), head
    )
    target_counts, background_counts = (
        _partial_counts(corpus.select("text"), head, tail, n_shards).withColumn(
            "model", F.lit(model)
        )
        for corpus, model in zip((target, background), MODELS)
    )
    counts = materialize(
        _merge_counts(target_counts.unionByName(background_counts), n_shards)
    )
    token_cols = {
        "first": F.expr(f"key DIV {head.n_tokens}"),
        "second": F.col("key") % head.n_tokens,
    }
    bigrams = counts.where(F.col("key") >= 0).withColumns(token_cols)
    token_stats = _compute_token_stats(
        counts.where(F.col("key") < 0), bigrams, head.n_tokens
    )

    spare, chances, losses = (
        _broadcast_head_stat(token_stats, name, head)
        for name in ("spare", "chance", "loss")
    )
    tail_stats = token_stats.where(F.col("token") >= head.tail_start)
    in_head = F.greatest(*_SIDES) < head.tail_start
    resolved = bigrams.where(~in_head | F.array_contains(F.array(*_SIDES), _UNKNOWN))
    for side, name in zip(_SIDES, ("spare", "chance")):
        side_stats = tail_stats.select(
            F.col("token").alias(side), *(f"{m}_{name}" for m in MODELS)
        )
        resolved = _join_where(
            F.col(side) >= head.tail_start, resolved, side_stats, side
        )
    gains = materialize(
        map_batches(resolved, _compute_gains, f"key BIGINT, {_GAINS}", spare, chances)
    )

    unknown_loss = dict(zip(MODELS, losses.value[:, _UNKNOWN].tolist()))
    tail_gains = (
        (unknown_loss[model] - F.col(f"{model}_loss")).alias(model) for model in MODELS
    )
    open_gains = gains.unionByName(
        tail_stats.select((-1 - F.col("token")).alias("key"), *tail_gains)
    )
    smoothing = Smoothing(spare, chances, head.n_tokens)
    head_bigrams = bigrams.where(in_head).drop(*_SIDES)
    return MatchedModels(head, tail, losses, smoothing, head_bigrams, open_gains)


def score(
    docs: DataFrame, models: MatchedModels, max_common: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in nats per token, and the score is their difference. ``max_common`` limits the
    number of broadcast bigrams and does not affect the result.

    A text that is null or has no words consists of just the end-of-document token. Duplicate rows
    and rows with a null id are scored like any other. Other columns are ignored.
    """
    head = models.head
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_shards = _shard_count(texts, head, models.bigrams.count())
    args = head, models.losses, _broadcast_common_gains(models, max_common), n_shards
    partials = map_texts(
        texts, _score_common, from_arrow_schema(_SCORED_SCHEMA).toDDL(), *args
    )
    first_row = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    row_id = first_row + F.col("row")
    block_id = F.when(F.isnull("shard"), first_row).otherwise(row_id)
    partials = partials.withColumns({"row": row_id, "block": block_id})
    partials = materialize_bucketed(
        partials, "block", get_parallelism(docs.sparkSession)
    )
    scored = partials.where(F.isnull("shard"))

    gains = _compute_rare_gains(partials.where(F.isnotnull("shard")), models, n_shards)
    if head.n_tokens > head.tail_start:
        resolved = _resolve_tail_bigrams(
            scored.select("row", F.inline("open")), head, models.tail
        )
        keys = resolved.where(~F.col("key").between(-head.tail_start, -1))
        gains = gains.unionByName(keys.join(models.open_gains, "key").drop("key"))
    gains = gains.groupBy("row").agg(
        *(F.sum(model).alias(f"{model}_gain") for model in MODELS)
    )
    target, background = (
        (F.col(model) - F.zeroifnull(f"{model}_gain")) / F.col("n_tokens")
        for model in MODELS
    )
    results = {
        "target_loss": target,
        "background_loss": background,
        "score": target - background,
    }
    rounded = (F.round(value, 9).alias(name) for name, value in results.items())
    return scored.join(gains, "row", "left").select("doc_id", "n_tokens", *rounded)


def _build_vocabulary(
    target: DataFrame, max_head: int
) -> tuple[HeadVocabulary, DataFrame]:
    partial_counts = map_texts(
        target.select("text"), _count_words, "word STRING, n BIGINT"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("count"))
    vocab = materialize(counts.where(F.col("count") > 1))
    # Break count ties by hash to fill the remaining head slots, since any tail word requires joins.
    priority = F.col("count") * _LOTS_PER_COUNT + F.pmod(
        F.xxhash64("word"), _LOTS_PER_COUNT
    )
    is_head = _top_k_filter(vocab, priority, max_head)
    head_counts = vocab.where(is_head).toArrow().sort_by([("count", "descending")])
    words = head_counts["word"].combine_chunks()
    tail_start = _FIRST_WORD + len(head_counts)

    hashes = map_batches(
        vocab.where(~is_head).select("word"), _hash_word_batches, "code BIGINT"
    )
    tail, n_tokens = _assign_token_ids(hashes.distinct(), tail_start)
    broadcast = target.sparkSession.sparkContext.broadcast
    return (
        HeadVocabulary(
            broadcast(words), broadcast(_build_tail_bitmap(tail)), tail_start, n_tokens
        ),
        tail,
    )


def _assign_token_ids(hashes: DataFrame, start: int) -> tuple[DataFrame, int]:
    """Assign each ``code`` a consecutive ``token`` id from ``start``; also return the next free id."""
    id_cols = {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
    indexed = materialize(hashes.withColumns(id_cols))
    partition_stats = indexed.groupBy("part").agg(F.min("id"), F.count("*")).toArrow()
    partition_ids, first_ids, sizes = (
        column.to_numpy() for column in partition_stats.columns
    )
    offsets = start + sizes_to_offsets(sizes)
    # Passing a list instead of an Arrow table would start a second worker pool on the executors.
    shifts = pa.table({"part": partition_ids, "shift": offsets[:-1] - first_ids})
    shifts_df = hashes.sparkSession.createDataFrame(shifts)
    token = (F.col("id") + F.col("shift")).alias("token")
    token_ids = indexed.join(F.broadcast(shifts_df), "part").select("code", token)
    return materialize(token_ids), int(offsets[-1])


def _build_tail_bitmap(tail: DataFrame) -> np.ndarray:
    index = F.pmod(F.shiftright("code", 6), _BITMAP_WORDS).alias("place")
    bits = F.expr("bit_or(shiftleft(1L, int(code & 63)))").alias("bits")
    entries = tail.groupBy(index).agg(bits).toArrow()
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[entries["place"].to_numpy()] = entries["bits"].to_numpy()
    return bitmap


def _join_where(
    condition: Column, df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join the rows matching ``condition``; the rest, with their hot keys, bypass the join."""
    joined = df.where(condition).join(lookup_df, key, "left")
    return df.where(~condition).unionByName(joined, allowMissingColumns=True)


def _resolve_tail_bigrams(
    bigrams: DataFrame, head: HeadVocabulary, tail: DataFrame
) -> DataFrame:
    """Resolve each bigram to two rows: its ``key`` and the unigram key of its second token."""
    for side in _SIDES:
        bigrams = _join_where(
            F.col(side) < 0, bigrams, tail.withColumnRenamed("code", side), side
        )
        token = F.when(F.col(side) < 0, F.coalesce("token", F.lit(_UNKNOWN))).otherwise(
            F.col(side)
        )
        bigrams = bigrams.withColumn(side, token).drop("token")
    keys = F.array(
        F.col("first") * head.n_tokens + F.col("second"), -1 - F.col("second")
    )
    return bigrams.withColumn("key", F.explode(keys)).drop(*_SIDES)


def _shard_count(texts: DataFrame, head: HeadVocabulary, n_bigrams: int = 0) -> int:
    """Choose a shard count large enough for each shard to fit in memory.

    The count is coprime with the vocabulary size, so a key's shard depends on both of its tokens.
    """
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_shards = 1 + n_bytes // _TEXT_BYTES_PER_SHARD + n_bigrams // _BIGRAMS_PER_SHARD
    while math.gcd(n_shards, head.n_tokens) > 1:
        n_shards += 1
    return n_shards


def _partial_counts(
    texts: DataFrame, head: HeadVocabulary, tail: DataFrame, n_shards: int
) -> DataFrame:
    """Return packets of partial bigram and unigram counts. Unigram ``t`` has the key ``-1 - t``."""
    counts = map_texts(texts, _count_grams, PACKET_SCHEMA, head, n_shards)
    if head.n_tokens == head.tail_start:
        return counts
    unresolved = materialize(
        map_texts(
            texts, _extract_unresolved_bigrams, "first BIGINT, second BIGINT", head
        )
    )
    resolved = _resolve_tail_bigrams(unresolved, head, tail)
    return counts.unionByName(
        map_batches(resolved, _count_keys, PACKET_SCHEMA, n_shards)
    )


def _merge_counts(packets: DataFrame, n_shards: int) -> DataFrame:
    """Sum partial counts, keeping all unigrams and any bigram repeated in either ``model``."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        packet_keys = unpack_keys(shard, n_shards)
        keys, inverse = np.unique(np.concatenate(packet_keys), return_inverse=True)
        counts = np.concatenate(unpack(shard["values"]))
        totals = []
        for model in MODELS:
            in_model = np.repeat(
                pc.equal(shard["model"], model).to_numpy(), list(map(len, packet_keys))
            )
            totals.append(np.bincount(inverse, counts * in_model).astype(np.int64))
        keep_mask = (keys < 0) | (np.maximum(*totals) > 1)
        return pa.table(
            [column[keep_mask] for column in (keys, *totals)], ["key", *MODELS]
        )

    schema = "key BIGINT, target BIGINT, background BIGINT"
    return packets.groupBy("shard").applyInArrow(sum_counts, schema)


def _broadcast_common_gains(
    models: MatchedModels, max_common: int
) -> Broadcast[list[np.ndarray]]:
    """Broadcast the sorted keys of the most frequent bigrams and their gains under each model.

    A trailing sentinel with the maximum key and zero gain represents all other bigrams.
    """
    is_common = _top_k_filter(models.bigrams, F.col("background"), max_common)
    common = models.bigrams.where(is_common)
    table = map_batches(
        common, _compute_head_gains, f"key BIGINT, {_GAINS}", models.smoothing
    ).toArrow()
    order = np.argsort(table["key"].to_numpy())
    sentinel = (np.iinfo(np.int64).max, 0, 0)
    columns = [
        np.append(column.to_numpy()[order], value)
        for column, value in zip(table.columns, sentinel)
    ]
    return common.sparkSession.sparkContext.broadcast(columns)


def _compute_rare_gains(
    packets: DataFrame, models: MatchedModels, n_shards: int
) -> DataFrame:
    """Sum the gains of the bigrams in ``packets`` per ``row``.

    Packet values are row offsets within a block. Lookups return counts instead of gains because
    counts compress to a few bits each.
    """
    smoothing = models.smoothing

    def lookup_counts(requests: pa.Table, table: pa.Table) -> pa.Table:
        index = pd.Index(np.concatenate([*unpack_keys(table, n_shards), [-1]]))
        positions = [
            index.get_indexer(keys) for keys in unpack_keys(requests, n_shards)
        ]
        counts = (np.concatenate([*unpack(table[model]), [0]]) for model in MODELS)
        packed = (
            pa.array([pack(column[idx]) for idx in positions], pa.binary())
            for column in counts
        )
        return pa.table(
            [requests["block"], requests["shard"], *packed],
            ["block", "source", *MODELS],
        )

    def compute_matched_gains(
        requests: pa.Table, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.array(
            [np.concatenate(unpack(responses[model])) for model in MODELS]
        )
        matched = counts.any(axis=0)
        gains = smoothing.gains(
            np.concatenate(unpack_keys(requests, n_shards))[matched], counts[:, matched]
        )
        return np.concatenate(unpack(requests["values"]))[matched], gains

    def sum_gains(requests: pa.Table, responses: pa.Table) -> pa.Table:
        requests = requests.sort_by("shard")
        responses = responses.sort_by("source")
        sums = np.zeros((len(MODELS), 0))
        for chunk in balanced_slices(
            pc.binary_length(requests["keys"]).to_numpy(), _PACKED_BYTES_PER_RUN
        ):
            row_offsets, gains = compute_matched_gains(
                requests[chunk], responses[chunk]
            )
            n_new_rows = max(0, row_offsets.max(initial=-1) + 1 - sums.shape[1])
            sums = np.pad(sums, ((0, 0), (0, n_new_rows)))
            for total, gain in zip(sums, gains):
                np.add.at(total, row_offsets, gain)
        row_ids = requests["block"][0].as_py() + np.arange(sums.shape[1])
        return pa.table([row_ids, *sums], ["row", *MODELS])

    count_fields = "target BINARY, background BINARY"
    table = map_batches(
        models.bigrams,
        _pack_table,
        f"shard LONG, keys BINARY, {count_fields}",
        n_shards,
    )
    requests_by_shard = packets.select("block", "shard", "keys").groupBy("shard")
    shards = requests_by_shard.cogroup(table.groupBy("shard"))
    responses = materialize(
        shards.applyInArrow(
            lookup_counts, f"block BIGINT, source BIGINT, {count_fields}"
        )
    )
    blocks = packets.select("block", "shard", "keys", "values").groupBy("block")
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        sum_gains, f"row BIGINT, {_GAINS}"
    )


def _pack_table(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield packets of bigram keys with their counts in each model."""
    for chunk in rebatch_by_group(batches, lambda batch: np.ones(len(batch), bool)):
        keys, *counts = map(
            np.asarray, chunk.select(["key", *MODELS]).sort_by("key").columns
        )
        target, background = (to_packets(keys, column, n_shards) for column in counts)
        yield pa.record_batch(
            [*target.columns, background["values"]], ["shard", "keys", *MODELS]
        )


def _compute_token_stats(
    unigrams: DataFrame, bigrams: DataFrame, n_tokens: int
) -> DataFrame:
    """Compute the backoff mass, unigram probability and backoff loss per ``token`` and model."""
    totals = unigrams.agg(
        *(F.zeroifnull(F.sum(model)) + n_tokens for model in MODELS)
    ).first()
    discounted = (
        F.sum(F.greatest(F.col(m) - 1, F.lit(0))).alias(f"{m}_kept") for m in MODELS
    )
    counts = (
        unigrams.sparkSession.range(n_tokens)
        .toDF("token")
        .join(unigrams.withColumn("token", -1 - F.col("key")), "token", "left")
        .join(
            bigrams.groupBy(F.col("first").alias("token")).agg(*discounted),
            "token",
            "left",
        )
    )
    stat_cols = []
    for model, total in zip(MODELS, totals):
        smoothed = F.zeroifnull(model) + 1.0
        backoff_mass = smoothed - F.zeroifnull(f"{model}_kept")
        prob = smoothed / total
        stats = {
            "spare": backoff_mass,
            "chance": prob,
            "loss": -F.log(backoff_mass / smoothed * prob),
        }
        stat_cols += [value.alias(f"{model}_{name}") for name, value in stats.items()]
    return materialize(counts.select("token", *stat_cols))


def _broadcast_head_stat(
    token_stats: DataFrame, name: str, head: HeadVocabulary
) -> Broadcast[np.ndarray]:
    """Broadcast one statistic of the head tokens as an array with one row per model."""
    head_stats = token_stats.where(F.col("token") < head.tail_start)
    values = np.empty((len(MODELS), head.tail_start))
    for batch in (
        head_stats.select("token", *(f"{m}_{name}" for m in MODELS))
        .toArrow()
        .to_batches()
    ):
        values[:, batch["token"].to_numpy()] = _stack_model_columns(batch, name)
    return token_stats.sparkSession.sparkContext.broadcast(values)


def _stack_model_columns(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.array(
        [batch[f"{model}_{name}"].to_numpy(zero_copy_only=False) for model in MODELS]
    )


def _top_k_filter(ngrams: DataFrame, priority: Column, limit: int) -> Column:
    """Build a predicate selecting at most ``limit`` n-grams with the highest integer ``priority``.

    The collected histogram is small: priorities that sum to ``n`` have at most ``sqrt(2 * n) + 1``
    distinct values.
    """
    histogram = ngrams.groupBy(priority.alias("priority")).agg(
        F.count("*").alias("n_grams")
    )
    for value, count in sorted(histogram.collect(), reverse=True):
        if (limit := limit - count) < 0:
            return priority > value
    return F.lit(True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = plain_words(pc.utf8_lower(batch["text"]))
        yield pa.record_batch({"word": words.distinct, "n": np.bincount(words.slots)})


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return 64-bit word hashes, with the sign bit set to distinguish them from token ids."""
    hashes = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return (
        np.fromiter(hashes, np.uint64, len(words)).view(np.int64)
        | np.iinfo(np.int64).min
    )


def _hash_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"code": _hash_words(batch["word"])})


def _extract_bigrams(
    texts: pa.Array, head: HeadVocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and second token of every bigram, and the offsets of each text.

    Words that may be in the tail are represented by their hash instead of a token id.
    """
    words = plain_words(pc.utf8_lower(texts))
    positions = pc.index_in(head.words.value, words.distinct).fill_null(-1).to_numpy()
    head_indices = np.flatnonzero(positions >= 0)
    token_ids = np.full(len(words.distinct), _UNKNOWN, np.int64)
    token_ids[positions[head_indices]] = head_indices + _FIRST_WORD

    unmatched = np.flatnonzero(token_ids == _UNKNOWN)
    hashes = _hash_words(words.distinct.take(unmatched))
    bitmap = head.tail_bitmap.value
    bits = bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63)
    token_ids[unmatched] = np.where(bits & 1, hashes, _UNKNOWN)
    tokens = np.insert(token_ids[words.slots], words.bounds, _BOUNDARY)
    return tokens[:-1], tokens[1:], words.bounds + np.arange(len(words.bounds))


def _is_unresolved(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first < 0) | (second < 0)


def _extract_unresolved_bigrams(
    batches: Iterator[pa.RecordBatch], head: HeadVocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second, _ = _extract_bigrams(batch["text"], head)
        is_unresolved = _is_unresolved(first, second)
        yield pa.record_batch(
            {"first": first[is_unresolved], "second": second[is_unresolved]}
        )


def _count_and_pack_keys(
    key_chunks: Iterator[np.ndarray], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield packets of distinct keys and their counts, flushing every few million keys.

    Counting and packing need several times the memory of the keys. To limit peak usage, keys are
    buffered by groups of shards and the buffers are flushed one at a time.
    """

    def flush_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        return to_packets(*np.unique(keys, return_counts=True), n_shards)

    buffers = [[] for _ in range(_LANES_PER_TALLY)]
    n_pending = 0
    for chunk in key_chunks:
        buffer_ids = (chunk % n_shards).astype(np.uint8) % _LANES_PER_TALLY
        split_points = np.cumsum(np.bincount(buffer_ids))[:-1]
        for buffer, indices in zip(
            buffers, np.split(np.argsort(buffer_ids, kind="stable"), split_points)
        ):
            buffer.append(chunk[indices])
        if (n_pending := n_pending + len(chunk)) >= _TOKENS_PER_TALLY:
            yield from map(flush_buffer, filter(None, buffers))
            n_pending = 0
    yield from map(flush_buffer, filter(None, buffers))


def _count_keys(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    return _count_and_pack_keys(
        (batch["key"].to_numpy() for batch in batches), n_shards
    )


def _count_grams(
    batches: Iterator[pa.RecordBatch], head: HeadVocabulary, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the bigrams that need no tail lookup, and of their second tokens."""

    def extract_head_keys(batch: pa.RecordBatch) -> np.ndarray:
        first, second, _ = _extract_bigrams(batch["text"], head)
        is_resolved = ~_is_unresolved(first, second)
        np.add.at(unigram_counts, second[is_resolved], 1)
        return first[is_resolved] * head.n_tokens + second[is_resolved]

    unigram_counts = np.zeros(head.tail_start, np.int64)
    yield from _count_and_pack_keys(map(extract_head_keys, batches), n_shards)
    seen_tokens = np.flatnonzero(unigram_counts)[::-1]
    yield to_packets(-1 - seen_tokens, unigram_counts[seen_tokens], n_shards)


def _gain(counts: np.ndarray, backoff_mass: np.ndarray) -> np.ndarray:
    return np.log1p(np.maximum(counts - 1, 0) / backoff_mass)


def _compute_head_gains(
    batches: Iterator[pa.RecordBatch], smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, *counts = map(np.asarray, batch.select(["key", *MODELS]).columns)
        yield pa.record_batch(
            [keys, *smoothing.gains(keys, np.array(counts))], ["key", *MODELS]
        )


def _compute_gains(
    batches: Iterator[pa.RecordBatch],
    spare: Broadcast[np.ndarray],
    chances: Broadcast[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Compute bigram gains from broadcast head statistics and the tail statistics in each row."""

    def get_token_stat(
        batch: pa.RecordBatch, side: str, name: str, head_stats: np.ndarray
    ) -> np.ndarray:
        tokens = batch[side].to_numpy()
        values = _stack_model_columns(batch, name)
        in_head = tokens < head_stats.shape[1]
        values[:, in_head] = head_stats[:, tokens[in_head]]
        return values

    for batch in batches:
        backoff_mass = get_token_stat(batch, "first", "spare", spare.value)
        backoff_mass *= get_token_stat(batch, "second", "chance", chances.value)
        gains = _gain(
            np.array([batch[model].to_numpy() for model in MODELS]), backoff_mass
        )
        yield pa.record_batch([batch["key"], *gains], ["key", *MODELS])


def _lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the sorted ``table``, or -1 if it is missing.

    The last entry of ``table`` must be greater than every key.
    """
    order = np.argsort(keys)
    positions = np.empty_like(order)
    positions[order] = np.searchsorted(table, keys[order])
    return np.where(table[positions] == keys, positions, -1)


def _score_common(
    batches: Iterator[pa.RecordBatch],
    head: HeadVocabulary,
    token_losses: Broadcast[np.ndarray],
    common: Broadcast[list[np.ndarray]],
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Yield partial losses for each text, and lookup packets for the rare bigrams.

    The losses exclude the gains of rare and unresolved (``open``) bigrams. Words that may be in the
    tail are scored as the unknown token at this stage.
    """

    def build_batch(row_ids: np.ndarray, **columns: object) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(row_ids), field.type) for field in _SCORED_SCHEMA
        }
        return pa.record_batch(
            {**null_columns, **columns, "row": row_ids}, _SCORED_SCHEMA
        )

    def flush_block() -> pa.RecordBatch:
        keys, row_ids = map(np.concatenate, zip(*pending))
        pending.clear()
        first_row = row_ids[0]
        row_ids = row_ids[np.argsort(keys)]
        keys.sort()
        row_ids -= first_row
        packets = to_packets(keys, row_ids, n_shards)
        columns = dict(zip(packets.column_names, packets.columns))
        return build_batch(np.full(len(packets), first_row), **columns)

    def score_batch(batch: pa.RecordBatch, row_ids: np.ndarray) -> pa.RecordBatch:
        common_keys, *gains = common.value
        first, second, offsets = _extract_bigrams(batch["text"], head)
        is_unresolved = _is_unresolved(first, second)
        keys = np.where(is_unresolved, -1, first * head.n_tokens + second)
        positions = _lookup_sorted(common_keys, keys)
        tokens = np.where(second < 0, _UNKNOWN, second)
        if (is_rare := (positions < 0) & ~is_unresolved).any():
            pending.append(
                (keys[is_rare], row_ids[offsets_to_segment_ids(offsets)[is_rare]])
            )
        losses = {
            model: reduce_segments(token_loss[tokens] - gain[positions], offsets)
            for model, token_loss, gain in zip(MODELS, token_losses.value, gains)
        }
        pairs = pa.StructArray.from_arrays(
            [first[is_unresolved], second[is_unresolved]], _SIDES
        )
        unresolved = pa.ListArray.from_arrays(
            sizes_to_offsets(reduce_segments(is_unresolved, offsets)), pairs
        )
        sizes = np.diff(offsets)
        return build_batch(
            row_ids, doc_id=batch["doc_id"], n_tokens=sizes, open=unresolved, **losses
        )

    pending, n_rows = [], 0
    for batch in batches:
        yield score_batch(batch, n_rows + np.arange(len(batch)))
        n_rows += len(batch)
        if sum(len(keys) for keys, _ in pending) >= _KEYS_PER_BLOCK:
            yield flush_block()
    if pending:
        yield flush_block()

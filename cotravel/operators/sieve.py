"""Bloom filtering to avoid shuffling rows whose join key has no match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.scratch import materialize

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
_N_WORDS = 1 << 20


def sieve(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``lookup`` on ``keys``.

    The lookup keys are broadcast as a single-hash Bloom filter of bounded size. The false positive
    rate grows with the number of keys, so an exact join must follow. Null keys are treated like any
    other value.
    """

    def get_word_and_mask(source: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*(source[key] for key in keys))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), _N_WORDS), mask

    word_index, mask = get_word_and_mask(lookup)
    bitmap = F.broadcast(
        lookup.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    word_index, mask = get_word_and_mask(df)
    is_set = (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute an exact semi join with ``lookup`` for a ``df`` that is expensive to shuffle.

    An anti join on the key columns alone finds the Bloom filter's false positives. Only the rows
    that pass a second filter, built from those false positives, go through the exact join.
    """
    candidates, _ = sieve(df, lookup, keys)
    false_positives = materialize(
        candidates.select(*keys).join(lookup, list(keys), "left_anti")
    )
    ambiguous, confirmed = sieve(candidates, false_positives, keys)
    return confirmed.unionByName(ambiguous.join(lookup, list(keys), "left_semi"))

"""Training data helpers: binary labels, fold assignment and bounded-size sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    The result is false for a null id.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring values other than 0 and 1."""
    label = F.col(label_col).cast("int")
    valid_labels = labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def lowest_hash_prefilter(
    hash_col: Column, sample_size: int, n_rows: Column | int
) -> Column:
    """Build a filter that keeps about the lowest ``2 * sample_size`` 64-bit hashes.

    This keeps the subsequent sort small.
    """
    return (hash_col / 2.0**64 + 0.5) * n_rows <= 2 * sample_size + 100


def sample_documents(docs: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """Return the rows of ``docs`` for at most ``max_ids`` of the distinct ``doc_id`` in ``ids``.

    The ids with the lowest hashes are selected. Their count is bounded, so they are broadcast to
    avoid shuffling the text.
    """
    matched_ids = ids.select("doc_id").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    id_hash = F.xxhash64("doc_id")
    candidate_ids = matched_ids.filter(
        lowest_hash_prefilter(id_hash, max_ids, matched_ids.count())
    )
    sampled_ids = materialize(candidate_ids.orderBy(id_hash, "doc_id").limit(max_ids))
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")

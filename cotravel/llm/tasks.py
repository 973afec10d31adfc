"""Run kernels on slices of a partition that are small enough to fit in memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.llm.arrays import balanced_slices
from cotravel.workers import BatchKernel, map_batches

# Kernels use roughly 20x their input size in memory. A single text is never split across slices.
SLICE_BYTES = 2 << 20
_CHUNK_BYTES = 8 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as kernels require."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_kernel(
    kernel: Callable[..., pa.Array], return_type: str, text: Column | str, *args: object
) -> Column:
    """Apply ``kernel(texts, *args)`` as an Arrow UDF that returns one value per text."""

    def run_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[slc], *args) for slc in slice_texts_by_bytes(texts)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run_kernel, return_type)(sanitize_text(text))


def map_texts(
    rows: DataFrame,
    kernel: BatchKernel,
    schema: str,
    *args: object,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``map_batches`` with about ``slice_bytes`` of the ``text`` column per batch."""

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[slc]
            for batch in batches
            for slc in slice_texts_by_bytes(batch["text"], slice_bytes)
        )
        yield from kernel(slices, *args)
        # The worker is reused across tasks and would otherwise retain its largest batch's memory.
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(rows.sparkSession)
    return map_batches(
        rows.withColumn("text", sanitize_text("text")), run_kernel, schema
    )


def key_changes(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Flag the first row and rows whose ``keys`` (must be non-null) differ from the row before."""
    is_new_key = np.arange(len(rows)) == 0
    for key in keys:
        is_new_key[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_new_key


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    is_group_start: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of a few megabytes without splitting a group across chunks."""
    pending, n_bytes = [], 0
    for batch in filter(len, batches):
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _CHUNK_BYTES and (
            split_at := np.flatnonzero(is_group_start(batch)).max(initial=0)
        ):
            yield pa.concat_batches([*pending, batch[:split_at]])
            pending, n_bytes, batch = [], 0, batch[split_at:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` each, keeping every text intact."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless a limit is already configured.

    By default a batch of texts takes tens of megabytes, and each task holds several copies, all of
    them outside the executor heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)

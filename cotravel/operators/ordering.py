"""Skew-resistant row numbering and ordering for groups that may be too large for one task.

A plain window function processes each group in a single task, and one intersection or placeholder
id can account for much of the log. These helpers get the same results from bounded partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.functions.clock import DAY_S, floor_div
from cotravel.operators.frames import join_on_key_hash
from cotravel.scratch import materialize

_COPIES_PER_CHUNK = 10_000


def sort_into_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition id ``slice`` and a ``serial`` within it.

    Range boundaries are sampled, so the result is materialized to keep them stable across readers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "slice": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def assign_positions_from_slices(
    sliced_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Convert ``slice`` and ``serial`` to ``pos``, the 1-based row number within each group."""
    slice_stats = sliced_df.groupBy(*group_by, "slice").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    cumulative_window = Window.partitionBy(*group_by).orderBy("slice")
    rows_before = F.sum("size").over(cumulative_window) - F.col("size")
    offsets = slice_stats.select(
        *group_by, "slice", (rows_before - F.col("first_serial")).alias("shift")
    )
    return (
        join_on_key_hash(sliced_df, offsets, [*group_by, "slice"])
        .withColumn("pos", F.col("serial") + F.col("shift") + 1)
        .drop("slice", "serial", "shift")
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the row number by ``order_by`` within each group, for groups of any size."""
    return assign_positions_from_slices(
        sort_into_slices(df, [*group_by, *order_by]), group_by
    )


def with_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank_no``: 1 plus the number of rows with a higher ``count_col``.

    The unpartitioned window only processes distinct counts, and positive counts that sum to ``n``
    have fewer than ``sqrt(2 * n)`` distinct values.
    """
    df = materialize(df)
    histogram = df.groupBy(count_col).agg(F.count("*").alias("ties"))
    n_higher = F.sum("ties").over(Window.orderBy(F.desc(count_col))) - F.col("ties")
    ranks = histogram.select(count_col, (n_higher + 1).alias("rank_no"))
    return df.join(ranks, count_col).select(*df.columns, "rank_no")


def top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based row number ``pos``."""
    pos = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(pos.alias("pos"), "*")


def assign_overlapping_blocks(
    df: DataFrame, lookahead_s: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Assign rows to day-long blocks for windows that look up to ``lookahead_s`` seconds ahead.

    Adds ``block`` and ``offset_s``, the time offset within the block. Rows at the start of a block
    are duplicated at the end of the previous one and flagged there with ``is_echo``.

    With ``partition_by``, rows are repartitioned by those columns and ``block`` while they are
    still narrow. Aggregations and windows within such a block then need no further shuffle.
    """
    block_s = max(DAY_S, lookahead_s)
    offset = F.pmod("ts", block_s)
    overlap_flags = F.when(offset < lookahead_s, F.array(F.lit(False), F.lit(True)))
    replicated_df = df.withColumn(
        "is_echo", F.explode(overlap_flags.otherwise(F.array(F.lit(False))))
    )
    block_shift = F.col("is_echo").cast("long")
    blocks = replicated_df.withColumn("block", floor_div("ts", block_s) - block_shift)
    if partition_by:
        blocks = blocks.drop("is_echo").repartition(*partition_by, "block")
        blocks = blocks.withColumn("is_echo", F.col("block") < floor_div("ts", block_s))
    return blocks.withColumn("offset_s", offset + block_shift * block_s)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting very large counts across tasks."""
    n_copies = F.col(count_col)
    chunks = (
        df.filter(n_copies > _COPIES_PER_CHUNK)
        .withColumn(
            "done",
            F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(*df.columns, "done")
        .withColumn(
            count_col, F.least(n_copies - F.col("done"), F.lit(_COPIES_PER_CHUNK))
        )
        .drop("done")
    )
    bounded_df = df.filter(n_copies <= _COPIES_PER_CHUNK).unionByName(chunks)
    return bounded_df.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), n_copies))
    ).drop(count_col)

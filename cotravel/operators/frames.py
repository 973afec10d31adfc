"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.workers import spread


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however often a later filter references them.

    Predicate pushdown would inline their expressions at each reference; the generator blocks it.
    """
    return df.withColumns(columns).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )


def join_on_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], multiplies: bool = False
) -> DataFrame:
    """Inner join on ``keys``, using a single hash of them as the shuffle key.

    This has two benefits. Adaptive query execution splits a skewed key only if the join has its
    own shuffles, rather than sharing one with an adjacent aggregation on the same keys. Spark also
    radix-sorts a single integer, which makes a multi-key join about a third faster.

    The keys themselves are compared with BETWEEN, which unlike ``=`` stays out of the shuffle key.
    Set ``multiplies`` for a high fan-out join so that it uses all cores even on small inputs.
    """
    right_aliases = {key: f"right_{key}" for key in keys}
    left, right = (side.withColumn("hash", F.xxhash64(*keys)) for side in (left, right))
    if multiplies:
        left, right = spread(left, "hash"), spread(right, "hash")
    return (
        left.join(right.withColumnsRenamed(right_aliases), "hash")
        .filter(
            " AND ".join(
                f"{key} BETWEEN {alias} AND {alias}"
                for key, alias in right_aliases.items()
            )
        )
        .drop("hash", *right_aliases.values())
    )

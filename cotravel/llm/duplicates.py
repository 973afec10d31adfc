"""Shared pipeline for near-duplicate detection of texts and vectors.

1. Exact duplicates are collapsed into one *node*, regardless of the number of copies.
2. Potentially similar nodes are grouped. A large group is split into blocks, and each pair of blocks
   forms a *tile* of bounded size, so no node pair of the group belongs to more than one tile.
3. A task compares the pairs in a tile and returns *tile results*: for each node, the number of rows
   it is linked to and the root of its component within that tile. Pairs are never materialized.
4. The tile results are merged into duplicate classes, which are joined back to the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.graph.components import connected_components
from cotravel.keys import PAIR_KEY
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.sieve import sieve
from cotravel.scratch import materialize, materialize_with_count
from cotravel.workers import spread


def collapse_exact_duplicates(df: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate ``df`` to one ``node`` per non-null ``fingerprint``; return the nodes and count.

    Each node keeps its number of ``copies``, their smallest ``id``, and their other columns.
    """
    content_cols = [
        F.first(name).alias(name) for name in df.drop("id", "fingerprint").columns
    ]
    return materialize_with_count(
        df.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *content_cols)
        .withColumn("node", F.monotonically_increasing_id())
    )


def assign_blocks(
    members: DataFrame, group_cols: Sequence[str], n_blocks: Column
) -> DataFrame:
    """Hash each ``node`` to a ``block``, and list all blocks of its group in ``partners``.

    ``n_blocks`` is an aggregate expression over a group's members. Nodes in singleton groups are
    filtered out before the shuffle.
    """
    groups = materialize(
        members.groupBy(*group_cols)
        .agg(F.count("*").alias("size"), F.ceil(n_blocks).alias("n_blocks"))
        .filter(F.col("size") > 1)
        .select(*group_cols, F.least("size", "n_blocks").alias("n_blocks"))
    )
    candidates, _ = sieve(members, groups, group_cols)
    return (
        candidates.join(groups, list(group_cols))
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
        .withColumn("partners", F.sequence(F.lit(0), F.col("n_blocks") - 1))
        .drop("n_blocks")
    )


def copy_into_tiles(dealt: DataFrame, content: DataFrame) -> DataFrame:
    """Join the block assignments in ``dealt`` to ``content`` and replicate per partner block.

    A row's tile is identified by the blocks ``low`` and ``high``, one of which is its own.
    """
    return (
        dealt.join(content, "node")
        .withColumn("other", F.explode("partners"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("partners", "other")
    )


def repartition_tiles(
    tiled: DataFrame, group_cols: Sequence[str], order: str = "block"
) -> DataFrame:
    """Repartition by tile, and sort each partition by tile and then by the ``order`` column."""
    tile_key = [*group_cols, "low", "high"]
    return spread(tiled, *tile_key).sortWithinPartitions(*tile_key, order)


def merge_tile_components(tile_results: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every linked ``node`` across all tiles."""
    edges = (
        tile_results.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .distinct()
    )
    return connected_components(edges.toDF(*PAIR_KEY)).toDF("node", "component")


def assign_duplicate_classes(
    df: DataFrame, nodes: DataFrame, tile_results: DataFrame
) -> DataFrame:
    """Return each row's ``id`` and ``fingerprint`` with its ``n_links`` and ``class_id``.

    ``n_links`` counts the other rows that it is linked to, including exact duplicates. ``class_id``
    is the smallest id in its connected component, which may be its own.
    """
    tile_results = materialize(tile_results)
    degrees = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_metadata = nodes.select("node", "fingerprint", "id", "copies")
    linked = materialize(
        node_metadata.join(degrees, "node").join(
            merge_tile_components(tile_results), "node"
        )
    )
    class_ids = linked.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = join_on_key_hash(linked, class_ids, ["component"]).select(
        "node", "n_links", "class_id"
    )
    assignments = node_metadata.join(classes, "node", "left").select(
        "fingerprint",
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
    return (
        df.select("id", "fingerprint")
        .join(assignments.filter(F.col("n_links") > 0), "fingerprint", "left")
        .withColumns(
            {
                "n_links": F.zeroifnull("n_links"),
                "class_id": F.coalesce("class_id", "id"),
            }
        )
    )

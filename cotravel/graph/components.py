"""Connected components by repeated contraction.

Edges are split into partitions of bounded size. Each task contracts its partition, mapping every
node to the smallest node reachable within it. A node with different roots in different partitions
creates bridge edges between those roots. These form a much smaller graph, which is solved
recursively. Long chains take a few passes rather than one per edge, and a hub's edges are spread
across partitions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.keys import PAIR_KEY
from cotravel.operators.encounters import symmetrize_pairs, sorted_pair
from cotravel.scratch import materialize, materialize_with_count
from cotravel.workers import map_batches

# Each task holds its partition in memory; tiny partitions are not worth the Python worker overhead.
EDGES_PER_TASK = 250_000
_MIN_EDGES_PER_TASK = 10_000

_NODE_KEY = ["scope", "car_id"]
_STAR_SCHEMA = "scope BIGINT, car_id BIGINT, root BIGINT"


def connected_components(
    edges: DataFrame,
    scope: str | None = None,
    links_per_task: int = EDGES_PER_TASK,
    n_stored: int | None = None,
) -> DataFrame:
    """Label each ``car_id`` in the graph with ``component_id``, its component's smallest car id.

    If ``scope`` names an integer column, each of its values defines a separate graph, and the
    column is included in the result. Edges are materialized first, unless ``n_stored`` is given to
    indicate that they are already a table scan of at most that many rows.
    """
    scope_value = (F.col(scope) if scope else F.lit(0)).cast("long").alias("scope")
    scoped = edges.select(scope_value, *sorted_pair()).distinct()
    scoped, n_edges = (
        materialize_with_count(scoped) if n_stored is None else (scoped, n_stored)
    )
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    min_tasks = max(2, min(n_cores, n_edges // _MIN_EDGES_PER_TASK))
    roots = _roots(scoped, n_edges, links_per_task, min_tasks)
    scope_cols = [F.col("scope").alias(scope)] if scope else []
    return roots.select(*scope_cols, "car_id", F.col("root").alias("component_id"))


def _roots(
    edges: DataFrame, n_edges: int, links_per_task: int, min_tasks: int = 1
) -> DataFrame:
    n_tasks = max(min_tasks, math.ceil(n_edges / links_per_task))
    if n_tasks == 1:
        return materialize(
            map_batches(edges.coalesce(1), _contract_partition, _STAR_SCHEMA)
        )

    partitioned_edges = symmetrize_pairs(edges).repartitionByRange(
        n_tasks, "scope", *PAIR_KEY
    )
    local_roots = materialize(
        map_batches(partitioned_edges, _contract_partition, _STAR_SCHEMA)
    )
    min_roots = local_roots.groupBy(*_NODE_KEY).agg(F.min("root").alias("lowest"))
    bridges, n_bridges = materialize_with_count(
        local_roots.join(min_roots, _NODE_KEY)
        .filter(F.col("root") != F.col("lowest"))
        .select("scope", "lowest", "root")
        .toDF("scope", *PAIR_KEY)
        .distinct()
    )
    if n_bridges == 0:
        return min_roots.withColumnRenamed("lowest", "root")
    merged_roots = _roots(bridges, n_bridges, links_per_task).withColumnRenamed(
        "car_id", "lowest"
    )
    return materialize(
        min_roots.join(merged_roots, ["scope", "lowest"], "left").select(
            *_NODE_KEY, F.coalesce("root", "lowest").alias("root")
        )
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each car in a partition to the smallest car id connected to it within that partition."""
    batches = list(batches)
    if not batches:
        return
    scope, src, dst = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    scopes, scope_codes = np.unique(scope, return_inverse=True)
    cars, car_codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    nodes, indices = np.unique(
        np.tile(scope_codes, 2) * len(cars) + car_codes, return_inverse=True
    )
    roots = label_local_components(*np.split(indices, 2), len(nodes))
    node_cars = cars[nodes % len(cars)]
    yield pa.record_batch(
        {
            "scope": scopes[nodes // len(cars)],
            "car_id": node_cars,
            "root": node_cars[roots],
        }
    )


def label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with the smallest node in their component, in memory.

    Uses vectorized union-find: hook each edge's larger root under the smaller one and compress
    paths, until no edge connects different roots.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots

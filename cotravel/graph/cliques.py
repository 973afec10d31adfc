"""Triangle and maximal clique enumeration on the companion graph.

Both orient edges from the lower-degree node to the higher-degree node. This bounds every adjacency
list by ``sqrt(2 * n_edges)`` and avoids enumerating all pairs of a hub's neighbors.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.functions.shares import count_possible_pairs
from cotravel.graph.links import degrees, orient_edges_by_degree
from cotravel.operators.car_sets import drop_subsets
from cotravel.operators.frames import join_on_key_hash
from cotravel.scratch import materialize
from cotravel.workers import map_batches, spread

_CLIQUES_PER_BATCH = 10_000


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return one row per triangle, as ``car_id``, ``other_car_id`` and ``third_car_id``."""
    triangles = _group_triangles_by_edge(orient_edges_by_degree(edges))
    return triangles.select(
        "car_id", "other_car_id", F.explode("thirds").alias("third_car_id")
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute each car's ``n_triangles`` and local clustering coefficient (``closure``)."""
    triangle_nodes = find_triangles(edges).select(
        F.explode(F.array("*")).alias("car_id")
    )
    counts = triangle_nodes.groupBy("car_id").agg(F.count("*").alias("n_triangles"))
    closure = F.try_divide("n_triangles", count_possible_pairs(F.col("n_companions")))
    return (
        degrees(edges)
        .join(counts, "car_id", "left")
        .fillna(0)
        .withColumn("closure", closure)
    )


def find_maximal_cliques(edges: DataFrame) -> DataFrame:
    """Find all maximal cliques of three or more ``cars``.

    Each clique is found among the out-neighbors of its lowest-ranked node. A join then removes
    those that a lower-ranked node extends. The result includes the minimum and maximum
    ``repeat_num`` over each clique's edges.
    """
    oriented_edges = orient_edges_by_degree(edges)
    neighborhoods = (
        spread(_group_triangles_by_edge(oriented_edges), "car_id")
        .groupBy(F.col("car_id").alias("anchor"))
        .agg(F.collect_list(F.struct("other_car_id", "thirds")).alias("fans"))
    )
    cliques = materialize(
        map_batches(neighborhoods, _search, "anchor BIGINT, cars ARRAY<BIGINT>")
    )
    return (
        drop_subsets(cliques)
        .select("cars", F.explode("cars").alias("car_id"))
        .join(oriented_edges, "car_id")
        .filter(F.array_contains("cars", F.col("other_car_id")))
        .groupBy("cars", F.size("cars").cast("long").alias("n_cars"))
        .agg(
            F.min("repeat_num").alias("min_repeat_num"),
            F.max("repeat_num").alias("max_repeat_num"),
        )
    )


def _group_triangles_by_edge(oriented_edges: DataFrame) -> DataFrame:
    """Group triangles by lowest-ranked edge, with its nodes' common out-neighbors as ``thirds``."""
    adjacency = oriented_edges.groupBy("car_id").agg(
        F.collect_list("other_car_id").alias("above")
    )
    edges = adjacency.filter(F.size("above") >= 2).withColumn(
        "other_car_id", F.explode("above")
    )
    return (
        join_on_key_hash(
            edges, adjacency.toDF("other_car_id", "other_above"), ["other_car_id"]
        )
        .select(
            "car_id",
            "other_car_id",
            F.array_intersect("above", "other_above").alias("thirds"),
        )
        .filter(F.size("thirds") > 0)
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cliques = (
        {"anchor": anchor, "cars": sorted(clique)}
        for batch in batches
        for anchor, triangle_groups in zip(batch["anchor"].to_pylist(), batch["fans"])
        for clique in _bron_kerbosch(anchor, triangle_groups.as_py())
    )
    for clique_batch in batched(cliques, _CLIQUES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(clique_batch)


def _bron_kerbosch(anchor: int, triangle_groups: list[dict]) -> Iterator[list[int]]:
    """Run Bron-Kerbosch with pivoting on the subgraph induced by ``anchor``'s out-neighbors."""
    neighbors = defaultdict(set)
    for group in triangle_groups:
        neighbors[group["other_car_id"]].update(group["thirds"])
        for third in group["thirds"]:
            neighbors[third].add(group["other_car_id"])

    stack = [([anchor], set(neighbors), set())]
    while stack:
        clique, candidates, excluded = stack.pop()
        if not candidates and not excluded:
            yield clique
            continue
        pivot = max(
            candidates | excluded, key=lambda car: len(neighbors[car] & candidates)
        )
        for car in candidates - neighbors[pivot]:
            stack.append(
                ([*clique, car], candidates & neighbors[car], excluded & neighbors[car])
            )
            candidates.remove(car)
            excluded.add(car)

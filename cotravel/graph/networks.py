"""Companion network analysis: connected components, threshold hierarchies and shortest paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import HIERARCHY_THRESHOLDS
from cotravel.graph.components import connected_components
from cotravel.graph.links import degrees, symmetrize_edges
from cotravel.operators.frames import join_on_key_hash, union_all
from cotravel.scratch import materialize, materialize_with_metric


def find_networks(edges: DataFrame) -> DataFrame:
    """Return each car with its component's id (the minimum car id) and size, and its own degree."""
    members = connected_components(edges).withColumnRenamed(
        "component_id", "network_id"
    )
    sizes = members.groupBy("network_id").agg(F.count("*").alias("n_cars"))
    return (
        join_on_key_hash(members, sizes, ["network_id"])
        .join(degrees(edges), "car_id")
        .select("car_id", "network_id", "n_cars", "n_companions")
    )


def build_hierarchy(
    edges: DataFrame, thresholds: Sequence[int] = HIERARCHY_THRESHOLDS
) -> DataFrame:
    """Compute the connected components of the edges above each threshold in a single run.

    ``parent_id`` identifies the enclosing group at the next lower threshold.
    """
    sorted_thresholds = F.lit(sorted(set(thresholds))).cast("array<bigint>")
    level_edges = edges.select(
        "*", F.posexplode(sorted_thresholds).alias("level", "threshold")
    ).filter(F.col("repeat_num") > F.col("threshold"))
    members = connected_components(level_edges, "level").withColumnRenamed(
        "component_id", "group_id"
    )
    edge_counts = level_edges.groupBy("level", F.col("car_id1").alias("car_id")).count()
    groups = (
        members.join(edge_counts, ["level", "car_id"], "left")
        .groupBy("level", "group_id")
        .agg(F.count("*").alias("n_cars"), F.sum("count").alias("n_links"))
    )
    parents = members.select(F.col("level") + 1, "car_id", "group_id").toDF(
        "level", "group_id", "parent_id"
    )
    threshold = sorted_thresholds[F.col("level").cast("int")].alias("threshold")
    return groups.join(parents, ["level", "group_id"], "left").select(
        threshold, "group_id", "n_cars", "n_links", "parent_id"
    )


def breadth_first_search(
    edges: DataFrame, car_id: int, n_buckets: int = 32
) -> DataFrame:
    """Return each car reachable from ``car_id``, its distance in ``hops`` and its predecessor ``via_id``.

    Edges are hash-partitioned into ``n_buckets`` by source car, and each hop scans only the
    frontier's partitions. A neighbor of the frontier is unvisited unless it is in the last two
    levels, so each level is written once and the search never rescans the full visited set.
    """

    def get_bucket(car_col: Column | str) -> Column:
        return F.pmod(F.hash(car_col), n_buckets)

    adjacency = (
        symmetrize_edges(edges)
        .toDF("via_id", "car_id")
        .withColumn("bucket", get_bucket("via_id"))
    )
    adjacency = materialize(
        adjacency.hint("rebalance", "bucket"), partition_by=["bucket"]
    )
    source_id = F.lit(car_id).cast("long")
    seed = adjacency.filter(
        (F.col("bucket") == get_bucket(source_id)) & (F.col("via_id") == source_id)
    ).limit(1)
    next_frontier = seed.selectExpr(
        "via_id AS car_id", "0L AS hops", "bigint(NULL) via_id"
    )
    levels = []
    while True:
        frontier, buckets = materialize_with_metric(
            next_frontier, F.collect_set(get_bucket("car_id"))
        )
        levels.append(frontier)
        if not buckets:
            return union_all(levels)
        next_frontier = (
            adjacency.filter(F.col("bucket").isin(buckets))
            .join(frontier.select(F.col("car_id").alias("via_id"), "hops"), "via_id")
            .join(union_all(levels[-2:]), "car_id", "left_anti")
            .groupBy("car_id", (F.col("hops") + 1).alias("hops"))
            .agg(F.min("via_id").alias("via_id"))
        )

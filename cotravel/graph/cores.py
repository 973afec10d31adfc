"""K-core decomposition: a car's core number is the largest ``k`` for which it is in the k-core."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.graph.components import connected_components
from cotravel.graph.links import degrees, symmetrize_edges
from cotravel.keys import PAIR_KEY
from cotravel.scratch import materialize, materialize_with_metric


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return the degree (``n_companions``) and ``core_no`` of each car in the graph.

    Cars outside the 2-core have core number 1. For the rest, an upper bound starts at the car's
    degree in the 2-core and is lowered to the h-index of its neighbors' bounds until convergence
    (Montresor, De Pellegrini and Miorandi, IEEE TPDS 2013). Each iteration recomputes only cars with
    a neighbor updated in the previous one, and writes only bounds that are below their initial value.
    """
    two_core = prune_trees(edges)
    adjacency = symmetrize_edges(two_core)
    initial_bounds = materialize(degrees(two_core))
    bounds = initial_bounds.withColumn("core_no", F.col("n_companions"))
    affected, n_updated = bounds, 1
    while n_updated:
        lowered = _tighten_core_bounds(bounds, adjacency, affected).filter(
            F.col("core_no") < F.col("n_companions")
        )
        lowered, n_updated = materialize_with_metric(
            lowered.drop("n_companions"), F.count_if("is_news")
        )
        updated = lowered.filter("is_news").select(
            F.col("car_id").alias("other_car_id")
        )
        affected = adjacency.join(updated, "other_car_id")
        bounds = initial_bounds.join(lowered.drop("is_news"), "car_id", "left")
        bounds = bounds.withColumn("core_no", F.coalesce("core_no", "n_companions"))
    return degrees(edges).join(bounds.drop("n_companions"), "car_id", "left").fillna(1)


def prune_trees(edges: DataFrame) -> DataFrame:
    """Return the edges of the 2-core by repeatedly removing leaves (cars of degree 1).

    Each pass removes every leaf along with the whole chain that leads to it. Creating a new leaf
    takes the removal of at least two old ones, so the leaf count at least halves with each pass.
    """
    edges = edges.select(*PAIR_KEY)
    while True:
        is_leaf = F.col("n_companions") == 1
        low_degree = degrees(edges).filter(F.col("n_companions") <= 2)
        low_degree, n_leaves = materialize_with_metric(low_degree, F.count_if(is_leaf))
        if n_leaves == 0:
            return edges
        chain_id = F.coalesce("component_id", "car_id").alias("chain_id")
        chains = connected_components(
            _join_on_both_endpoints(edges, low_degree, "left_semi")
        )
        chain_cars = low_degree.join(chains, "car_id", "left").select(
            "car_id", "n_companions", chain_id
        )
        dangling = chain_cars.join(
            chain_cars.filter(is_leaf).select("chain_id"), "chain_id", "left_semi"
        )
        edges = materialize(
            _join_on_both_endpoints(edges, materialize(dangling), "left_anti")
        )


def _join_on_both_endpoints(edges: DataFrame, cars: DataFrame, how: str) -> DataFrame:
    for endpoint in PAIR_KEY:
        edges = edges.join(cars.select(F.col("car_id").alias(endpoint)), endpoint, how)
    return edges


def _tighten_core_bounds(
    bounds: DataFrame, adjacency: DataFrame, affected: DataFrame
) -> DataFrame:
    """Run one h-index iteration. The window has a row per distinct neighbor bound, not per neighbor."""
    n_at_least_k = F.sum("count").over(
        Window.partitionBy("car_id").orderBy(F.desc("k"))
    )
    h_indexes = (
        adjacency.join(materialize(affected.select("car_id").distinct()), "car_id")
        .join(
            bounds.select("car_id", "core_no").toDF("other_car_id", "k"), "other_car_id"
        )
        .groupBy("car_id", "k")
        .count()
        .withColumn("supported", F.least("k", n_at_least_k))
        .groupBy("car_id")
        .agg(F.max("supported").alias("h_index"))
    )
    new_bound = F.least("core_no", "h_index")
    return bounds.join(h_indexes, "car_id", "left").select(
        "car_id",
        "n_companions",
        new_bound.alias("core_no"),
        (new_bound < F.col("core_no")).alias("is_news"),
    )

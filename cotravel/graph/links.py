"""Undirected edges: one row per car pair, ``car_id1 < car_id2``, with its maximum ``repeat_num``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.keys import PAIR_KEY
from cotravel.operators.encounters import (
    symmetrize_pairs,
    orient_by_rarer_car,
    sorted_pair,
)
from cotravel.scratch import materialize


def to_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs into undirected edges, keeping the maximum ``repeat_num``."""
    return materialize(
        pairs.groupBy(*sorted_pair()).agg(F.max("repeat_num").alias("repeat_num"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``car_id`` and ``other_car_id``."""
    return symmetrize_pairs(edges.select(*PAIR_KEY)).toDF("car_id", "other_car_id")


def degrees(edges: DataFrame) -> DataFrame:
    """Return the degree of each car in the graph as ``n_companions``."""
    return (
        symmetrize_edges(edges)
        .groupBy("car_id")
        .agg(F.count("*").alias("n_companions"))
    )


def orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each edge from its lower-degree endpoint, ``car_id``, to ``other_car_id``.

    With ``m`` edges, the out-degree is at most ``sqrt(2 * m)``, and a supernode has almost no
    outgoing edges. The orientation follows a strict ordering of the cars, so the result is acyclic.
    """
    return orient_by_rarer_car(edges, symmetrize_edges(edges))

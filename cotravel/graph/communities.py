"""Communities: fleets inside a network that hubs and chance links have glued together.

Two steps take turns, and each is kept only if it raises modularity. In a *merge*, all communities
join their most strongly tied neighbor at once, as in affinity clustering (Bateni et al., NeurIPS
2017). In a *move*, single cars change to the neighboring community where they gain the most, as in
the Louvain method, which undoes the mistakes of the merges before they grow. Nothing is random, and
modularity is summed in integers, so the split does not depend on the partitioning.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.graph.cliques import triangles
from cotravel.graph.components import connected_components
from cotravel.graph.links import degrees, neighbors
from cotravel.keys import PAIR
from cotravel.operators.encounters import both_directions, sorted_pair
from cotravel.scratch import materialize, materialize_counted, materialize_measured

MIN_GAIN = 0.005

_MOVES_PER_MERGE = 2

# In each move one car in so many stays put, so that neighbors don't swap places forever.
_RESTING_ONE_IN = 4


class _Split(NamedTuple):
    """Each car's community, each community's ``volume`` of link ends, and the modularity."""

    members: DataFrame
    volumes: DataFrame
    modularity: float


def communities(links: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Each linked car with its ``n_companions`` and ``community_id``, that group's smallest car.

    The search ends when a merge and its moves together gain no more than ``min_gain``. Every
    community is connected within itself.
    """
    ties, n_links = materialize_counted(_ties(links))
    members = degrees(ties).select(
        "car_id", F.col("car_id").alias("community_id"), "n_companions"
    )
    if n_links == 0:
        return members

    def better(split: _Split, proposed: DataFrame) -> _Split:
        return max(
            split, _assess(proposed, ties, n_links), key=lambda each: each.modularity
        )

    split, move_nos, reached = _assess(members, ties, n_links), count(), -2.0
    while split.modularity > reached + min_gain:
        reached = split.modularity
        split = better(split, _merged(split, ties, n_links))
        for _ in range(_MOVES_PER_MERGE):
            before_move = split.modularity
            split = better(split, _moved(split, ties, n_links, next(move_nos)))
            if split.modularity <= before_move + min_gain:
                break

    inner = _with_communities(ties, split.members).filter("community1 = community2")
    return split.members.join(connected_components(inner), "car_id", "left").select(
        "car_id",
        F.coalesce("component_id", "car_id").alias("community_id"),
        "n_companions",
    )


def _ties(links: DataFrame) -> DataFrame:
    """A link's ``strength`` is 1 plus its triangles, of which a chance link has none."""
    sides = F.array(*(F.struct(*sorted_pair(*side)) for side in ("ab", "ac", "bc")))
    return (
        triangles(links)
        .toDF("a", "b", "c")
        .select(F.inline(sides))
        .unionByName(links.select(*PAIR))
        .groupBy(*PAIR)
        .agg(F.count("*").alias("strength"))
    )


def _with_communities(ties: DataFrame, members: DataFrame) -> DataFrame:
    labels = members.select("car_id", "community_id")
    for side in "12":
        ties = ties.join(
            labels.toDF(f"car_id{side}", f"community{side}"), f"car_id{side}"
        )
    return ties


def _between_communities(ties: DataFrame, members: DataFrame) -> DataFrame:
    """Every link from both sides, with the communities in place of its cars."""
    labeled = _with_communities(ties, members).select(
        "community1", "community2", "strength"
    )
    return both_directions(labeled.toDF(*PAIR, "strength"))


def _assess(members: DataFrame, ties: DataFrame, n_links: int) -> _Split:
    members = materialize(members)
    n_ends = 2 * n_links
    volumes = (
        _between_communities(ties, members)
        .groupBy(F.col("car_id1").alias("community_id"))
        .agg(
            F.count("*").alias("volume"),
            F.count_if(F.expr("car_id1 = car_id2")).alias("inner"),
        )
    )
    volume, inner = (F.col(name).cast("DECIMAL(18)") for name in ("volume", "inner"))
    volumes, surplus = materialize_measured(
        volumes, F.sum(inner * n_ends - volume * volume)
    )
    return _Split(members, volumes.drop("inner"), int(surplus) / n_ends**2)


def _merged(split: _Split, ties: DataFrame, n_links: int) -> DataFrame:
    """Join each community to its closest neighbor among those linked to it more than by chance."""
    both_volumes = F.col("volume1").cast("double") * F.col("volume2")
    closeness = F.struct(
        F.col("strength") / F.sqrt(both_volumes), F.xxhash64(*sorted_pair()), "car_id2"
    )
    closest = (
        _between_communities(ties, split.members)
        .filter("car_id1 <> car_id2")
        .groupBy(*PAIR)
        .agg(F.count("*").alias("n_links"), F.sum("strength").alias("strength"))
        .join(split.volumes.toDF("car_id1", "volume1"), "car_id1")
        .join(split.volumes.toDF("car_id2", "volume2"), "car_id2")
        .filter(F.col("n_links") > both_volumes / (2 * n_links))
        .groupBy("car_id1")
        .agg(F.max(closeness)["car_id2"].alias("car_id2"))
    )
    return _relabeled(split.members, connected_components(closest), "community_id")


def _moved(split: _Split, ties: DataFrame, n_links: int, move_no: int) -> DataFrame:
    """Move cars to the community to which they have the most links beyond chance."""
    is_active = F.pmod(F.xxhash64("car_id", F.lit(move_no)), _RESTING_ONE_IN) > 0
    offers = split.members.select("car_id", "community_id").toDF(
        "other_car_id", "offered"
    )
    is_own = F.col("offered") == F.col("community_id")
    n_companions = F.col("n_companions")
    others_volume = F.col("volume") - F.when(is_own, n_companions).otherwise(0)
    gain = F.col("count") - n_companions * (others_volume / (2 * n_links))
    preference = F.struct(gain, is_own, F.xxhash64("car_id", "offered"), "offered")
    best = (
        neighbors(ties)
        .filter(is_active)
        .join(offers, "other_car_id")
        .groupBy("car_id", "offered")
        .count()
        .join(split.volumes.toDF("offered", "volume"), "offered")
        .join(split.members, "car_id")
        .groupBy("car_id")
        .agg(F.max(preference)["offered"])
    )
    return _relabeled(split.members, best, "car_id")


def _relabeled(members: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    changed = members.join(changes.toDF(key, "new_id"), key, "left")
    return changed.withColumn(
        "community_id", F.coalesce("new_id", "community_id")
    ).drop("new_id")

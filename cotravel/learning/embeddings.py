"""Low-dimensional embeddings of frequent cars, in which cars that share baskets are close.

Random vectors are first averaged from cars to baskets and back, which clusters each group
(see Chen et al., CIKM 2019). Each car is then pulled toward the frequent partners that are still
distant, as in retrofitting (Faruqui et al., NAACL 2015). Each step is a join and an aggregation,
so unlike with Word2Vec, the vocabulary never has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import MIN_BASKETS
from cotravel.keys import SESSION_KEY
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.groups import filter_frequent_members, find_candidate_partners
from cotravel.scratch import materialize

ATTRACTION_WEIGHT = 0.6

_CAR_COLUMNS = ["car_id", "support"]


def car_embeddings(
    members: DataFrame,
    min_count: int = MIN_BASKETS,
    n_dims: int = 32,
    n_iterations: int = 2,
) -> DataFrame:
    """Return ``support`` and a unit ``embedding`` for each car in at least ``min_count`` baskets."""
    dims = [f"x{index}" for index in range(n_dims)]
    frequent = filter_frequent_members(members, min_count)
    partners = materialize(find_candidate_partners(frequent, min_count))
    vectors = _normalize_vectors(
        _basket_averages(frequent.select(*SESSION_KEY, *_CAR_COLUMNS), dims), dims
    )
    for _ in range(n_iterations):
        vectors = _normalize_vectors(
            _pull_toward_partners(vectors, partners, dims), dims
        )
    return vectors.select(*_CAR_COLUMNS, F.array(*dims).alias("embedding"))


def _basket_averages(members: DataFrame, dims: list[str]) -> DataFrame:
    """Average random car vectors per basket, then sum the basket vectors per car.

    Cars in many baskets are down-weighted so that placeholder ids do not skew every embedding.
    """
    projections = (
        F.expr(f"sum(xxhash64(car_id, {seed}) * weight) / count(*) AS {dim}")
        for seed, dim in enumerate(dims)
    )
    baskets = (
        members.withColumn("weight", 1 / F.sqrt("support"))
        .groupBy(*SESSION_KEY)
        .agg(*projections)
    )
    return (
        join_on_key_hash(members, baskets, SESSION_KEY)
        .groupBy(*_CAR_COLUMNS)
        .sum(*dims)
        .toDF(*_CAR_COLUMNS, *dims)
    )


def _pull_toward_partners(
    vectors: DataFrame, partners: DataFrame, dims: list[str]
) -> DataFrame:
    """Move each anchor car's vector toward its partners, weighted by cosine distance.

    Only the rarer car of a pair is updated, as a placeholder id cannot be close to all its partners.
    """
    anchors = vectors.select("car_id", *dims).toDF(
        "anchor", *(f"own_{dim}" for dim in dims)
    )
    distance = F.expr(" - ".join(["1", *(f"{dim} * own_{dim}" for dim in dims)]))
    steps = (
        F.expr(
            f"{ATTRACTION_WEIGHT}D * sum(distance * {dim}) / greatest(sum(distance), 1) AS step_{dim}"
        )
        for dim in dims
    )
    updates = (
        partners.join(anchors, "anchor")
        .join(vectors, "car_id")
        .withColumn("distance", distance)
        .groupBy(F.col("anchor").alias("car_id"))
        .agg(*steps)
    )
    update_exprs = (f"{dim} + coalesce(step_{dim}, 0) AS {dim}" for dim in dims)
    return vectors.join(updates, "car_id", "left").selectExpr(
        *_CAR_COLUMNS, *update_exprs
    )


def _normalize_vectors(vectors: DataFrame, dims: list[str]) -> DataFrame:
    norm = F.sqrt(F.expr(" + ".join(f"{dim} * {dim}" for dim in dims)))
    normalized = (f"{dim} / length AS {dim}" for dim in dims)
    return materialize(
        vectors.withColumn("length", norm).selectExpr(*_CAR_COLUMNS, *normalized)
    )

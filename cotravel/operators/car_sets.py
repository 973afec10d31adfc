"""Containment joins on sets of cars.

A set is stored as a sorted array, ``cars``. It is always joined on its ``anchor``, its least
frequent car, so that a very common id never becomes a skewed join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.keys import SESSION_KEY
from cotravel.operators.frames import join_on_key_hash
from cotravel.scratch import materialize


def drop_subsets(car_sets: DataFrame) -> DataFrame:
    """Drop each set that is a subset of a set with a different anchor."""
    non_anchor_cars = F.explode(F.array_remove("cars", F.col("anchor")))
    candidate_supersets = car_sets.select("cars", non_anchor_cars).toDF(
        "cover", "anchor"
    )
    subsets = (
        car_sets.join(candidate_supersets, "anchor")
        .filter(_is_subset("cars", "cover"))
        .select("cars")
    )
    return car_sets.join(subsets.distinct(), "cars", "left_anti")


def project_baskets(
    members: DataFrame, partners: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Project each basket containing an ``anchor`` onto that anchor's partners, as ``present``.

    ``partners`` has one row per ``anchor`` and partner ``car_id``. Array size is bounded by the
    anchor's partner count regardless of basket size. Baskets with no partners produce no row.
    """
    anchor_baskets = members.select(
        *group_cols, *SESSION_KEY, F.col("car_id").alias("anchor")
    )
    candidates = anchor_baskets.join(partners, [*group_cols, "anchor"])
    return (
        join_on_key_hash(
            candidates, members.select(*SESSION_KEY, "car_id"), [*SESSION_KEY, "car_id"]
        )
        .groupBy(*group_cols, "anchor", *SESSION_KEY)
        .agg(F.sort_array(F.collect_list("car_id")).alias("present"))
    )


def join_containing_baskets(car_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Join each row of ``car_sets`` to every basket that contains all of its ``cars``."""
    car_sets = materialize(car_sets)
    partners = car_sets.select("anchor", F.explode("cars").alias("car_id")).distinct()
    projected = project_baskets(members, partners)
    return (
        car_sets.join(projected, "anchor")
        .filter(_is_subset("cars", "present"))
        .drop("present")
    )


def _is_subset(subset_col: str, superset_col: str) -> Column:
    return F.size(F.array_except(subset_col, superset_col)) == 0

"""Companion pairs: two cars whose encounter count exceeds a threshold.

In dense traffic, nearly all encounters occur by chance, and their number is quadratic in traffic
volume. The search is exact without enumerating them. It picks a strategy per time slot and runs
the same steps regardless of log size:

1. Sparse time slots of a road are joined in full, as each read has a bounded number of neighbors.
2. Dense slots yield lower bounds that undercount by at most ``slack`` (``pair_bounds``).
3. The few pairs within ``slack`` of the threshold get an exact lookup of their dense encounters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import PAIR_THRESHOLD, WINDOW_S
from cotravel.keys import PAIR_KEY, SIGHTING_KEY
from cotravel.operators.density import (
    find_dense_slots,
    is_dense,
    with_density,
    with_neighbor_density,
    find_sparse_encounters,
)
from cotravel.operators.encounters import count_pairs, find_pair_encounters
from cotravel.operators.frames import join_on_key_hash, union_all
from cotravel.operators.pair_bounds import (
    DenseTraffic,
    build_dense_traffic,
    compute_lower_bounds,
)
from cotravel.operators.sightings import deduplicate_with_counts, drop_incomplete
from cotravel.scratch import materialize


def companion_pairs(
    sightings: DataFrame, threshold: int = PAIR_THRESHOLD, window_s: int = WINDOW_S
) -> DataFrame:
    """Return the pairs (``car_id1 < car_id2``) whose ``repeat_num`` exceeds ``threshold``."""
    sparse_encounters, dense_traffic = _split_by_density(sightings, window_s)
    candidates = _find_candidate_pairs(
        sparse_encounters, dense_traffic, threshold, window_s
    )
    dense_encounters = find_pair_encounters(
        candidates.select(*PAIR_KEY), dense_traffic.reads, window_s
    )
    return _pairs_above_threshold(union_all([candidates, dense_encounters]), threshold)


def find_companion_encounters(
    sightings: DataFrame, threshold: int = PAIR_THRESHOLD, window_s: int = WINDOW_S
) -> DataFrame:
    """Return all encounters of the pairs that have more than ``threshold`` encounters.

    Sparse encounters are materialized because they are used for both the counts and the output.
    """
    sparse_encounters, dense_traffic = _split_by_density(sightings, window_s)
    sparse_encounters = materialize(sparse_encounters)
    candidates = _find_candidate_pairs(
        sparse_encounters, dense_traffic, threshold, window_s
    )
    dense_encounters = materialize(
        find_pair_encounters(
            candidates.select(*PAIR_KEY), dense_traffic.reads, window_s
        )
    )
    pairs = materialize(
        _pairs_above_threshold(
            union_all([candidates, dense_encounters]), threshold
        ).select(*PAIR_KEY)
    )
    return join_on_key_hash(
        sparse_encounters.unionByName(dense_encounters), pairs, PAIR_KEY
    )


def estimate_companion_pairs(
    sightings: DataFrame,
    max_error: int,
    threshold: int = PAIR_THRESHOLD,
    window_s: int = WINDOW_S,
) -> DataFrame:
    """Estimate companion pairs without the exact lookup, undercounting by at most ``max_error``.

    There are no false positives, and no pair above ``threshold + max_error`` is missed.
    """
    sparse_encounters, dense_traffic = _split_by_density(sightings, window_s)
    return _pairs_above_threshold(
        union_all(
            [
                sparse_encounters,
                compute_lower_bounds(dense_traffic, max_error, window_s),
            ]
        ),
        threshold,
    )


def _pairs_above_threshold(encounters: DataFrame, threshold: int) -> DataFrame:
    return count_pairs(encounters).filter(F.col("repeat_num") > threshold)


def _split_by_density(
    sightings: DataFrame, window_s: int
) -> tuple[DataFrame, DenseTraffic]:
    """Return the encounters involving a sparse read, and the dense reads that produce the rest.

    Reads in and near dense slots are reused, so they are materialized in one scan. Every other row
    is treated as a separate read, as deduplicating those is not worth the cost.
    """
    valid_sightings = drop_incomplete(sightings).select(*SIGHTING_KEY)
    dense_slots = find_dense_slots(valid_sightings, window_s)
    near_dense_reads = with_neighbor_density(
        valid_sightings, dense_slots, window_s
    ).filter("is_near_crowd")
    near_dense_reads = materialize(deduplicate_with_counts(near_dense_reads, "density"))
    dense_traffic = build_dense_traffic(
        near_dense_reads.filter(is_dense()).drop("density"), dense_slots, window_s
    )
    boundary_reads = near_dense_reads.filter(~is_dense()).drop("density")
    sparse_reads = with_density(valid_sightings, dense_slots, window_s).filter(
        ~is_dense()
    )
    return (
        find_sparse_encounters(
            sparse_reads, dense_traffic.reads, dense_slots, window_s, boundary_reads
        ),
        dense_traffic,
    )


def _find_candidate_pairs(
    sparse_encounters: DataFrame,
    dense_traffic: DenseTraffic,
    threshold: int,
    window_s: int,
) -> DataFrame:
    """Return candidate companion pairs with the total ``weight`` of their sparse encounters."""
    # More slack shrinks the joins in dense slots, but lets more false positives reach the lookup.
    slack = max(0, 7 * threshold // 10)
    partial_counts = [
        sparse_encounters.withColumn("quiet_weight", F.col("weight")),
        compute_lower_bounds(dense_traffic, slack, window_s),
    ]
    return materialize(
        union_all(partial_counts)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("weight").alias("at_least"), F.sum("quiet_weight").alias("weight"))
        .filter(F.col("at_least") > threshold - slack)
    )

"""Queries that detect, score and profile companion pairs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.defaults import PAIR_THRESHOLD, STRONG_THRESHOLD
from cotravel.keys import PAIR_KEY
from cotravel.operators import (
    calibration,
    companions,
    pair_stories,
    pairs,
    regular_routes,
    views,
)
from cotravel.operators.encounters import symmetrize_pairs
from cotravel.operators.ordering import with_rank
from cotravel.operators.quality import drop_invalid_car_ids
from cotravel.plans.inputs import load_full_log, load_pruned_log

SWEPT_WINDOWS_S = (30, 60, 90)


def companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all companion pairs in the unpruned log, in both directions."""
    return symmetrize_pairs(pairs.companion_pairs(load_full_log(spark, data_dir)))


def real_companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companion pairs in the unpruned log, excluding unread plates and shared IDs."""
    return pairs.companion_pairs(drop_invalid_car_ids(load_full_log(spark, data_dir)))


def pruned_companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked companion pairs in the pruned log, in both directions."""
    directed_pairs = symmetrize_pairs(
        pairs.companion_pairs(load_pruned_log(spark, data_dir))
    )
    is_strong = F.col("repeat_num") > STRONG_THRESHOLD
    return with_rank(directed_pairs, "repeat_num").withColumn("is_strong", is_strong)


def encounters(
    spark: SparkSession, data_dir: str, car_ids: Collection[int] = (1,)
) -> DataFrame:
    """Return all encounters of the given cars in the full log, in both directions."""
    return views.explode_encounters(
        companions.find_car_encounters(load_full_log(spark, data_dir), car_ids)
    )


def frequent_pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log's companion pair keys, without counts, for use as a watchlist."""
    return symmetrize_pairs(
        pairs.companion_pairs(load_full_log(spark, data_dir)).select(*PAIR_KEY)
    )


def frequent_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all encounters of companion pairs in the pruned log, in both directions."""
    return views.explode_encounters(_pruned_companion_encounters(spark, data_dir))


def top_pairs_sql(
    spark: SparkSession, data_dir: str, threshold: int = PAIR_THRESHOLD
) -> DataFrame:
    """Register the ``pruned_*`` views and select the top 20 pairs by encounter count in SQL."""
    return views.preview_pairs(
        load_pruned_log(spark, data_dir), threshold, prefix="pruned_"
    )


def car_companions(spark: SparkSession, data_dir: str, car_id: int = 1) -> DataFrame:
    """Find all cars that had an encounter with ``car_id``."""
    return companions.find_car_companions(load_full_log(spark, data_dir), car_id)


def top_companions_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each car's top three companions by encounter count in the pruned log."""
    return companions.find_top_companions(load_pruned_log(spark, data_dir))


def constant_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars seen with the same companion in at least 80% of their sightings."""
    return companions.find_constant_companions(load_full_log(spark, data_dir))


def companion_pairs_by_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companion pairs by pass, so repeated sightings in a traffic queue count once."""
    return companions.find_pairs_by_pass(load_pruned_log(spark, data_dir))


def pair_chance_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each companion pair's lift over the encounter count expected by chance."""
    return pair_stories.compute_pair_lift(load_pruned_log(spark, data_dir))


def pair_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each companion pair's roads, days and driving order."""
    return pair_stories.pair_profiles(_pruned_companion_encounters(spark, data_dir))


def joint_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each companion pair's encounters into joint trips."""
    return pair_stories.joint_trips(_pruned_companion_encounters(spark, data_dir))


def companion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the maximal road sequences that companion pairs drove together on multiple days."""
    trip_paths = regular_routes.build_trip_paths(
        _pruned_companion_encounters(spark, data_dir)
    )
    return regular_routes.mine_maximal_routes(trip_paths)


def weekly_pair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each week's companion pairs as new, retained or ended."""
    return pair_stories.compute_weekly_changes(
        _pruned_companion_encounters(spark, data_dir)
    )


def companion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate companion pair encounters by road and hour of day."""
    return pair_stories.find_hotspots(load_pruned_log(spark, data_dir))


def pruning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare encounter counts before and after pruning for each companion pair in the full log."""
    return calibration.pruning_loss(load_full_log(spark, data_dir))


def pair_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companion pairs over a grid of time windows and thresholds."""
    return calibration.parameter_sweep(
        load_pruned_log(spark, data_dir), SWEPT_WINDOWS_S
    )


def _pruned_companion_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.find_companion_encounters(load_pruned_log(spark, data_dir))

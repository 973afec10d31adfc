"""Classify car pairs as true companions or as cars that only share a route or a queue.

The model is trained on reviewed pairs. Features cover the pair's encounters and each car's sighting
count. They are symmetric in the two cars and do not encode the car ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import WINDOW_S
from cotravel.functions.clock import epoch_day
from cotravel.keys import PAIR_KEY
from cotravel.learning import logistic
from cotravel.operators.encounters import (
    encounter_time,
    find_pair_encounters,
    sorted_pair,
)
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.sightings import deduplicate_with_counts
from cotravel.scratch import materialize

FEATURES = {
    "never_met": "CAST(n_encounters = 0 AS DOUBLE)",
    "log_encounters": "log1p(n_encounters)",
    "log_roads": "log1p(n_roads)",
    "log_days": "log1p(n_days)",
    "log_rarer_reads": "log1p(least(n_reads1, n_reads2))",
    "log_commoner_reads": "log1p(greatest(n_reads1, n_reads2))",
    "share_of_rarer": "n_road_days / (least(n_reads1, n_reads2) + 1)",
    "share_of_commoner": "n_road_days / (greatest(n_reads1, n_reads2) + 1)",
    "mean_distance_s": "distance_s / greatest(n_encounters, 1)",
}


def with_features(
    pairs: DataFrame, sightings: DataFrame, window_s: int = WINDOW_S
) -> DataFrame:
    """Add the ``FEATURES`` columns to every row of ``pairs``, even if its cars have no sightings."""
    unique_pairs = materialize(pairs.select(*sorted_pair()).distinct())
    cars = materialize(
        unique_pairs.select(F.explode(F.array(*PAIR_KEY)).alias("car_id")).distinct()
    )
    reads = materialize(
        deduplicate_with_counts(join_on_key_hash(sightings, cars, ["car_id"]))
    )
    encounter_stats = (
        find_pair_encounters(unique_pairs, reads, window_s)
        .groupBy(*PAIR_KEY, "road_id", epoch_day(encounter_time()).alias("day_no"))
        .agg(
            F.sum("weight").alias("n"),
            F.sum(
                F.abs(F.col("ts1") - F.col("ts2")).cast("double") * F.col("weight")
            ).alias("s"),
        )
        .groupBy(F.col("car_id1").alias("low"), F.col("car_id2").alias("high"))
        .agg(
            F.sum("n").alias("n_encounters"),
            F.sum("s").alias("distance_s"),
            F.count("*").alias("n_road_days"),
            F.count_distinct("road_id").alias("n_roads"),
            F.count_distinct("day_no").alias("n_days"),
        )
    )
    read_counts = materialize(reads.groupBy("car_id").count())
    pair_stats = (
        pairs.withColumns({"low": F.least(*PAIR_KEY), "high": F.greatest(*PAIR_KEY)})
        .join(encounter_stats, ["low", "high"], "left")
        .join(read_counts.toDF("car_id1", "n_reads1"), "car_id1", "left")
        .join(read_counts.toDF("car_id2", "n_reads2"), "car_id2", "left")
    )
    pair_stats = pair_stats.fillna(
        0, [name for name in pair_stats.columns if name not in pairs.columns]
    )
    features = (F.expr(formula).alias(name) for name, formula in FEATURES.items())
    return materialize(pair_stats.select(*pairs.columns, *features))


def train(review_features: DataFrame, model_path: str) -> None:
    """Train on the reviews that have a verdict and are not held out, and save the model."""
    examples = review_features.filter(~F.col("held_out") & F.isnotnull("verdict"))
    logistic.fit(
        examples.withColumnRenamed("verdict", "label"), list(FEATURES), model_path
    )


def score_pairs(pair_features: DataFrame, model_path: str) -> DataFrame:
    """Replace the features with ``score``, the probability that the two cars travel together."""
    return logistic.score(pair_features, model_path).drop(*FEATURES)

"""Machine learning queries, validated by quality metrics rather than exact comparison."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.keys import PAIR_KEY
from cotravel.learning import classifier, embeddings, habits
from cotravel.learning.forecast import forecast_recurrence
from cotravel.learning.plates import recover_plates
from cotravel.plans.inputs import load_full_log, load_pruned_baskets
from cotravel.scratch import scratch_path
from cotravel.sources.tables import read_table

AUGUST_25_2023 = 1_692_921_600


def companion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict the co-travel probability for each held-out pair review."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    features = classifier.with_features(reviews, load_full_log(spark, data_dir))
    model_path = scratch_path(spark, "model")
    classifier.train(features, model_path)
    predictions = classifier.score_pairs(features.filter("held_out"), model_path)
    return predictions.select("review_id", *PAIR_KEY, "score")


def pair_recurrence_forecast(
    spark: SparkSession, data_dir: str, cutoff_ts: int = AUGUST_25_2023
) -> DataFrame:
    """Predict each pair's probability of an encounter within a week of the cutoff.

    Only pairs with at least five encounters before the cutoff are scored.
    """
    return forecast_recurrence(load_full_log(spark, data_dir), cutoff_ts)


def car_habit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regularly seen cars into five clusters by hourly activity profile."""
    return habits.cluster_profiles(
        habits.build_hour_profiles(load_full_log(spark, data_dir))
    )


def car_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each frequent car in the pruned log as a unit vector close to its companions."""
    return embeddings.car_embeddings(load_pruned_baskets(spark, data_dir))


def unread_plate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely car for each sighting with an unread or missing plate."""
    return recover_plates(load_full_log(spark, data_dir))

"""Queries for sessions, baskets, frequent itemsets of cars and association rules."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.keys import SESSION_KEY
from cotravel.operators import calibration, groups, rules, sessions
from cotravel.operators.ordering import with_position
from cotravel.operators.sightings import distinct
from cotravel.plans.inputs import load_full_log, load_pruned_baskets, load_pruned_log

SWEPT_GAPS_S = (15, 30, 60, 120)
AUGUST_15_2023 = 1_692_057_600


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct sighting with its session."""
    return sessions.label_sessions(distinct(load_full_log(spark, data_dir)))


def road_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's sessions with their time ranges and sizes."""
    return sessions.build_road_sessions(load_full_log(spark, data_dir))


def basket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars in each basket, numbered in order of first appearance."""
    members = sessions.basket_members(load_full_log(spark, data_dir))
    numbered = with_position(members, SESSION_KEY, ["first_ts", "car_id"])
    return numbered.select(*SESSION_KEY, "car_id", "first_ts", "pos", "is_closed")


def baskets_closed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of baskets closed by a subsequent inactivity gap."""
    return sessions.basket_members(
        load_full_log(spark, data_dir), closed_only=True
    ).drop("is_closed")


def roads_with_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket count and maximum basket size for each road that has baskets."""
    return sessions.count_baskets_per_road(
        sessions.basket_members(load_full_log(spark, data_dir))
    )


def basket_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of basket sizes for a range of session gaps."""
    return sessions.basket_size_distribution(
        load_full_log(spark, data_dir), SWEPT_GAPS_S
    )


def car_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support (basket count) of every car that appears in a basket."""
    return groups.find_frequent_cars(
        sessions.basket_members(load_full_log(spark, data_dir)), min_count=1
    )


def top_frequent_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cars by support, with the total number of frequent cars."""
    return groups.top_cars_by_support(
        groups.find_frequent_cars(
            sessions.basket_members(load_full_log(spark, data_dir))
        )
    )


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine car groups that appear in at least 1% of the unpruned log's baskets."""
    return groups.mine_groups_by_support(
        sessions.basket_members(load_full_log(spark, data_dir))
    )


def frequent_groups_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all car groups that appear in at least five baskets of the pruned log."""
    frequent_groups = groups.mine_groups_by_count(load_pruned_baskets(spark, data_dir))
    return frequent_groups.selectExpr(
        "cars", "CAST(size(cars) AS BIGINT) AS n_cars", "freq"
    )


def maximal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent groups that have no frequent superset."""
    return groups.mine_maximal_groups(load_pruned_baskets(spark, data_dir))


def recurring_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine groups that reach the minimum daily support on multiple days."""
    return groups.mine_recurring_groups(load_pruned_baskets(spark, data_dir))


def group_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine high-confidence association rules in which a set of cars implies another car."""
    return rules.mine_association_rules(load_pruned_baskets(spark, data_dir))


def missing_member_prediction(
    spark: SparkSession, data_dir: str, cutoff_ts: int = AUGUST_15_2023
) -> DataFrame:
    """Predict cars missing from later baskets using rules mined from those before ``cutoff_ts``."""
    return rules.predict_missing_members(
        load_pruned_baskets(spark, data_dir), cutoff_ts
    )


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pairs as detected by encounters, by shared baskets, or by both."""
    return calibration.method_agreement(load_pruned_log(spark, data_dir))

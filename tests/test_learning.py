"""Evaluate the models on held-out data."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotravel import commands
from cotravel.learning.forecast import forecast_recurrence
from cotravel.learning.plates import recover_plates
from cotravel.plans import common_sql, models
from tests.brute_force import area_under_roc
from tests import volume
from tests.compare import collect_sorted_rows, run_sql
from tests.samples import (
    AUGUST_13,
    DAY,
    EDGE_CASE_SIGHTINGS,
    generate_town_sightings,
    write_tables,
)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_classifier_meets_auc_threshold_on_held_out_reviews(spark, large_dir):
    held_out_query = "SELECT review_id, verdict FROM pair_reviews WHERE held_out"
    labels = dict(collect_sorted_rows(run_sql(large_dir, held_out_query)))
    scores = dict(
        collect_sorted_rows(
            models.companion_classifier(spark, large_dir).select("review_id", "score")
        )
    )
    assert scores.keys() == labels.keys()
    assert all(0 <= score <= 1 for score in scores.values())
    positive_scores, negative_scores = (
        [scores[review_id] for review_id in scores if labels[review_id] == label]
        for label in (1, 0)
    )
    assert area_under_roc(positive_scores, negative_scores) >= 0.88


def test_scores_are_independent_of_held_out_labels_and_car_order(spark, tmp_path):
    training_reviews = [
        (1, 1, 2, 1, False),
        (2, 21, 20, 1, False),
        (3, 1, 40, 0, False),
        (4, 8, 9, 0, False),
    ]

    def train_and_score(run_name, held_out_reviews):
        run_dir = tmp_path / run_name
        run_dir.mkdir()
        tables = {
            "sightings": generate_town_sightings() + EDGE_CASE_SIGHTINGS,
            "pair_reviews": training_reviews + held_out_reviews,
        }
        write_tables(run_dir, tables)
        sightings_path = f"{run_dir}/sightings.parquet"
        reviews_path = f"{run_dir}/pair_reviews.parquet"
        commands.train(spark, sightings_path, reviews_path, f"{run_dir}/model")
        commands.score(
            spark, sightings_path, reviews_path, f"{run_dir}/model", f"{run_dir}/scores"
        )
        return dict(
            collect_sorted_rows(
                spark.read.parquet(f"{run_dir}/scores").select("review_id", "score")
            )
        )

    scores = train_and_score("first", [(5, 10, 11, 0, True), (6, 43, 999, 0, True)])
    assert (
        train_and_score("swapped", [(5, 11, 10, 1, True), (6, 999, 43, 1, True)])
        == scores
    )
    assert scores[5] > 0.5 > scores[6]


def test_recurrence_forecast_meets_auc_threshold(spark, large_dir):
    cutoff = models.AUGUST_25_2023
    query = f"""
        WITH {common_sql.PRUNED_LOG}, {common_sql.encounter_ctes("pruned")}
        SELECT car_id1, car_id2, count(*) FILTER (greatest(ts1, ts2) < {cutoff}) AS n_past,
               bool_or(ts >= {cutoff} AND greatest(ts1, ts2) < {cutoff + 7 * DAY})
        FROM met GROUP BY ALL HAVING n_past >= 5"""
    expected = collect_sorted_rows(run_sql(large_dir, query))
    actual = collect_sorted_rows(models.pair_recurrence_forecast(spark, large_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    scores = np.array([row[3] for row in actual])
    recurred = np.array([row[3] for row in expected])
    assert area_under_roc(scores[recurred], scores[~recurred]) >= 0.65


def test_forecast_does_not_leak_future_data(frame):
    sightings = generate_town_sightings()
    cutoff = AUGUST_13 + 3 * DAY - 2_000
    past_sightings = [row for row in sightings if row[2] < cutoff]
    full_data_forecast = collect_sorted_rows(
        forecast_recurrence(frame(sightings), cutoff, horizon_s=DAY)
    )
    assert full_data_forecast
    assert (
        collect_sorted_rows(
            forecast_recurrence(frame(past_sightings), cutoff, horizon_s=DAY)
        )
        == full_data_forecast
    )


def test_habit_clusters_meet_explained_variance_threshold(spark, large_dir):
    query = f"""
        WITH {common_sql.TYPED_LOG}
        SELECT car_id, list(ts % 86400 // 14400) FROM (SELECT DISTINCT * FROM log)
        GROUP BY car_id HAVING count(*) >= 10"""
    expected = [
        (
            car,
            len(time_buckets),
            [time_buckets.count(bucket) / len(time_buckets) for bucket in range(6)],
        )
        for car, time_buckets in collect_sorted_rows(run_sql(large_dir, query))
    ]
    actual = collect_sorted_rows(models.car_habit_clusters(spark, large_dir))
    assert [row[:3] for row in actual] == expected

    profiles = np.array([row[2] for row in actual])
    cluster_ids = np.array([row[3] for row in actual])
    clusters = [profiles[cluster_ids == cluster_id] for cluster_id in range(5)]
    within_cluster_sse = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.55 * len(profiles) * profiles.var(axis=0).sum()


def test_embeddings_are_more_similar_for_companions_than_unrelated_cars(
    spark, large_dir
):
    query = f"""
        WITH {common_sql.PRUNED_LOG}, {common_sql.baskets("pruned")}
        SELECT list(car_id ORDER BY car_id) FROM members GROUP BY road_id, start_ts"""
    baskets = [basket for (basket,) in collect_sorted_rows(run_sql(large_dir, query))]
    car_support = Counter(car for basket in baskets for car in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    actual = collect_sorted_rows(models.car_embeddings(spark, large_dir))
    assert [row[:2] for row in actual] == sorted(
        item for item in car_support.items() if item[1] >= 5
    )
    vectors = np.array([row[2] for row in actual])
    assert vectors.shape[1] == 32
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)

    similarities = (vectors @ vectors.T)[np.triu_indices(len(actual), 1)]
    cooccurrences = np.array(
        [pair_support[a[0], b[0]] for a, b in combinations(actual, 2)]
    )
    assert (
        area_under_roc(
            similarities[cooccurrences >= 5], similarities[cooccurrences == 0]
        )
        >= 0.95
    )


def test_recovers_masked_plates(spark, large_dir):
    sightings_df = spark.read.parquet(f"{large_dir}/sightings.parquet")
    is_masked = (F.pmod(F.xxhash64("car_id", "road_id", "ts"), 100) == 0) & (
        F.col("car_id") != 0
    )
    masked_cars = defaultdict(set)
    for car, road, ts in collect_sorted_rows(sightings_df.filter(is_masked).dropna()):
        masked_cars[road, ts].add(car)

    masked_df = sightings_df.withColumn("car_id", F.when(~is_masked, F.col("car_id")))
    predictions = [
        row
        for row in collect_sorted_rows(recover_plates(masked_df))
        if row[:2] in masked_cars
    ]
    assert {row[:2] for row in predictions} == set(masked_cars)
    scored_outcomes = [
        (score, car in masked_cars[road, ts])
        for road, ts, _, car, score, *_ in predictions
    ]
    high_confidence_outcomes = [
        is_correct for score, is_correct in scored_outcomes if score >= 0.5
    ]
    assert sum(is_correct for _, is_correct in scored_outcomes) >= 0.45 * len(
        masked_cars
    )
    assert sum(high_confidence_outcomes) >= 0.85 * len(high_confidence_outcomes)


def test_plate_recovery_uses_route_and_companion_evidence(frame):
    route_history = [
        (1, road, day * DAY + 200 * road) for day in range(6) for road in (1, 2, 3)
    ]
    companion_history = [
        (car, 10 + day, day * DAY + 9_000) for day in range(9) for car in (2, 3)
    ]
    day_start = 20 * DAY
    recovery_cases = [
        (1, 1, day_start),
        (0, 2, day_start + 200),
        (1, 3, day_start + 400),
    ]
    recovery_cases += [
        (2, 50, day_start),
        (None, 50, day_start + 5),
        (0, 60, day_start),
    ]
    recovery_cases += [
        (2, 70, day_start + 9_000),
        (3, 70, day_start + 9_001),
        (0, 70, day_start + 9_002),
    ]
    recovered_df = recover_plates(
        frame(
            route_history
            + companion_history
            + recovery_cases
            + [(0, None, 1), (None, 1, None)]
        )
    )
    assert collect_sorted_rows(
        recovered_df.select("road_id", "car_id", "evidence")
    ) == [
        (2, 1, "route"),
        (50, 3, "companion"),
        (60, None, None),
        (70, None, None),
    ]


def test_unread_plates_with_same_timestamp_are_assigned_distinct_cars(frame):
    companion_history = [
        (car, 10 * (car // 2) + day, day * DAY)
        for day in range(9)
        for car in (2, 3, 4, 5)
    ]
    simultaneous_sightings = [(car, 50, 20 * DAY) for car in (2, 4, 0, None, 0)]
    actual = collect_sorted_rows(
        recover_plates(frame(companion_history + simultaneous_sightings)).select(
            "read_no", "car_id", "score"
        )
    )
    assert actual == [
        (1, 5, pytest.approx(9 / 11)),
        (2, 3, pytest.approx(9 / 11)),
        (3, None, 0),
    ]


def test_plate_recovery_limits_bytes_written_per_sighting(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10k")
    mask_condition = (
        f"road_id % {volume.N_ROADS} = 3 AND car_id % 100 = 1 AND ts < {DAY}"
    )
    sightings_df = volume.generate_commuter_pair_sightings(spark)
    masked_df = sightings_df.selectExpr(
        f"if({mask_condition}, 0, car_id) AS car_id", "road_id", "ts"
    )
    recovered_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: recover_plates(masked_df)
    )
    assert collect_sorted_rows(
        recovered_df.select(*sightings_df.columns)
    ) == collect_sorted_rows(sightings_df.filter(mask_condition))
    assert n_bytes / volume.N_SIGHTINGS < 230


def test_evidence_far_from_unread_plates_is_not_shuffled(spark):
    mask_condition = (
        f"road_id % {volume.N_ROADS} = 3 AND car_id % 100 = 1 AND ts < {DAY}"
    )
    sightings_df = volume.generate_commuter_pair_sightings(spark)
    masked_df = sightings_df.selectExpr(
        f"if({mask_condition}, 0, car_id) AS car_id", "road_id", "ts"
    )
    recovered_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: recover_plates(masked_df)
    )
    assert collect_sorted_rows(
        recovered_df.select(*sightings_df.columns)
    ) == collect_sorted_rows(sightings_df.filter(mask_condition))
    assert n_bytes / volume.N_SIGHTINGS < 160

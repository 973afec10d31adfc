"""Impute the car id of sightings whose plate was not read.

Two kinds of evidence place a car at a road and time at which it was not logged:

* **route**: it was seen shortly before or after, on a frequent route that includes this road;
* **companion**: a car that it usually travels with passed the road at about that time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import UNREAD_PLATE_ID, WINDOW_S
from cotravel.functions.clock import floor_div, follows_within
from cotravel.keys import SIGHTING_KEY, SLOT_KEY
from cotravel.operators.encounters import symmetrize_pairs, nearby
from cotravel.operators.frames import union_all
from cotravel.operators.pairs import companion_pairs
from cotravel.operators.quality import MAX_JUMP_SHARE, drop_invalid_car_ids
from cotravel.operators.routes import infer_sightings
from cotravel.operators.sieve import sieve
from cotravel.scratch import materialize
from cotravel.workers import spread

# Maximum time difference for matching a predicted sighting to an actual one.
TOLERANCE_S = 300

# A companion must exceed this encounter count and cover at least this share of a car's sightings.
COMPANION_THRESHOLD = 5
MIN_COMPANION_SHARE = 0.2

_ROAD_TIME_KEY = ["road_id", "ts"]


def recover_plates(
    sightings: DataFrame,
    unread_id: int = UNREAD_PLATE_ID,
    window_s: int = WINDOW_S,
    max_jump_share: float = MAX_JUMP_SHARE,
) -> DataFrame:
    """Return the most likely ``car_id`` for each sighting with a missing or unread plate.

    ``read_no`` numbers the unread sightings of one road and second, which are assigned different
    cars. ``score`` ranges from 0 to 1 and decreases with weak evidence and with competition among
    the ``n_candidates``. ``evidence`` is route, companion or both. With no candidate, ``car_id`` and
    ``evidence`` are null. Ids that jump on more than ``max_jump_share`` of their sightings do not
    represent a single car, and are excluded both as evidence and as candidates.
    """
    unread = sightings.filter(F.coalesce("car_id", F.lit(unread_id)) == unread_id)
    unread_counts = materialize(
        unread.select(*_ROAD_TIME_KEY).dropna().groupBy(*_ROAD_TIME_KEY).count()
    )
    known = drop_invalid_car_ids(
        sightings.select(*SIGHTING_KEY), max_jump_share, unread_id=unread_id
    )

    route_predictions = infer_sightings(known).withColumnRenamed("share", "by_route")
    predictions = union_all(
        [route_predictions, _predict_from_companions(known, window_s)]
    )
    candidates = _drop_logged_sightings(
        _prefilter_near_unread(predictions, unread_counts), known
    )
    scored = _score_candidates(
        nearby(
            unread_counts.withColumn("car_id", F.lit(unread_id)),
            candidates,
            TOLERANCE_S,
        )
    )

    road_time_window = Window.partitionBy(*_ROAD_TIME_KEY)
    belief_per_read = F.sum("belief").over(road_time_window) / F.col("count")
    read_no = F.row_number().over(
        road_time_window.orderBy(F.desc("belief"), F.desc("other_car_id"))
    )
    ranked = scored.select(
        *_ROAD_TIME_KEY,
        read_no.cast("long").alias("read_no"),
        F.col("other_car_id").alias("car_id"),
        (F.col("belief") / F.greatest(belief_per_read, F.lit(1))).alias("score"),
        "evidence",
        F.count("*").over(road_time_window).alias("n_candidates"),
    )
    reads = unread_counts.select(
        *_ROAD_TIME_KEY, F.explode(F.sequence(F.lit(1), "count")).alias("read_no")
    )
    return reads.join(ranked, reads.columns, "left").fillna(
        0, ["score", "n_candidates"]
    )


def _predict_from_companions(known: DataFrame, window_s: int) -> DataFrame:
    """Predict a car's companions at each of its sightings, weighted by their co-occurrence rate."""
    pairs = symmetrize_pairs(companion_pairs(known, COMPANION_THRESHOLD, window_s))
    sighting_counts = known.groupBy("car_id").count()
    frequent_pairs = materialize(
        pairs.toDF("car_id", "companion_id", "repeat_num")
        .join(sighting_counts, "car_id")
        .withColumn(
            "by_companion", F.least("repeat_num", "count") / (F.col("count") + 1)
        )
        .filter(F.col("by_companion") >= MIN_COMPANION_SHARE)
    )
    spread_s = F.lit(window_s / 2).alias("spread_s")
    companion = F.col("companion_id").alias("car_id")
    return known.join(frequent_pairs, "car_id").select(
        companion, *_ROAD_TIME_KEY, spread_s, "by_companion"
    )


def _prefilter_near_unread(
    predictions: DataFrame, unread_counts: DataFrame
) -> DataFrame:
    """Drop most predictions that have no unread sighting nearby, without a shuffle."""
    slot = floor_div("ts", TOLERANCE_S)
    road = F.col("road_id").cast("long")
    neighbor_slots = F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    unread_slots = unread_counts.select(road.alias("road_id"), neighbor_slots)
    filtered, _ = sieve(
        predictions.withColumns({"road_id": road, "slot": slot}), unread_slots, SLOT_KEY
    )
    return filtered.drop("slot")


def _drop_logged_sightings(predictions: DataFrame, known: DataFrame) -> DataFrame:
    """Drop the predictions that match a logged sighting, as nearly all of them do.

    Only the car's previous and next read at the road matter, and ``known`` stays partitioned by car.
    """
    window_spec = "PARTITION BY car_id, road_id ORDER BY ts"
    prev_ts, next_ts = (
        F.expr(f"{func}(logged_ts) IGNORE NULLS OVER ({window_spec})")
        for func in ("lag", "lead")
    )
    is_logged = follows_within("ts", prev_ts, TOLERANCE_S) | follows_within(
        next_ts, "ts", TOLERANCE_S
    )
    return (
        union_all(
            [spread(predictions, "car_id"), known.withColumn("logged_ts", F.col("ts"))]
        )
        .withColumn("is_logged", F.isnotnull("logged_ts") | is_logged)
        .filter(~F.col("is_logged"))
        .select(*predictions.columns)
    )


def _score_candidates(matches: DataFrame) -> DataFrame:
    """Combine each candidate's best route and companion scores, assuming independence (noisy-OR).

    Each score has a Gaussian decay in the time difference from the unread sighting.
    """
    distance_s = F.abs(F.col("ts") - F.col("other_ts"))
    spread_s = F.col("other_spread_s")
    time_decay = F.exp(-((distance_s / spread_s) ** 2) / 2)
    route_score, companion_score = (
        F.zeroifnull(F.max(F.col(f"other_by_{kind}") * time_decay))
        for kind in ("route", "companion")
    )
    belief = 1 - (1 - route_score) * (1 - companion_score)
    evidence = (
        F.when(route_score == 0, "companion")
        .when(companion_score == 0, "route")
        .otherwise("both")
    )
    return (
        matches.filter(distance_s <= 3 * spread_s)
        .groupBy(*_ROAD_TIME_KEY, "count", "other_car_id")
        .agg(belief.alias("belief"), evidence.alias("evidence"))
    )

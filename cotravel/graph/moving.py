"""Moving convoy detection: track groups across intersections as their membership changes.

Two cars are on a *joint trip* while they have encounters on successive roads. Trips that share a
sighting belong to the same convoy, so a convoy continues when any one member leaves or a camera
misses a read.

A *drive* is a session of one car's sightings with no gap long enough to end every joint trip. A trip
falls within one drive of each car, so the search compares drives rather than full car histories.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import UNREAD_PLATE_ID, WINDOW_S
from cotravel.functions.clock import HOUR_S, floor_div, follows_within
from cotravel.graph.components import connected_components
from cotravel.keys import PAIR_KEY, SESSION_KEY, SIGHTING_KEY
from cotravel.operators.density import (
    find_dense_slots,
    is_dense,
    with_density,
    find_sparse_encounters,
)
from cotravel.operators.encounters import (
    DenseSlots,
    encounter_time,
    find_pair_encounters,
    sorted_pair,
)
from cotravel.operators.ordering import assign_overlapping_blocks, with_position
from cotravel.operators.pair_stories import TRIP_GAP_S
from cotravel.operators.sessions import label_sessions
from cotravel.operators.sieve import sieve
from cotravel.operators.sightings import drop_incomplete, stored_by_car
from cotravel.scratch import materialize, materialize_bucketed, materialize_with_count
from cotravel.workers import spread, get_parallelism

MIN_ROADS = 4

# Convoys with more sightings than this are sorted across multiple tasks.
SIGHTINGS_PER_TASK = 250_000

# A drive id modulo this value encodes the drive's number of roads with dense traffic. The count is
# capped, so the highest remainder means that many or more.
_DENSE_CLASSES = 16

_DRIVES = ["drive_id1", "drive_id2"]
_WINDOWS_PER_SLOT = 8


def moving_convoys(
    sightings: DataFrame,
    min_roads: int = MIN_ROADS,
    max_pause_s: int = TRIP_GAP_S,
    window_s: int = WINDOW_S,
    unread_id: int = UNREAD_PLATE_ID,
) -> DataFrame:
    """Detect moving convoys and return one row per convoy, stop and member at that stop.

    A member shares ``min_roads`` roads with another member without a gap of ``max_pause_s``. Stops
    have a ``stop_no``, ``road_id`` and ``start_ts``. ``status`` is ``joins`` at a member's first
    stop, ``leaves`` at its last, and in between ``stays`` or ``missed`` (with a null ``seen_ts``).

    Assumes every id but ``unread_id`` is a single car; ``quality.drop_invalid_car_ids`` can ensure this.
    """
    if min_roads < 2:
        raise ValueError(f"a trip has at least two roads, not {min_roads}")
    if min(window_s, max_pause_s) < 1:
        raise ValueError("the window and the pause must be at least one second")
    max_leg_s = max_pause_s + window_s
    sightings = (
        drop_incomplete(sightings)
        .filter(F.col("car_id") != unread_id)
        .select(*SIGHTING_KEY)
    )
    dense_slots = find_dense_slots(sightings, window_s)
    drives = _sessionize_drives(
        with_density(sightings, dense_slots, window_s), min_roads, max_leg_s
    )
    encounters = _find_encounters(drives, dense_slots, min_roads, max_leg_s, window_s)
    convoy_sightings = _convoy_sightings(
        _find_trip_spans(encounters, drives, min_roads, max_pause_s), drives
    )

    sizes = convoy_sightings.groupBy("convoy_id").count()
    large_convoys, n_large = materialize_with_count(
        sizes.filter(F.col("count") > SIGHTINGS_PER_TASK)
    )
    if n_large == 0:
        return _build_attendance(
            _visits_by_convoy(convoy_sightings, window_s), max_leg_s
        )
    small_convoy_visits = _visits_by_convoy(
        convoy_sightings.join(large_convoys, "convoy_id", "left_anti"), window_s
    )
    large_convoy_visits = _visits_in_slices(
        convoy_sightings.join(large_convoys, "convoy_id", "left_semi"), window_s
    )
    return _build_attendance(small_convoy_visits, max_leg_s).unionByName(
        _build_attendance(large_convoy_visits, max_leg_s)
    )


def compute_miss_rates(convoy_stops: DataFrame) -> DataFrame:
    """Compute how often each road's camera missed a member that was seen before and after.

    A stop is only detected if at least one member was read there, so the rate is a lower bound.
    """
    return (
        convoy_stops.filter(F.col("status").isin("stays", "missed"))
        .groupBy("road_id")
        .agg(
            F.count("*").alias("n_expected"),
            F.count_if(F.isnull("seen_ts")).alias("n_missed"),
        )
        .withColumn("miss_rate", F.col("n_missed") / F.col("n_expected"))
    )


def _with_session_start(df: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Add each row's session ``start_ts``. A gap of ``gap_s`` or more starts a new session.

    All rows of a key share one window partition, so use this only for valid cars and small convoys.
    """
    key_window = Window.partitionBy(*keys).orderBy("ts")
    is_session_start = ~follows_within("ts", F.lag("ts").over(key_window), gap_s)
    marked = df.withColumn("start_ts", F.when(is_session_start, F.col("ts")))
    return marked.withColumn("start_ts", F.max("start_ts").over(key_window))


def _sessionize_drives(
    sightings: DataFrame, min_roads: int, max_leg_s: int
) -> DataFrame:
    """Deduplicate sightings, assign a ``drive_id``, and keep drives with at least ``min_roads`` roads."""
    deduplicated = spread(
        sightings.select(*SIGHTING_KEY, is_dense().alias("is_dense")), "car_id"
    ).distinct()
    drive_window = Window.partitionBy("car_id", "start_ts")
    n_dense = F.size(
        F.collect_set(F.when(F.col("is_dense"), F.col("road_id"))).over(drive_window)
    )
    dense_class = F.least(n_dense, F.lit(_DENSE_CLASSES - 1))
    drive_columns = {
        "drive_id": F.min("serial").over(drive_window) * _DENSE_CLASSES + dense_class,
        "n_roads": F.size(F.collect_set("road_id").over(drive_window)),
    }
    return stored_by_car(
        _with_session_start(deduplicated, ["car_id"], max_leg_s)
        .withColumn("serial", F.monotonically_increasing_id())
        .withColumns(drive_columns)
        .filter(F.col("n_roads") >= min_roads)
        .select("drive_id", *SIGHTING_KEY, "is_dense")
    )


def _find_encounters(
    drives: DataFrame, crowds: DenseSlots, min_roads: int, max_leg_s: int, window_s: int
) -> DataFrame:
    """Find all encounters of drives that may share a trip. The second drive passes ``lag_s`` later.

    Sparse encounters are enumerated, since each sighting has only a few. Dense ones are looked up
    for pairs that could reach ``min_roads`` with them, and for pairs that share enough dense legs.
    """

    def select_with_lag(df: DataFrame) -> DataFrame:
        return df.selectExpr(*PAIR_KEY, "road_id", "ts1", "ts2 - ts1 AS lag_s")

    drives_as_cars = drives.withColumns(
        {"car_id": F.col("drive_id"), "n_copies": F.lit(1)}
    )
    dense_sightings = drives_as_cars.filter("is_dense")
    required_roads = min(min_roads, _DENSE_CLASSES - 1)
    max_dense_roads = F.least(
        *(F.col(drive_col) % _DENSE_CLASSES for drive_col in PAIR_KEY)
    )
    sparse_encounters = materialize(
        select_with_lag(
            find_sparse_encounters(
                drives_as_cars.filter("NOT is_dense"), dense_sightings, crowds, window_s
            )
        )
        .withColumn(
            "n_roads",
            F.size(F.collect_set("road_id").over(Window.partitionBy(*PAIR_KEY))),
        )
        .filter(F.col("n_roads") + max_dense_roads >= required_roads)
        .drop("n_roads")
    )
    legs = _build_legs(
        dense_sightings.filter(F.col("drive_id") % _DENSE_CLASSES >= required_roads),
        max_leg_s,
    )
    candidates = sparse_encounters.filter(max_dense_roads > 0).select(*PAIR_KEY)
    candidates = candidates.union(
        _pairs_with_shared_legs(legs, min_roads - 1, window_s)
    ).distinct()
    encounters = sparse_encounters.unionByName(
        select_with_lag(find_pair_encounters(candidates, dense_sightings, window_s))
    )
    return encounters.withColumnsRenamed(dict(zip(PAIR_KEY, _DRIVES)))


def _build_legs(drives: DataFrame, max_leg_s: int) -> DataFrame:
    """Pair each sighting with every ``next_road`` its drive passes within ``max_leg_s``.

    Legs start at the lower road id and ``leg_s`` is signed, as two cars may pass the ends in either order.
    """
    drive_window = Window.partitionBy("drive_id")
    leg_window = drive_window.orderBy("drive_s").rangeBetween(
        1 - max_leg_s, max_leg_s - 1
    )
    endpoint = F.struct(
        F.col("road_id").alias("next_road"), F.col("ts").alias("next_ts")
    )
    return (
        drives.withColumn("drive_s", F.col("ts") - F.min("ts").over(drive_window))
        .withColumn("ends", F.collect_list(endpoint).over(leg_window))
        .select("drive_id", "road_id", "ts", F.inline("ends"))
        .filter(F.col("road_id") < F.col("next_road"))
        .withColumn("leg_s", F.col("next_ts") - F.col("ts"))
    )


def _pairs_with_shared_legs(legs: DataFrame, min_legs: int, window_s: int) -> DataFrame:
    """Find candidate drive pairs for a joint trip without enumerating individual encounters.

    Each road change on a joint trip is a leg of both drives, with an encounter at each end. Legs are
    shuffled once by ``lane``, a hash of their two roads and day, then matched with legs that start
    shortly after them and end in the same time slot. Hash collisions can only add false positives.
    """
    slot_s = _WINDOWS_PER_SLOT * window_s
    drive = F.col("drive_id")
    start = F.col("offset_s")
    end = F.col("offset_s") + F.col("leg_s")
    other_drive, other_start, other_end = (
        F.col(f"other.{name}") for name in ("drive", "start", "end")
    )
    leg = F.struct(drive.alias("drive"), start.alias("start"), end.alias("end"))
    slots = F.sequence(floor_div(end - window_s + 1, slot_s), floor_div(end, slot_s))
    lookahead_window = (
        Window.partitionBy("lane", "slot").orderBy(start).rangeBetween(0, window_s - 1)
    )
    return materialize(
        assign_overlapping_blocks(legs, window_s)
        .select(
            F.hash("road_id", "next_road", "block").alias("lane"), start, "leg_s", drive
        )
        .repartition("lane")
        .withColumn("slot", F.explode(slots))
        .withColumn("others", F.collect_list(leg).over(lookahead_window))
        .withColumn("other", F.explode("others"))
        .filter((drive < other_drive) | ((drive > other_drive) & (start < other_start)))
        .filter(F.abs(end - other_end) < window_s)
        .filter(floor_div(F.least(end, other_end), slot_s) == F.col("slot"))
        .groupBy(F.least(drive, other_drive), F.greatest(drive, other_drive))
        .count()
        .filter(F.col("count") >= min_legs)
        .drop("count")
        .toDF(*_DRIVES)
    )


def _find_trip_spans(
    encounters: DataFrame, drives: DataFrame, min_roads: int, max_pause_s: int
) -> DataFrame:
    """Return each car's first and last timestamp per joint trip, numbering trips by start time."""
    partitioned = spread(encounters, *_DRIVES).withColumn(
        "ts2", F.col("ts1") + F.col("lag_s")
    )
    time_bounds = (
        agg_func(f"ts{side}").alias(f"{prefix}{side}")
        for prefix, agg_func in (("from", F.min), ("to", F.max))
        for side in "12"
    )
    trips = (
        _with_session_start(
            partitioned.withColumn("ts", encounter_time()), _DRIVES, max_pause_s
        )
        .groupBy(*_DRIVES, "start_ts")
        .agg(F.count_distinct("road_id").alias("n_roads"), *time_bounds)
        .filter(F.col("n_roads") >= min_roads)
    )
    drive_to_car = drives.select("drive_id", "car_id").distinct()
    for drive_col, car_col in zip(_DRIVES, PAIR_KEY):
        trips = trips.join(drive_to_car.toDF(drive_col, car_col), drive_col).drop(
            drive_col, "n_roads"
        )
    low, high = sorted_pair()
    trips = materialize(trips).withColumns({"low": low, "high": high})
    return with_position(trips, [], ["start_ts", "low", "high"]).selectExpr(
        "pos AS trip_no",
        "stack(2, car_id1, from1, to1, car_id2, from2, to2) AS (car_id, from_ts, to_ts)",
    )


def _convoy_sightings(spans: DataFrame, drives: DataFrame) -> DataFrame:
    """Return the sightings on joint trips, using each convoy's first trip number as ``convoy_id``.

    Includes roads where only one of a trip's cars was read.
    """
    hours = F.sequence(floor_div("from_ts", HOUR_S), floor_div("to_ts", HOUR_S))
    first_trip_no = F.min("trip_no").over(
        Window.partitionBy("car_id", "hour", "road_id", "ts")
    )
    spans = spans.withColumn("hour", F.explode(hours))
    candidates, _ = sieve(
        drives.withColumn("hour", floor_div("ts", HOUR_S)), spans, ["car_id", "hour"]
    )
    trip_sightings = materialize(
        candidates.join(spans, ["car_id", "hour"])
        .filter(F.col("ts").between(F.col("from_ts"), F.col("to_ts")))
        .select(*SIGHTING_KEY, "trip_no", first_trip_no.alias("first_trip_no"))
    )
    deduplicated = trip_sightings.filter(
        F.col("trip_no") == F.col("first_trip_no")
    ).drop("trip_no")
    overlaps = trip_sightings.select("first_trip_no", "trip_no")
    trip_to_convoy = connected_components(overlaps.toDF(*PAIR_KEY)).toDF(
        "first_trip_no", "convoy_id"
    )
    return materialize(
        deduplicated.join(trip_to_convoy, "first_trip_no").drop("first_trip_no")
    )


def _aggregate_visits(sessionized: DataFrame) -> DataFrame:
    """Return each car's first and last timestamp per stop (a convoy's session at one road)."""
    time_bounds = F.min("ts").alias("seen_ts"), F.max("ts").alias("gone_ts")
    return sessionized.groupBy("convoy_id", *SESSION_KEY, "car_id").agg(*time_bounds)


def _visits_by_convoy(sightings: DataFrame, window_s: int) -> DataFrame:
    """Compute visits and their ``stop_no`` with a single shuffle on ``convoy_id``."""
    visits = _aggregate_visits(
        _with_session_start(
            spread(sightings, "convoy_id"), ["convoy_id", "road_id"], window_s
        )
    )
    stop_no = F.dense_rank().over(
        Window.partitionBy("convoy_id").orderBy("start_ts", "road_id")
    )
    numbered = visits.withColumn("stop_no", stop_no.cast("long"))
    return materialize_bucketed(
        numbered, "convoy_id", get_parallelism(sightings.sparkSession)
    )


def _visits_in_slices(sightings: DataFrame, window_s: int) -> DataFrame:
    """Compute visits and their ``stop_no`` for convoys of any size."""
    visits = materialize(
        _aggregate_visits(label_sessions(sightings, ["convoy_id", "road_id"], window_s))
    )
    stop_keys = visits.select("convoy_id", *SESSION_KEY).distinct()
    stops = with_position(stop_keys, ["convoy_id"], ["start_ts", "road_id"])
    return materialize(
        visits.join(stops.withColumnRenamed("pos", "stop_no"), stop_keys.columns)
    )


def _build_attendance(visits: DataFrame, max_absence_s: int) -> DataFrame:
    """Assign a status to each visit, and add rows for stops missed before the car's next visit.

    Each window partition holds one valid car's stops, bounded by how many roads it can pass per day.
    """
    member_window = Window.partitionBy("convoy_id", "car_id").orderBy("stop_no")
    continues_from_previous = follows_within(
        "seen_ts", F.lag("gone_ts").over(member_window), max_absence_s
    )
    continues_to_next = follows_within(
        F.lead("seen_ts").over(member_window), "gone_ts", max_absence_s
    )
    status = (
        F.when(~continues_from_previous, "joins")
        .when(continues_to_next, "stays")
        .otherwise("leaves")
    )
    stop_columns = ["convoy_id", "stop_no", *SESSION_KEY]
    missed = (
        visits.withColumn(
            "until",
            F.when(continues_to_next, F.lead("stop_no").over(member_window) - 1),
        )
        .filter(F.col("until") > F.col("stop_no"))
        .withColumn("stop_no", F.explode(F.sequence(F.col("stop_no") + 1, "until")))
        .select("convoy_id", "stop_no", "car_id", F.lit("missed").alias("status"))
        .join(visits.select(*stop_columns).distinct(), ["convoy_id", "stop_no"])
    )
    observed = visits.select(*stop_columns, "car_id", "seen_ts", status.alias("status"))
    return observed.unionByName(missed, allowMissingColumns=True)

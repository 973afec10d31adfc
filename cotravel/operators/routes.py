"""Derive the road network from observed traffic and use it to infer missed sightings.

A *leg* is two consecutive sightings of a car at different roads, within one drive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.operators.frames import union_all
from cotravel.operators.ordering import assign_overlapping_blocks
from cotravel.operators.sightings import drop_incomplete, stored_by_car
from cotravel.scratch import materialize

# Maximum duration of a drive across three consecutive roads.
MAX_DRIVE_S = 1_500

# Minimum fraction of the traffic between two roads that must pass an intermediate road to infer it.
MIN_MIDDLE_SHARE = 0.2

# A leg is frequent for a car if it is driven on at least this fraction of visits to either end.
MIN_HABIT_SHARE = 0.6

# Uncertainty of arrival times, as a fraction of the travel time of one leg.
TIMING_SPREAD = 0.3

_LEG_KEYS = ["from_road", "next_road"]
_EXPECTED_SIGHTING_COLUMNS = ["car_id", "road_id", "ts", "spread_s", "share"]


def compute_travel_times(sightings: DataFrame) -> DataFrame:
    """Compute the leg count, ``share`` of outgoing legs and median seconds for each road pair."""
    n_outgoing = F.sum("n_legs").over(Window.partitionBy("from_road"))
    return (
        _filter_legs(materialize(_with_next_roads(sightings)))
        .groupBy(*_LEG_KEYS)
        .agg(F.count("*").alias("n_legs"), F.median("next_s").alias("median_s"))
        .withColumn("share", F.col("n_legs") / n_outgoing)
    )


def infer_sightings(sightings: DataFrame) -> DataFrame:
    """Infer probable sightings: ``car_id``, ``road_id``, and ``ts`` with tolerance ``spread_s``.

    ``share`` is the relative frequency of the route. The result may include sightings that were
    actually logged. Each id is assumed to be a single car, and its rows are co-located.
    """
    drives = stored_by_car(_with_next_roads(sightings))
    return _infer_intermediate_sightings(drives).unionByName(
        _infer_from_car_history(drives)
    )


def _with_next_roads(sightings: DataFrame) -> DataFrame:
    """Add the car's next two roads to each sighting, with travel times if within the same drive."""
    per_second = (
        drop_incomplete(sightings)
        .groupBy("car_id", "ts")
        .agg(F.min("road_id").alias("from_road"))
    )
    block_window = Window.partitionBy("car_id", "block").orderBy("offset_s")
    lead_columns = {}
    for prefix, offset in (("next", 1), ("second", 2)):
        drive_s = F.lead("offset_s", offset).over(block_window) - F.col("offset_s")
        lead_columns[f"{prefix}_road"] = F.lead("from_road", offset).over(block_window)
        lead_columns[f"{prefix}_s"] = F.when(drive_s < MAX_DRIVE_S, drive_s)
    drives = (
        assign_overlapping_blocks(per_second, MAX_DRIVE_S)
        .withColumns(lead_columns)
        .filter(~F.col("is_echo"))
    )
    return drives.select("car_id", "ts", "from_road", *lead_columns)


def _is_leg() -> Column:
    return F.isnotnull("next_s") & (F.col("next_road") != F.col("from_road"))


def _filter_legs(drives: DataFrame) -> DataFrame:
    return drives.filter(_is_leg())


def _infer_intermediate_sightings(drives: DataFrame) -> DataFrame:
    """Infer sightings at the roads that traffic commonly passes between the endpoints of a leg."""
    legs = _filter_legs(drives)
    triples = legs.filter(
        F.isnotnull("second_s") & (F.col("second_road") != F.col("next_road"))
    )
    two_hop_paths = triples.selectExpr(
        "from_road", "second_road", "next_road", "next_s / second_s"
    )
    via_roads = materialize(
        union_all(
            [
                two_hop_paths.toDF(*_LEG_KEYS, "road_id", "timing"),
                legs.select(*_LEG_KEYS),
            ]
        )
        .groupBy(*_LEG_KEYS, "road_id")
        .agg(F.count("*").alias("n"), F.avg("timing").alias("timing"))
        .withColumn(
            "share", F.col("n") / F.sum("n").over(Window.partitionBy(*_LEG_KEYS))
        )
        .filter(F.isnotnull("road_id") & (F.col("share") >= MIN_MIDDLE_SHARE))
    )
    ts = F.col("ts") + F.floor(F.col("timing") * F.col("next_s"))
    spread_s = TIMING_SPREAD * F.col("next_s") / 2
    expected = legs.join(via_roads, _LEG_KEYS).select(
        "car_id", "road_id", ts, spread_s, "share"
    )
    return expected.toDF(*_EXPECTED_SIGHTING_COLUMNS)


def _infer_from_car_history(drives: DataFrame) -> DataFrame:
    """Infer the roads before and after each sighting from the car's own frequent legs.

    This covers the first and last road of a trip, which cannot be interpolated between sightings.
    Each sighting is unpivoted into one row for the visit and one for each endpoint of its leg.
    These are combined with a window, which unlike a join on car and road avoids a shuffle when the
    drives are bucketed by car.
    """
    stack_args = "from_road, ts, NULL, 0, from_road, NULL, next_road, 1, next_road, NULL, from_road, -1"
    road_window = Window.partitionBy("car_id", "here")
    repeated_leg = F.when(F.col("n") > 1, F.struct("n", "road_id", "leg_s"))
    road_stats = {
        "visits": F.count("ts").over(road_window),
        "legs": F.collect_list(repeated_leg).over(road_window),
    }
    frequent_legs = (
        drives.withColumn("is_leg", _is_leg())
        .selectExpr(
            "car_id",
            "next_s",
            "is_leg",
            f"stack(3, {stack_args}) AS (here, ts, road_id, way)",
        )
        .filter(F.isnotnull("ts") | F.col("is_leg"))
        .groupBy("car_id", "here", "ts", "road_id", "way")
        .agg(
            F.count("*").alias("n"),
            (F.col("way") * F.ceil(F.avg("next_s"))).alias("leg_s"),
        )
        .withColumns(road_stats)
        .filter(F.isnotnull("ts"))
        .select("car_id", "ts", "visits", F.inline("legs"))
        .withColumn("share", F.col("n") / (F.col("visits") + 1))
        .filter(F.col("share") >= MIN_HABIT_SHARE)
    )
    expected = frequent_legs.select(
        "car_id",
        "road_id",
        F.try_add("ts", "leg_s"),
        TIMING_SPREAD * F.abs("leg_s"),
        "share",
    )
    return expected.toDF(*_EXPECTED_SIGHTING_COLUMNS)

"""Sessionize sightings by an inactivity gap of ``gap_s`` seconds and build baskets of cars.

Timestamps in the same ``gap_s``-wide slot always belong to the same session, so rows are
pre-aggregated to the first and last timestamp of each slot and only the slots are sorted. The
number of slots per road is bounded by the time range (44,640 a month at 60 seconds), regardless of
traffic volume.

A basket is stored as one row per member, never as an array: at an intersection with continuous
traffic, a basket can contain a whole day's cars.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import GAP_S
from cotravel.functions.clock import floor_div, follows_within
from cotravel.keys import SESSION_KEY
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.sightings import drop_incomplete, distinct


def build_session_slots(
    events: DataFrame, keys: Sequence[str], gap_s: int, *agg_exprs: Column
) -> DataFrame:
    """Return the non-empty time slots of each key, with ``agg_exprs`` and session columns.

    Each slot has ``first_ts``, ``last_ts`` and ``opens`` (it starts a session). The session columns
    are ``session_no`` (1-based), ``start_ts`` and ``is_closed`` (a later session exists).
    """
    if gap_s < 1:
        raise ValueError(f"the gap must be at least one second, not {gap_s}")
    slots = events.groupBy(*keys, floor_div("ts", gap_s).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *agg_exprs
    )
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_start = ~follows_within("first_ts", F.lag("last_ts").over(slot_window), gap_s)
    latest_start = F.max(F.when(F.col("opens"), F.col("first_ts")))
    return slots.withColumn("opens", is_start).withColumns(
        {
            "session_no": F.count_if("opens").over(running_window),
            "start_ts": latest_start.over(running_window),
            "is_closed": latest_start.over(running_window)
            < latest_start.over(full_window),
        }
    )


def join_slots(
    events: DataFrame, slots: DataFrame, keys: Sequence[str], gap_s: int
) -> DataFrame:
    """Join events to their time slot, dropping those with no match in ``slots``."""
    slotted = events.withColumn("slot", floor_div("ts", gap_s))
    return join_on_key_hash(slotted, slots, [*keys, "slot"]).drop("slot")


def label_sessions(
    events: DataFrame, keys: Sequence[str] = ("road_id",), gap_s: int = GAP_S
) -> DataFrame:
    """Add ``session_no`` and ``start_ts`` to events, which must have the ``keys`` and ``ts``."""
    slots = build_session_slots(events, keys, gap_s).select(
        *keys, "slot", "session_no", "start_ts"
    )
    return join_slots(events, slots, keys, gap_s)


def build_road_sessions(sightings: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Return one row per road and session of the deduplicated sightings, including singletons."""
    return summarize_sessions(
        label_sessions(distinct(sightings), gap_s=gap_s), "session_no"
    )


def summarize_sessions(labeled: DataFrame, *carried: str) -> DataFrame:
    """Aggregate distinct sightings labeled with ``start_ts`` into session end times and counts."""
    return labeled.groupBy("road_id", *carried, "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_sightings"),
        F.count_distinct("car_id").alias("n_cars"),
    )


def basket_members(
    sightings: DataFrame, gap_s: int = GAP_S, closed_only: bool = False
) -> DataFrame:
    """Return one row per basket and car, with the car's ``first_ts`` in it and ``is_closed``.

    A basket is the set of cars in a session of two or more distinct sightings, keyed by
    ``road_id`` and ``start_ts``. ``closed_only`` excludes each road's last session, which new
    data could still extend.
    """
    complete = drop_incomplete(sightings)
    slots = build_session_slots(complete, ["road_id"], gap_s, _has_multiple_sightings())
    is_end = F.lead("opens", default=True).over(
        Window.partitionBy("road_id").orderBy("slot")
    )
    slots = slots.withColumn("is_lone", F.col("opens") & is_end & ~F.col("is_mixed"))
    slots = slots.filter(~F.col("is_lone")).select(*SESSION_KEY, "slot", "is_closed")
    if closed_only:
        slots = slots.filter("is_closed")
    labeled = join_slots(complete, slots, ["road_id"], gap_s)
    return labeled.groupBy(*SESSION_KEY, "car_id", "is_closed").agg(
        F.min("ts").alias("first_ts")
    )


def count_baskets(members: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return members.select(*SESSION_KEY).distinct().count()


def count_baskets_per_road(members: DataFrame) -> DataFrame:
    """Return the basket count and maximum basket size for each road that has baskets."""
    basket_sizes = members.groupBy(*SESSION_KEY).count()
    return basket_sizes.groupBy("road_id").agg(
        F.count("*").alias("n_baskets"), F.max("count").alias("max_cars")
    )


def basket_size_distribution(sightings: DataFrame, gaps_s: Sequence[int]) -> DataFrame:
    """Count baskets and their sightings for each gap and basket size ``n_cars``.

    A longer gap never splits a slot of the shortest gap, so one pass over those slots covers all.
    """
    min_gap_s = min(gaps_s)
    slot_window = Window.partitionBy("road_id").orderBy("slot")
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def basket_start_ts(gap_s: int) -> Column:
        is_start = ~follows_within("first_ts", "previous_ts", gap_s)
        is_singleton = (
            is_start & ~follows_within("next_ts", "last_ts", gap_s) & ~F.col("is_mixed")
        )
        return F.when(
            ~is_singleton,
            F.max(F.when(is_start, F.col("first_ts"))).over(running_window),
        )

    gap_by_column = {f"start_at_{gap_s}": gap_s for gap_s in gaps_s}
    slots = (
        build_session_slots(
            drop_incomplete(sightings),
            ["road_id"],
            min_gap_s,
            _has_multiple_sightings(),
        )
        .withColumn("previous_ts", F.lag("last_ts").over(slot_window))
        .withColumn("next_ts", F.lead("first_ts").over(slot_window))
        .select(
            "road_id",
            "slot",
            *(basket_start_ts(gap).alias(name) for name, gap in gap_by_column.items()),
        )
        .dropna(how="all", subset=list(gap_by_column))
    )
    start_by_gap = F.map_from_arrays(
        F.lit(list(gap_by_column.values())).cast("array<bigint>"),
        F.array(*gap_by_column),
    )
    return (
        join_slots(distinct(sightings), slots, ["road_id"], min_gap_s)
        .select(
            "road_id",
            "car_id",
            "ts",
            F.explode(start_by_gap).alias("gap_s", "start_ts"),
        )
        .filter(F.isnotnull("start_ts"))
        .transform(summarize_sessions, "gap_s")
        .groupBy("gap_s", "n_cars")
        .agg(F.count("*").alias("n_baskets"), F.sum("n_sightings").alias("n_sightings"))
    )


def _has_multiple_sightings() -> Column:
    """Return whether a slot contains two or more distinct sightings."""
    return ((F.min("car_id") < F.max("car_id")) | (F.min("ts") < F.max("ts"))).alias(
        "is_mixed"
    )

"""Detection of time slots where traffic is too dense to pair every sighting with its neighbors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.keys import SIGHTING_KEY, SLOT_KEY
from cotravel.operators.encounters import (
    DenseSlots,
    matches_to_encounters,
    nearby,
    time_slot,
    slots_in_window,
)
from cotravel.operators.ordering import assign_overlapping_blocks
from cotravel.scratch import materialize, materialize_with_metric

# A road's time slot is dense above this row count: one row every 11 s with the default window.
DENSE_ROWS = 32


def find_dense_slots(df: DataFrame, window_s: int) -> DenseSlots:
    """Find each dense ``slot`` per road, with its row count as ``density``."""
    by_slot = df.groupBy("road_id", time_slot(window_s).alias("slot"))
    dense_slots = by_slot.agg(F.count("*").alias("density")).filter(
        F.col("density") > DENSE_ROWS
    )
    return DenseSlots(
        *materialize_with_metric(dense_slots, F.zeroifnull(F.max("density")))
    )


def with_density(df: DataFrame, crowds: DenseSlots, window_s: int) -> DataFrame:
    """Add the ``density`` of each row's slot, or null if the slot is not in ``crowds``."""
    return (
        df.withColumn("slot", time_slot(window_s))
        .join(crowds.slots, SLOT_KEY, "left")
        .drop("slot")
    )


def with_neighbor_density(
    df: DataFrame, crowds: DenseSlots, window_s: int
) -> DataFrame:
    """Add ``density`` and ``is_near_crowd``, which flags rows in or adjacent to a dense slot.

    A row in a dense slot can only match rows where ``is_near_crowd`` is true.
    """
    slot_offset = F.col("step")
    expanded_slots = materialize(
        crowds.slots.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("road_id", (F.col("slot") + slot_offset).alias("slot"))
        .agg(F.max(F.when(slot_offset == 0, F.col("density"))).alias("density"))
        .withColumn("is_near_crowd", F.lit(True))
    )
    return with_density(df, DenseSlots(expanded_slots, crowds.peak), window_s).fillna(
        False, "is_near_crowd"
    )


def is_dense() -> Column:
    """Return whether a row from ``with_density`` is in a dense slot."""
    return F.isnotnull("density")


def find_sparse_encounters(
    sparse_sightings: DataFrame,
    dense_reads: DataFrame,
    crowds: DenseSlots,
    window_s: int,
    boundary_reads: DataFrame | None = None,
) -> DataFrame:
    """Find all encounters in which at least one sighting is outside the dense slots ``crowds``.

    The number of sparse neighbors per sparse sighting is bounded, as is the number of sparse
    sightings per road and day, so one shuffle and a window function can pair them. Only sightings
    adjacent to a dense slot need a join. If their reads are already available, pass them as
    ``boundary_reads`` to avoid a second scan of ``sparse_sightings``.
    """
    sparse_sightings = sparse_sightings.select(*SIGHTING_KEY)
    one = F.lit(1).cast("long")
    car_id = F.col("car_id")
    other_car_id = F.col("other_car_id")
    lookahead_window = (
        Window.partitionBy("road_id", "block")
        .orderBy("offset_s")
        .rangeBetween(0, window_s - 1)
    )
    other_sighting = F.struct(
        car_id.alias("other_car_id"), F.col("ts").alias("other_ts")
    )
    sparse_matches = (
        assign_overlapping_blocks(sparse_sightings, window_s, ["road_id"])
        .withColumn("others", F.collect_list(other_sighting).over(lookahead_window))
        .filter(~F.col("is_echo"))
        .select(*SIGHTING_KEY, F.inline("others"))
        .filter(
            (car_id < other_car_id)
            | ((car_id > other_car_id) & (F.col("ts") < F.col("other_ts")))
        )
        .withColumns({"n_copies": one, "other_n_copies": one})
    )
    if boundary_reads is None:
        boundary_reads = (
            sparse_sightings.withColumn("slot", F.explode(slots_in_window(window_s)))
            .filter(F.col("slot") != time_slot(window_s))
            .join(crowds.slots, SLOT_KEY, "left_semi")
            .select(*SIGHTING_KEY, one.alias("n_copies"))
        )
    boundary_matches = nearby(
        boundary_reads, dense_reads.select(*boundary_reads.columns), window_s
    )
    return matches_to_encounters(sparse_matches).unionByName(
        matches_to_encounters(boundary_matches)
    )

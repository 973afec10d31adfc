"""Encounter detection: two different cars seen at the same road less than a time window apart.

Joins operate on *reads*: sightings that each represent ``n_copies`` duplicate rows. An encounter
row has ``car_id1 < car_id2``, ``road_id``, the cars' timestamps ``ts1`` and ``ts2``, and a
``weight``: the number of encounters it represents, which is the product of both ``n_copies``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import WINDOW_S
from cotravel.functions.clock import floor_div
from cotravel.keys import PAIR_KEY, SIGHTING_KEY, SLOT_KEY
from cotravel.operators.frames import join_on_key_hash, union_all
from cotravel.scratch import materialize

# At this slot width, half of the reads are far enough from both boundaries to probe only one slot.
_WINDOWS_PER_SLOT = 4

# Slots with more rows than this are salted to mitigate join skew.
ROWS_PER_PART = 1_000


class DenseSlots(NamedTuple):
    """A DataFrame of dense ``slots`` with their ``density``, and the maximum density, ``peak``."""

    slots: DataFrame
    peak: int


def time_slot(window_s: int, ts: str = "ts") -> Column:
    """Return a sighting's time slot, used as part of the join key."""
    if window_s < 1:
        raise ValueError(f"the window must be at least one second, not {window_s}")
    return floor_div(ts, _WINDOWS_PER_SLOT * window_s)


def slots_in_window(window_s: int, ts: str = "ts") -> Column:
    """Return the one or two slots covering all timestamps less than ``window_s`` from ``ts``."""
    slot_s = _WINDOWS_PER_SLOT * window_s
    slot = time_slot(window_s, ts)
    offset = F.pmod(ts, slot_s)
    first_slot = slot - (offset < window_s - 1).cast("long")
    last_slot = slot + (offset > slot_s - window_s).cast("long")
    return F.sequence(first_slot, last_slot)


def nearby(
    reads: DataFrame,
    other_reads: DataFrame,
    window_s: int,
    matching: Sequence[str] = (),
    crowds: DenseSlots | None = None,
) -> DataFrame:
    """Join each read to other cars' reads at the same road less than ``window_s`` apart.

    Columns of ``other_reads`` are prefixed with ``other_``; ``matching`` lists those that also
    exist in ``reads`` and serve as extra join keys. The join key includes a time slot, so a busy
    road is distributed across tasks and a read is only compared with reads close in time. Passing
    ``crowds`` from ``density.find_dense_slots`` enables salting, which also splits single slots.
    """
    join_keys = [*SLOT_KEY, *matching]
    probes = reads.withColumn("slot", F.explode(slots_in_window(window_s)))
    prefixed_cols = [
        F.col(name).alias(f"other_{name}")
        for name in other_reads.columns
        if name != "road_id"
    ]
    targets = other_reads.select(
        "road_id", time_slot(window_s).alias("slot"), *prefixed_cols
    )
    if needs_salting := crowds is not None and crowds.peak > ROWS_PER_PART:
        probes, targets = _salt_dense_slots(probes, targets, crowds.slots)
        join_keys.append("part")
    return (
        join_on_key_hash(probes, targets, join_keys, multiplies=needs_salting)
        .filter(F.abs(F.col("ts") - F.col("other_ts")) < window_s)
        .filter(F.col("car_id") != F.col("other_car_id"))
        .drop("slot", "part")
    )


def shared_legs(
    legs: DataFrame,
    other_legs: DataFrame,
    window_s: int,
    crowds: DenseSlots | None = None,
) -> DataFrame:
    """Join each leg to the ``other_legs`` that have a higher car id and match at both endpoints.

    A leg is a sighting plus the ``next_road`` and ``next_ts`` of another sighting of the same car.
    In ``other_legs``, ``next_slot`` is the slot of ``next_ts``; ``legs`` has one row per slot in
    its window. Cars rarely meet twice by chance, so legs produce far fewer matches than sightings.
    """
    endpoint_renames = {"next_road": "other_next_road", "next_slot": "other_next_slot"}
    return (
        nearby(
            legs.withColumnsRenamed(endpoint_renames),
            other_legs,
            window_s,
            list(endpoint_renames.values()),
            crowds,
        )
        .filter(F.abs(F.col("next_ts") - F.col("other_next_ts")) < window_s)
        .filter(F.col("car_id") < F.col("other_car_id"))
    )


def _salt_dense_slots(
    probes: DataFrame, targets: DataFrame, crowds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the targets of each skewed slot by car id and replicate its probes for every salt."""
    skewed_slots = crowds.filter(F.col("density") > ROWS_PER_PART)
    probes, targets = (
        side.join(skewed_slots, SLOT_KEY, "left") for side in (probes, targets)
    )
    n_salts = F.coalesce(F.ceil(F.col("density") / ROWS_PER_PART), F.lit(1))
    return (
        probes.withColumn("part", F.explode(F.sequence(F.lit(0), n_salts - 1))).drop(
            "density"
        ),
        targets.withColumn("part", F.pmod(F.xxhash64("other_car_id"), n_salts)).drop(
            "density"
        ),
    )


def matches_to_encounters(matches: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert ``nearby`` output, with one row per unordered pair of reads, to encounter rows."""
    is_ordered = F.col("car_id") < F.col("other_car_id")
    return matches.select(
        *sorted_pair("car_id", "other_car_id"),
        "road_id",
        F.when(is_ordered, F.col("ts")).otherwise(F.col("other_ts")).alias("ts1"),
        F.when(is_ordered, F.col("other_ts")).otherwise(F.col("ts")).alias("ts2"),
        (F.col("n_copies") * F.col("other_n_copies")).alias("weight"),
        *extra_cols,
    )


def find_all_encounters(
    reads: DataFrame, window_s: int = WINDOW_S, crowds: DenseSlots | None = None
) -> DataFrame:
    """Return all encounters, including chance ones. The output is quadratic in traffic volume."""
    matches = nearby(reads, reads, window_s, crowds=crowds)
    return matches_to_encounters(
        matches.filter(F.col("car_id") < F.col("other_car_id"))
    )


def find_incremental_encounters(
    new_reads: DataFrame,
    old_reads: DataFrame,
    window_s: int,
    *extra_cols: Column,
    crowds: DenseSlots | None = None,
) -> DataFrame:
    """Return the encounters within ``new_reads`` and between ``new_reads`` and ``old_reads``."""
    all_reads = union_all([new_reads, old_reads.withColumn("is_old", F.lit(True))])
    dedup_filter = F.isnotnull("other_is_old") | (
        F.col("car_id") < F.col("other_car_id")
    )
    return matches_to_encounters(
        nearby(new_reads, all_reads, window_s, crowds=crowds).filter(dedup_filter),
        *extra_cols,
    )


def find_pair_encounters(
    pairs: DataFrame, reads: DataFrame, window_s: int = WINDOW_S
) -> DataFrame:
    """Return all encounters of the given distinct pairs, with one lookup per rarer car's read."""
    reads = reads.select(*SIGHTING_KEY, "n_copies")
    probes = orient_by_rarer_car(pairs, reads).join(reads, "car_id")
    return matches_to_encounters(
        nearby(probes, reads, window_s, matching=["other_car_id"])
    )


def count_pairs(encounters: DataFrame) -> DataFrame:
    """Count the encounters of each pair as ``repeat_num``."""
    return encounters.groupBy(*PAIR_KEY).agg(F.sum("weight").alias("repeat_num"))


def encounter_time() -> Column:
    """Return the encounter timestamp: the earlier of ``ts1`` and ``ts2``."""
    return F.least("ts1", "ts2")


def sorted_pair(car_col: str = "car_id1", other_col: str = "car_id2") -> list[Column]:
    """Return the lower car id as ``car_id1`` and the higher as ``car_id2``."""
    return [
        F.least(car_col, other_col).alias("car_id1"),
        F.greatest(car_col, other_col).alias("car_id2"),
    ]


def symmetrize_pairs(df: DataFrame) -> DataFrame:
    """Emit each pair or encounter twice: once as is and once with the cars swapped."""
    swap_map = {"car_id1": "car_id2", "car_id2": "car_id1", "ts1": "ts2", "ts2": "ts1"}
    swapped_cols = [F.col(swap_map.get(name, name)).alias(name) for name in df.columns]
    return df.select(F.inline(F.array(F.struct(*df.columns), F.struct(*swapped_cols))))


def orient_by_rarer_car(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Rename each pair's cars to ``car_id``, the one with fewer ``records``, and ``other_car_id``.

    Joining on the rarer car avoids fan-out from placeholder ids, which have both many records and
    many partners. Pairs are dropped if either car has no records.
    """
    car_counts = materialize(records.groupBy("car_id").count())
    with_counts = pairs.join(car_counts.toDF("car_id1", "size1"), "car_id1")
    with_counts = with_counts.join(car_counts.toDF("car_id2", "size2"), "car_id2")
    first_is_rarer = F.col("size1") <= F.col("size2")
    first_car = F.col("car_id1")
    second_car = F.col("car_id2")
    oriented_pairs = with_counts.select(
        F.when(first_is_rarer, first_car).otherwise(second_car).alias("car_id"),
        F.when(first_is_rarer, second_car).otherwise(first_car).alias("other_car_id"),
        *(name for name in pairs.columns if name not in PAIR_KEY),
    )
    return materialize(oriented_pairs)

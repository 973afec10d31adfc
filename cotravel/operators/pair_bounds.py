"""Lower bounds on encounter counts in dense traffic, without enumerating chance encounters.

A bound may undercount a pair by at most a given ``slack``, which is split between two filters.

* Most reads are *routine*: an isolated read of a passing car that is not seen constantly. Road and
  slot are hashed into blocks, and two cars match only if they meet twice in one block. This misses
  at most one encounter per block and skips the chance encounters between commuters.
* Repeated reads, stationary cars and placeholder ids are joined with their neighbors, but only
  while the pair's remaining encounters could exceed the remaining slack. This is prefix filtering
  (Chaudhuri, Ganti and Kaushik, ICDE 2006), weighted for repeated reads.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotravel.functions.clock import floor_div
from cotravel.keys import PAIR_KEY, SIGHTING_KEY
from cotravel.operators.encounters import (
    DenseSlots,
    matches_to_encounters,
    nearby,
    shared_legs,
    time_slot,
    slots_in_window,
)
from cotravel.operators.frames import join_on_key_hash
from cotravel.scratch import materialize_with_metric

# A car with more isolated reads per block than this would have too many legs, so it is not routine.
READS_PER_BLOCK = 24


class DenseTraffic(NamedTuple):
    """The ``reads`` in the dense slots ``crowds``, and the maximum isolated read count per car."""

    reads: DataFrame
    crowds: DenseSlots
    most_lone: int


def build_dense_traffic(
    reads: DataFrame, crowds: DenseSlots, window_s: int
) -> DenseTraffic:
    """Materialize the reads with the per-car statistics that the filters need.

    From one window before the read to the end of the log, ``rest`` bounds the car's row count and
    ``burst`` bounds its rows near any one instant. A read is isolated if the car has no other row
    within two windows; ``n_lone`` then counts the car's isolated reads, and is null otherwise. The
    window functions see one row per car and slot, so the log's time span bounds each partition.
    """
    slotted_reads = reads.withColumn("car_slot", floor_div("ts", window_s))
    latest_first = Window.partitionBy("car_id").orderBy(F.desc("car_slot"))
    remaining_window = latest_first.rangeBetween(Window.unboundedPreceding, 1)
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_cols = {
        "in_three_slots": F.sum("n_rows").over(latest_first.rangeBetween(-2, 0)),
        "is_lone": F.sum("n_rows").over(latest_first.rangeBetween(-2, 2)) == 1,
    }
    car_slot_stats = (
        slotted_reads.groupBy("car_id", "car_slot")
        .agg(F.sum("n_copies").cast("double").alias("n_rows"))
        .withColumns(rolling_cols)
        .select(
            "car_id",
            "car_slot",
            F.sum("n_rows").over(remaining_window).alias("rest"),
            F.max("in_three_slots").over(remaining_window).alias("burst"),
            F.when(F.col("is_lone"), F.count_if("is_lone").over(full_window)).alias(
                "n_lone"
            ),
        )
    )
    enriched_reads = join_on_key_hash(
        slotted_reads, car_slot_stats, ["car_id", "car_slot"]
    ).drop("car_slot")
    materialized_reads, max_isolated_reads = materialize_with_metric(
        enriched_reads, F.zeroifnull(F.max("n_lone"))
    )
    return DenseTraffic(materialized_reads, crowds, max_isolated_reads)


def compute_lower_bounds(traffic: DenseTraffic, slack: int, window_s: int) -> DataFrame:
    """Return rows whose total ``weight`` per pair undercounts encounters by at most ``slack``."""
    reads, dense_slots, max_isolated_reads = traffic
    n_blocks = slack // 2
    is_routine = F.coalesce(F.col("n_lone") <= READS_PER_BLOCK * n_blocks, F.lit(False))
    reads = reads.withColumn("is_routine", is_routine)
    bounds = _find_candidate_encounters(
        reads, dense_slots, slack - n_blocks, window_s
    ).select(*PAIR_KEY, "weight")
    # A car with at most n_blocks isolated reads needs no legs: missing all is within the slack.
    if not 0 < n_blocks < max_isolated_reads:
        return bounds
    routine_reads = reads.filter(is_routine & (F.col("n_lone") > n_blocks))
    return bounds.unionByName(
        _count_repeated_encounters(routine_reads, dense_slots, n_blocks, window_s)
    )


def _count_repeated_encounters(
    reads: DataFrame, crowds: DenseSlots, n_blocks: int, window_s: int
) -> DataFrame:
    """Count encounters between isolated reads for each pair and block that has at least two."""

    def hash_to_block(road_col: str, slot: Column | str) -> Column:
        return F.pmod(F.xxhash64(road_col, slot), n_blocks)

    def build_legs(slots: Column) -> DataFrame:
        blocks = F.array_distinct(
            F.transform(slots, lambda slot: hash_to_block("road_id", slot))
        )
        starts = reads.select(*SIGHTING_KEY, F.explode(blocks).alias("block"))
        ends = reads.select(*SIGHTING_KEY, F.explode(slots))
        ends = ends.toDF("car_id", "next_road", "next_ts", "next_slot")
        ends = ends.withColumn("block", hash_to_block("next_road", "next_slot"))
        return starts.join(ends, ["car_id", "block"]).filter(
            F.col("ts") < F.col("next_ts")
        )

    probe_legs = build_legs(slots_in_window(window_s))
    target_legs = build_legs(F.array(time_slot(window_s))).drop("block")
    # Isolated reads match one-to-one, so n encounters in a block yield n * (n - 1) / 2 shared legs.
    n_encounters = F.round((1 + F.sqrt(1 + 8 * F.count("*"))) / 2).cast("long")
    return (
        shared_legs(probe_legs, target_legs, window_s, crowds)
        .groupBy("car_id", "other_car_id", "block")
        .agg(n_encounters)
        .drop("block")
        .toDF(*PAIR_KEY, "weight")
    )


def _find_candidate_encounters(
    reads: DataFrame, crowds: DenseSlots, slack: int, window_s: int
) -> DataFrame:
    """Return the encounters involving a non-routine read, missing at most ``slack`` per pair.

    From any encounter onward, a pair's encounter count is bounded by one car's ``rest`` times the
    other's ``burst``. The read with the larger burst is the probe side. The join key includes its
    burst size class and the target's routine flag, so other reads are never compared.
    """

    def to_size_class(burst: Column) -> Column:
        return F.ceil(F.log2(F.least(burst, F.lit(slack + 1))))

    remaining, burst = F.col("rest"), F.col("burst")
    probes = (
        reads.filter(remaining * burst > slack)
        .withColumn("other_class", to_size_class(burst))
        .withColumn("other_is_routine", F.explode(F.lit([False, True])))
        .filter(~(F.col("is_routine") & F.col("other_is_routine")))
    )
    min_probe_burst = F.greatest(burst, F.floor(slack / remaining) + 1)
    size_classes = F.sequence(
        to_size_class(min_probe_burst), to_size_class(F.lit(slack + 1))
    )
    targets = reads.withColumn("class", F.explode(size_classes))

    other_remaining = F.col("other_rest")
    other_burst = F.col("other_burst")
    dedup_filter = (burst > other_burst) | (
        (burst == other_burst) & (F.col("car_id") < F.col("other_car_id"))
    )
    can_exceed_slack = F.least(remaining * other_burst, other_remaining * burst) > slack
    matches = nearby(
        probes, targets, window_s, ["other_class", "other_is_routine"], crowds
    )
    return matches_to_encounters(matches.filter(dedup_filter & can_exceed_slack))

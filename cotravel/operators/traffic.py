"""Road traffic statistics: row counts, timelines, inactive periods and encounter volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import TOP_N_ROADS, GAP_S, WINDOW_S
from cotravel.functions.clock import HOUR_S, epoch_day
from cotravel.functions.shares import count_possible_pairs, sum_where
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.frames import join_on_key_hash, union_all
from cotravel.operators.ordering import (
    assign_overlapping_blocks,
    sort_into_slices,
    with_position,
)
from cotravel.operators.pruning import CAR_DAY_KEYS, ROAD_DAY_KEYS, road_daily_counts
from cotravel.operators.sessions import build_session_slots
from cotravel.operators.sightings import (
    deduplicate_with_counts,
    drop_incomplete,
    distinct,
    is_complete,
    with_day,
)
from cotravel.scratch import materialize

MIN_SILENCE_S = 4 * HOUR_S
GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile(sightings: DataFrame) -> DataFrame:
    """Return a single row with exact row, car, road and day counts and the time range."""
    complete_rows = drop_incomplete(sightings)
    totals = sightings.agg(
        F.count("*").alias("n_rows"), F.count_if(~is_complete()).alias("n_incomplete")
    )
    # Run each distinct count separately so that partial aggregation reduces the shuffle.
    # A combined aggregation would expand each row 4 times.
    keys_by_metric = {
        "n_distinct": SIGHTING_KEY,
        "n_cars": ["car_id"],
        "n_roads": ["road_id"],
        "n_days": [epoch_day("ts")],
    }
    counts = (
        complete_rows.agg(F.count_distinct(*keys).alias(name))
        for name, keys in keys_by_metric.items()
    )
    time_range = complete_rows.agg(
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )
    metrics = union_all([totals, *counts, time_range])
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def profile_days(sightings_with_day: DataFrame) -> DataFrame:
    """Return the row count, distinct car and road counts, and time range for each day."""
    return sightings_with_day.groupBy("day_no").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("car_id").alias("n_cars"),
        F.count_distinct("road_id").alias("n_roads"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def rank_roads(sightings: DataFrame, n_roads: int = TOP_N_ROADS) -> DataFrame:
    """Return each road's daily count, rank and traffic share, flagging those that pruning drops."""
    counts = materialize(road_daily_counts(with_day(sightings)))
    daily_totals = counts.groupBy("day_no").agg(F.sum("n_sightings").alias("day_total"))
    with_sort_key = counts.withColumn("negated", -F.col("n_sightings"))
    ranked = with_position(with_sort_key, ["day_no"], ["negated", "road_id"])
    return join_on_key_hash(ranked, daily_totals, ["day_no"]).select(
        *counts.columns,
        "pos",
        (F.col("pos") <= n_roads).alias("is_busiest"),
        (F.col("n_sightings") / F.col("day_total")).alias("share"),
    )


def summarize_car_days(sightings: DataFrame) -> DataFrame:
    """Return the sighting count, distinct road count and time range per car and day."""
    return (
        with_day(sightings)
        .groupBy(*CAR_DAY_KEYS)
        .agg(
            F.count("*").alias("n_sightings"),
            F.count_distinct("road_id").alias("n_roads"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def build_road_timelines(sightings: DataFrame) -> DataFrame:
    """Number each road's distinct sightings (``pos``) and add ``gap_s`` since the previous one.

    Window functions run within evenly sized slices of the sorted log. Per-slice aggregates
    supply the row offset and previous timestamp across slice boundaries.
    """
    sliced = sort_into_slices(distinct(sightings), ["road_id", "ts", "car_id"])
    preceding_window = Window.partitionBy("road_id").orderBy("slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_offsets = sliced.groupBy("road_id", "slice").agg(
        F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0)).alias(
            "rows_before"
        ),
        F.max(F.max("ts")).over(preceding_window).alias("ts_before"),
    )
    slice_window = Window.partitionBy("road_id", "slice").orderBy("serial")
    previous_ts = F.coalesce(F.lag("ts").over(slice_window), "ts_before")
    return sliced.join(slice_offsets, ["road_id", "slice"]).select(
        "road_id",
        (F.col("rows_before") + F.row_number().over(slice_window)).alias("pos"),
        "ts",
        "car_id",
        F.try_subtract("ts", previous_ts).alias("gap_s"),
    )


def estimate_gap_quantiles(
    sightings: DataFrame,
    gap_s: int = GAP_S,
    quantiles: Mapping[str, float] = GAP_QUANTILES,
    sketch_size: int = 2_000,
) -> DataFrame:
    """Return exact total and short gap counts and approximate gap quantiles for each road.

    Each estimate is an observed gap taken from a KLL sketch. At the default sketch size, the
    rank error is about 0.1% of the road's gap count.
    """
    sketch = F.kll_sketch_agg_bigint("gap_s", sketch_size)
    estimates = (
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability)).alias(name)
        for name, probability in quantiles.items()
    )
    return (
        build_road_timelines(sightings)
        .filter(F.isnotnull("gap_s"))
        .groupBy("road_id")
        .agg(
            F.count("*").alias("n_gaps"),
            F.count_if(F.col("gap_s") < gap_s).alias("n_short"),
            *estimates,
        )
    )


def find_inactive_periods(
    sightings: DataFrame, start_ts: int, end_ts: int, min_gap_s: int = MIN_SILENCE_S
) -> DataFrame:
    """Find gaps of at least ``min_gap_s`` on each road seen in ``[start_ts, end_ts)``.

    Gaps at the start and end of the range are included.
    """
    in_range = drop_incomplete(sightings).filter(
        F.col("ts").between(start_ts, end_ts - 1)
    )
    road_window = Window.partitionBy("road_id").orderBy("slot")
    slots = build_session_slots(in_range, ["road_id"], min_gap_s).withColumns(
        {
            "previous_ts": F.coalesce(
                F.lag("last_ts").over(road_window), F.lit(start_ts)
            ),
            "final_ts": F.when(F.lead("slot").over(road_window).isNull(), end_ts).cast(
                "long"
            ),
        }
    )
    gaps = F.stack(F.lit(2), "previous_ts", "first_ts", "last_ts", "final_ts")
    return (
        slots.select("road_id", gaps.alias("from_ts", "to_ts"))
        .withColumn("silent_s", F.col("to_ts") - F.col("from_ts"))
        .filter(F.col("silent_s") >= min_gap_s)
    )


def compute_encounter_load(sightings: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Count sightings and encounters per road and day, with the ``peak_rows`` in any one window."""
    return (
        count_encounters_by_second(sightings, window_s)
        .withColumn("day_no", epoch_day("ts"))
        .groupBy(*ROAD_DAY_KEYS)
        .agg(
            sum_where(F.isnull("car_id"), "n_rows").alias("n_sightings"),
            F.sum("n_encounters").alias("n_encounters"),
            F.max("rows_in_window").alias("peak_rows"),
        )
    )


def count_encounters_by_second(
    sightings: DataFrame, window_s: int = WINDOW_S
) -> DataFrame:
    """Count encounters by road and start second without enumerating the pairs.

    Rows with a null ``car_id`` count all sighting pairs within the window. The other rows hold
    negative corrections for same-car pairs, so summing ``n_encounters`` gives the encounter
    count for any road and period.
    """
    deduplicated = materialize(
        deduplicate_with_counts(sightings).withColumnRenamed("n_copies", "n_rows")
    )
    counts_per_second = deduplicated.groupBy("road_id", "ts").agg(
        F.sum("n_rows").alias("n_rows")
    )
    same_car_counts = _count_pairs_in_window(
        deduplicated, ["road_id", "car_id"], window_s
    ).filter(F.col("n_encounters") > 0)
    corrections = same_car_counts.withColumn("n_encounters", -F.col("n_encounters"))
    return union_all(
        [_count_pairs_in_window(counts_per_second, ["road_id"], window_s), corrections]
    )


def _count_pairs_in_window(
    counts_per_second: DataFrame, keys: Sequence[str], window_s: int
) -> DataFrame:
    """Count sighting pairs less than ``window_s`` apart, by ``keys`` and start second.

    The input is pre-aggregated, so a window partition holds one row per second of a day
    regardless of the number of sightings.
    """
    forward_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("offset_s")
        .rangeBetween(0, window_s - 1)
    )
    n_rows = F.col("n_rows")
    n_pairs = count_possible_pairs(n_rows) + n_rows * (F.col("rows_in_window") - n_rows)
    return (
        assign_overlapping_blocks(counts_per_second, window_s)
        .withColumn("rows_in_window", F.sum(n_rows).over(forward_window))
        .filter(~F.col("is_echo"))
        .select(*keys, "ts", "n_rows", "rows_in_window", n_pairs.alias("n_encounters"))
    )

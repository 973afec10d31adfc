"""Data quality checks to run on the input before relying on the detected companions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.defaults import STRONG_THRESHOLD, UNREAD_PLATE_ID
from cotravel.functions.parsing import GOOD, SELF_PAIR, tokens
from cotravel.keys import PAIR_KEY, SIGHTING_KEY
from cotravel.operators.encounters import sorted_pair
from cotravel.operators.frames import join_on_key_hash, union_all
from cotravel.operators.ordering import assign_overlapping_blocks
from cotravel.operators.sightings import drop_incomplete, stored_by_car
from cotravel.scratch import materialize, materialize_with_count

MIN_TRAVEL_S = 30

# Misread plates cause occasional jumps for a real car, but on less than this fraction of sightings.
MAX_JUMP_SHARE = 0.01

# Minimum number of jumps for the jump ratio to be meaningful.
MIN_JUMPS = 10

# Ids with roughly this many rows or more are hot keys. They are validated per day first, before
# any single task has to hold all of their rows.
HEAVY_ROWS = 10_000
_ROWS_PER_PROBE = 500


def count_tokens(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each comma-separated ``token``, without normalization."""
    exploded = lines.select(F.explode(tokens(F.col("line"))).alias("token"))
    return exploded.groupBy("token").agg(F.count("*").alias("n"))


def count_lines_by_status(parsed_log: DataFrame) -> DataFrame:
    """Return the line count, first line id and share of the file for each file and ``status``."""
    counts = parsed_log.groupBy("file_name", "status").agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
    file_total = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return counts.withColumn("share", F.col("n_lines") / file_total)


def audit_pair_report(parsed_report: DataFrame) -> DataFrame:
    """Return the invalid lines of a pair report, with the first failed check as ``problem``.

    In order of precedence, the problems are: malformed, self_pair, conflict (the pair has
    inconsistent counts), repeat (duplicates an earlier line) and one_way (no reverse pair).
    """
    lines = materialize(
        parsed_report.select("line_id", "status", *PAIR_KEY, "repeat_num")
    )
    rejected = lines.filter(F.col("status") != GOOD).select(
        "line_id",
        F.col("status").alias("problem"),
        *(
            F.when(F.col("status") == SELF_PAIR, F.col(name)).alias(name)
            for name in (*PAIR_KEY, "repeat_num")
        ),
    )

    valid = lines.filter(F.col("status") == GOOD)
    valid = valid.withColumns(
        {"low": F.least(*PAIR_KEY), "high": F.greatest(*PAIR_KEY)}
    )
    is_ascending = F.col("car_id1") < F.col("car_id2")
    pair_stats = valid.groupBy("low", "high").agg(
        (F.min("repeat_num") < F.max("repeat_num")).alias("has_conflict"),
        F.min(F.when(is_ascending, F.col("line_id"))).alias("first_up"),
        F.min(F.when(~is_ascending, F.col("line_id"))).alias("first_down"),
    )
    first_line_id = F.when(is_ascending, F.col("first_up")).otherwise(
        F.col("first_down")
    )
    problem = (
        F.when(F.col("has_conflict"), "conflict")
        .when(F.col("line_id") > first_line_id, "repeat")
        .when(F.isnull("first_up") | F.isnull("first_down"), "one_way")
    )
    audited = join_on_key_hash(valid, pair_stats, ["low", "high"]).withColumn(
        "problem", problem
    )
    return rejected.unionByName(
        audited.filter(F.isnotnull("problem")).select(*rejected.columns)
    )


def summarize_pairs(
    pairs: DataFrame, strong_threshold: int = STRONG_THRESHOLD
) -> DataFrame:
    """Summarize a pair report in one row: lines, distinct pairs, cars, strong pairs, max count."""
    distinct_pairs = materialize(
        pairs.groupBy(*sorted_pair()).agg(
            F.count("*").alias("n_lines"), F.max("repeat_num").alias("repeat_num")
        )
    )
    cars = distinct_pairs.select(
        F.explode(F.array(*PAIR_KEY)).alias("car_id")
    ).distinct()
    return union_all([distinct_pairs, cars]).agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_good_lines"),
        F.count("repeat_num").alias("n_pairs"),
        F.count("car_id").alias("n_cars"),
        F.count_if(F.col("repeat_num") > strong_threshold).alias("n_strong_pairs"),
        F.max("repeat_num").alias("max_repeat_num"),
    )


def find_shared_id_suspects(
    sightings: DataFrame, min_travel_s: int = MIN_TRAVEL_S
) -> DataFrame:
    """Return the ids with at least one jump, which may be shared by several cars.

    A *jump* is two consecutive sightings at different roads less than ``min_travel_s`` apart. Each
    id's sightings are deduplicated and ordered by time, then road.
    """
    suspects = _count_jumps_by_id(sightings, min_travel_s)
    road_counts = (
        join_on_key_hash(drop_incomplete(sightings), suspects, ["car_id"])
        .groupBy("car_id")
        .agg(F.count_distinct("road_id").alias("n_roads"))
    )
    return suspects.join(road_counts, "car_id").select(
        "car_id", "n_sightings", "n_roads", "n_jumps", "first_jump_ts"
    )


def drop_invalid_car_ids(
    sightings: DataFrame,
    max_jump_share: float = MAX_JUMP_SHARE,
    min_jumps: int = MIN_JUMPS,
    unread_id: int = UNREAD_PLATE_ID,
) -> DataFrame:
    """Drop the sightings of unread plates and of ids shared by several cars.

    An id is considered shared if it jumps on more than ``max_jump_share`` of its distinct sightings
    and at least ``min_jumps`` times. A ``max_jump_share`` of 1 disables this check.

    The log is shuffled once and stays bucketed by car (see ``stored_by_car``). Every id is
    validated on all of its rows; the sampled row count only determines whether that happens before
    or after the shuffle.
    """

    def drop_shared_ids(df: DataFrame, jump_counts: DataFrame) -> DataFrame:
        n_jumps = F.col("n_jumps")
        is_shared = (n_jumps >= min_jumps) & (
            n_jumps > F.col("n_sightings") * max_jump_share
        )
        shared_ids = materialize(jump_counts.filter(is_shared).select("car_id"))
        return df.join(shared_ids, "car_id", "left_anti")

    readable = drop_incomplete(sightings).filter(F.col("car_id") != unread_id)
    sample_counts = (
        readable.sample(1 / _ROWS_PER_PROBE, seed=0).groupBy("car_id").count()
    )
    is_hot_key = F.col("count") * _ROWS_PER_PROBE >= HEAVY_ROWS
    hot_keys, n_hot_keys = materialize_with_count(sample_counts.filter(is_hot_key))
    if n_hot_keys:
        hot_key_rows = readable.join(hot_keys, "car_id", "left_semi")
        readable = drop_shared_ids(
            readable, _count_jumps_by_id(hot_key_rows, MIN_TRAVEL_S)
        )
    bucketed = stored_by_car(readable)
    return drop_shared_ids(
        bucketed, _count_jumps_by_id(bucketed, MIN_TRAVEL_S, gather_by=())
    )


def _count_jumps_by_id(
    sightings: DataFrame, min_travel_s: int, gather_by: Sequence[str] = ("car_id",)
) -> DataFrame:
    """Count jumps per id, pre-aggregating by second to cap window partitions at a day's seconds."""
    per_second = (
        assign_overlapping_blocks(
            drop_incomplete(sightings).select(*SIGHTING_KEY), min_travel_s, gather_by
        )
        .distinct()
        .groupBy("car_id", "block", "offset_s", "ts", "is_echo")
        .agg(
            F.count("*").alias("n"),
            F.min("road_id").alias("low"),
            F.max("road_id").alias("high"),
        )
    )
    block_window = Window.partitionBy("car_id", "block").orderBy("offset_s")
    is_short_gap = (
        F.lead("offset_s").over(block_window) - F.col("offset_s") < min_travel_s
    )
    jumps_to_next = is_short_gap & (F.lead("low").over(block_window) != F.col("high"))
    return materialize(
        per_second.withColumn(
            "jumps", F.col("n") - 1 + F.when(jumps_to_next, 1).otherwise(0)
        )
        .filter(~F.col("is_echo"))
        .groupBy("car_id")
        .agg(
            F.sum("n").alias("n_sightings"),
            F.sum("jumps").alias("n_jumps"),
            F.min(F.when(F.col("jumps") > 0, F.col("ts"))).alias("first_jump_ts"),
        )
        .filter(F.col("n_jumps") > 0)
    )

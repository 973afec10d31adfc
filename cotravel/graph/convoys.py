"""Convoy detection: connected components of pairs with exactly the same encounter count.

Cars that always travel together meet each other equally often, so their pairs share a count. A
convoy is keyed by that ``repeat_num`` and by ``convoy_id``, its smallest car id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.defaults import WINDOW_S
from cotravel.functions.shares import count_possible_pairs
from cotravel.graph.components import connected_components
from cotravel.keys import CONVOY_KEY, PAIR_KEY, SESSION_KEY, SIGHTING_KEY
from cotravel.operators.encounters import orient_by_rarer_car, sorted_pair
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.sessions import label_sessions
from cotravel.operators.sightings import distinct
from cotravel.scratch import materialize, materialize_with_metric


def find_convoy_members(pairs: DataFrame, n_stored: int | None = None) -> DataFrame:
    """Return one row per convoy and ``car_id``, ignoring pair direction and duplicate pairs."""
    members = connected_components(pairs, scope="repeat_num", n_stored=n_stored)
    return members.withColumnRenamed("component_id", "convoy_id")


def convoys(
    pairs: DataFrame, keep_lowest: bool = True, is_stored: bool = False
) -> DataFrame:
    """Return one row per convoy, with its ``cars`` in ascending order.

    ``keep_lowest=False`` excludes the lowest count, whose pairs only just passed the threshold.
    The pairs are materialized once before merging, unless ``is_stored`` marks them as a table scan.
    """
    stats = F.array(F.count("*"), F.min("repeat_num"))
    pairs, (n_pairs, min_repeat_num) = (
        (pairs, pairs.agg(stats).first()[0])
        if is_stored
        else materialize_with_metric(pairs, stats)
    )
    if not keep_lowest:
        pairs = pairs.filter(F.col("repeat_num") > F.lit(min_repeat_num))
    members = find_convoy_members(pairs, n_stored=n_pairs)
    return members.groupBy(*CONVOY_KEY).agg(
        F.sort_array(F.collect_list("car_id")).alias("cars")
    )


def compute_cohesion(pairs: DataFrame) -> DataFrame:
    """Compute each convoy's internal edge counts and density.

    ``n_links`` counts edges with the convoy's ``repeat_num``. ``n_links_any`` counts edges with any
    ``repeat_num`` and is the basis for ``density``.
    """
    edges = materialize(_distinct_edges_with_counts(pairs))
    members = materialize(find_convoy_members(edges))
    sizes = members.groupBy(*CONVOY_KEY).agg(F.count("*").alias("n_cars"))
    exact = (
        edges.join(
            members.withColumnRenamed("car_id", "car_id1"), ["repeat_num", "car_id1"]
        )
        .groupBy(*CONVOY_KEY)
        .agg(F.count("*").alias("n_links"))
    )
    internal = (
        orient_by_rarer_car(edges.select(*PAIR_KEY).distinct(), members)
        .join(members, "car_id")
        .join(
            members.withColumnRenamed("car_id", "other_car_id"),
            [*CONVOY_KEY, "other_car_id"],
        )
        .groupBy(*CONVOY_KEY)
        .agg(F.count("*").alias("n_links_any"))
    )
    density = F.col("n_links_any") / count_possible_pairs(F.col("n_cars"))
    return (
        sizes.join(exact, CONVOY_KEY)
        .join(internal, CONVOY_KEY)
        .withColumn("density", density)
    )


def find_passages(
    members: DataFrame, sightings: DataFrame, gap_s: int = WINDOW_S
) -> DataFrame:
    """Find each convoy's road sessions that include all its members, and the lead car of each."""
    convoy_sightings = _sightings_in_shared_sessions(members, sightings, gap_s)
    is_session_start = F.col("ts") == F.col("start_ts")
    return (
        label_sessions(convoy_sightings, [*CONVOY_KEY, "road_id"], gap_s)
        .groupBy(*CONVOY_KEY, *SESSION_KEY, "n_members")
        .agg(
            F.max("ts").alias("end_ts"),
            F.count_distinct("car_id").alias("n_cars"),
            F.min(F.when(is_session_start, F.col("car_id"))).alias("leader_id"),
        )
        .filter(F.col("n_cars") == F.col("n_members"))
        .drop("n_members")
    )


def _distinct_edges_with_counts(pairs: DataFrame) -> DataFrame:
    return pairs.select("repeat_num", *sorted_pair()).distinct()


def _sightings_in_shared_sessions(
    members: DataFrame, sightings: DataFrame, gap_s: int
) -> DataFrame:
    """Return each convoy's sightings within the road sessions of its least frequent member.

    Only those sessions can contain a complete passage. Joining on ``car_id`` alone would duplicate
    all sightings of a placeholder id for each of its many convoys.
    """
    members = materialize(members)
    cars = members.select("car_id").distinct()
    deduped = materialize(distinct(join_on_key_hash(sightings, cars, ["car_id"])))
    labeled = materialize(
        label_sessions(deduped, gap_s=gap_s).select(*SIGHTING_KEY, "start_ts")
    )
    rarest = materialize(
        members.join(deduped.groupBy("car_id").count(), "car_id", "left")
        .groupBy(*CONVOY_KEY)
        .agg(
            F.min(F.struct("count", "car_id"))["car_id"].alias("car_id"),
            F.count("*").alias("n_members"),
        )
    )
    sessions = (
        labeled.join(rarest, "car_id")
        .select(*CONVOY_KEY, "n_members", *SESSION_KEY)
        .distinct()
    )
    joined = join_on_key_hash(
        sessions.join(members, CONVOY_KEY), labeled, ["car_id", *SESSION_KEY]
    )
    return materialize(joined.drop("start_ts"))

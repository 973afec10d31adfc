"""Mine the routes that companions drive together on multiple days.

A trip's *path* is its ordered sequence of roads, and a *route* is a contiguous subpath. A route is
*regular* if it occurs in trips on two or more days. Every subpath of a regular route is also
regular, so a route is *maximal* if no one-road extension at either end is regular.

Paths are stored as rows rather than arrays, because a trip of two placeholder ids can last a month.
Each iteration multiplies the maximum route length and searches only the positions where a longer
maximal route can still start. Routes are compared by 128-bit digests, and only the maximal ones are
expanded into full road lists.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotravel.functions.clock import DAY_S, epoch_day, floor_div, follows_within
from cotravel.keys import PAIR_KEY
from cotravel.operators.encounters import encounter_time
from cotravel.operators.frames import join_on_key_hash, union_all
from cotravel.operators.ordering import with_position
from cotravel.operators.pair_stories import TRIP_GAP_S
from cotravel.operators.sessions import label_sessions
from cotravel.operators.sieve import sieve
from cotravel.scratch import materialize, materialize_with_metric
from cotravel.workers import spread

MIN_ROADS = 3

_TRIP = [*PAIR_KEY, "start_ts"]
_PLACE = [*_TRIP, "first_pos"]
_DIGESTS = ["digest1", "digest2"]
_ROUTE = ["length", *_DIGESTS]
_GROWTH_PER_ROUND = 4
_ROUTES_PER_PIECE = 100
_ITSELF, _BEFORE, _AFTER = range(3)


def build_trip_paths(encounters: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Return the ``road_id`` at each ``pos`` of each trip, keyed by pair and ``start_ts``.

    Encounters are ordered by time, then road, and consecutive duplicate roads are collapsed. One
    shuffle by pair and day handles the trips that are not near midnight; the rest are sessionized
    again across day boundaries.
    """
    day_keys = [*PAIR_KEY, "day_no"]
    day_window = Window.partitionBy(*day_keys).orderBy("ts", "road_id")
    trip_window = Window.partitionBy(*day_keys, "start_ts")
    is_trip_start = ~follows_within("ts", F.lag("ts").over(day_window), gap_s)
    is_new_road = is_trip_start | (
        F.col("road_id") != F.lag("road_id").over(day_window)
    )
    first_s = F.pmod("start_ts", DAY_S)
    last_s = F.pmod(F.max("ts").over(trip_window), DAY_S)
    near_midnight = (first_s < gap_s) | (last_s >= DAY_S - gap_s)
    visits = encounters.select(*PAIR_KEY, encounter_time().alias("ts"), "road_id")
    daily_paths = materialize(
        spread(visits.withColumn("day_no", epoch_day("ts")), *day_keys)
        .distinct()
        .withColumns(
            {"start_ts": F.when(is_trip_start, F.col("ts")), "arrives": is_new_road}
        )
        .withColumn("start_ts", F.max("start_ts").over(day_window))
        .withColumn(
            "pos", F.count_if("arrives").over(trip_window.orderBy("ts", "road_id"))
        )
        .withColumn("open_ts", F.when(near_midnight, F.col("ts")))
        .filter(F.col("arrives") | F.isnotnull("open_ts"))
        .select(*_TRIP, "pos", "road_id", "open_ts")
    )
    complete_paths = daily_paths.filter(F.isnull("open_ts")).drop("open_ts")
    boundary_visits = daily_paths.filter(F.isnotnull("open_ts")).selectExpr(
        *PAIR_KEY, "open_ts AS ts", "road_id"
    )
    return complete_paths.unionByName(_build_paths_distributed(boundary_visits, gap_s))


def _build_paths_distributed(visits: DataFrame, gap_s: int) -> DataFrame:
    """Build trip paths from distinct visits without holding a whole trip in one task."""
    visits = materialize(
        label_sessions(visits, PAIR_KEY, gap_s).select(*_TRIP, "ts", "road_id")
    )
    numbered = materialize(with_position(visits, _TRIP, ["ts", "road_id"]))
    shifted = numbered.withColumn("pos", F.col("pos") + 1)
    road_changes = numbered.join(shifted, [*_TRIP, "pos", "road_id"], "left_anti").drop(
        "pos"
    )
    return with_position(road_changes, _TRIP, ["ts", "road_id"]).select(
        *_TRIP, "pos", "road_id"
    )


def mine_maximal_routes(paths: DataFrame, min_roads: int = MIN_ROADS) -> DataFrame:
    """Mine maximal regular routes of at least ``min_roads`` roads from ``build_trip_paths`` output.

    Each route has its ``roads`` in driving order, the ``n_trips`` that contain it, and their
    ``n_pairs`` and ``n_days``. A trip counts once per route and is attributed to its start day.
    """
    if min_roads < 1:
        raise ValueError(f"a route has at least one road, not {min_roads}")
    paths = materialize(paths)
    occurrences = materialize(_find_maximal_route_occurrences(paths, min_roads))
    routes = materialize(
        occurrences.groupBy(*_ROUTE).agg(
            F.min(F.struct(*_PLACE)).alias("example"),
            F.count_distinct(*_TRIP).alias("n_trips"),
            F.count_distinct(*PAIR_KEY).alias("n_pairs"),
            F.count_distinct(epoch_day("start_ts")).alias("n_days"),
        )
    )
    count_columns = ["n_trips", "n_pairs", "n_days"]
    positions = F.sequence("first_pos", F.col("first_pos") + F.col("length") - 1)
    examples = routes.select(*_ROUTE, *count_columns, "example.*")
    return (
        examples.withColumn("pos", F.explode(positions))
        .join(sieve(paths, examples, _TRIP)[0], [*_TRIP, "pos"])
        .groupBy(*_ROUTE, *count_columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "road_id")))["road_id"].alias(
                "roads"
            )
        )
        .select("roads", *count_columns)
    )


def _find_maximal_route_occurrences(paths: DataFrame, min_roads: int) -> DataFrame:
    """Return the route key, trip and start position of every occurrence of a maximal route."""
    longest, results = 2 * min_roads, []
    subpaths = _extract_short_subpaths(paths, min_roads, longest)
    while True:
        routes, n_extendable = materialize_with_metric(
            _judge(subpaths, longest), F.count_if("grows")
        )
        candidates, _ = sieve(subpaths.select(*_ROUTE, *_PLACE), routes, _ROUTE)
        occurrences = materialize(join_on_key_hash(candidates, routes, _ROUTE))
        results.append(occurrences.filter(~F.col("grows")).select(*_ROUTE, *_PLACE))
        if n_extendable == 0:
            return union_all(results)
        starts = occurrences.filter("grows").select(*_PLACE)
        shortest = longest + 1
        longest = longest * _GROWTH_PER_ROUND
        subpaths = materialize(_extract_subpaths(starts, paths, shortest, longest))


def _extract_short_subpaths(paths: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Extract all subpaths in the length range, with the roads ``before`` and ``after`` them.

    Each start position is materialized once with its next few roads, and range-partitioned by them.
    This co-locates equal routes so that they are partially aggregated before the shuffle.
    """
    pos = F.col("pos")
    length = F.col("length")
    chunk_size = _ROUTES_PER_PIECE * longest
    first_chunk = floor_div(F.greatest(pos - longest, F.lit(0)), chunk_size)
    chunk_window = Window.partitionBy(*_TRIP, "piece").orderBy("pos")
    context_columns = {
        "before": F.lag("road_id").over(chunk_window),
        "ahead": F.collect_list("road_id").over(chunk_window.rowsBetween(0, longest)),
    }
    starts = (
        paths.withColumn(
            "piece", F.explode(F.sequence(first_chunk, floor_div(pos + 1, chunk_size)))
        )
        .withColumns(context_columns)
        .filter(
            (F.col("piece") == floor_div(pos, chunk_size))
            & (F.size("ahead") >= shortest)
        )
        .select(*_TRIP, pos.alias("first_pos"), *context_columns)
    )
    lengths = F.sequence(F.lit(shortest), F.least(F.size("ahead"), F.lit(longest)))
    roads = F.slice("ahead", 1, length)
    digests = (F.xxhash64(F.lit(name), roads).alias(name) for name in _DIGESTS)
    return (
        materialize(starts.repartitionByRange("ahead", *_PLACE))
        .withColumn("length", F.explode(lengths))
        .select(
            length, *digests, *_PLACE, "before", F.get("ahead", length).alias("after")
        )
    )


def _extract_subpaths(
    starts: DataFrame, paths: DataFrame, shortest: int, longest: int
) -> DataFrame:
    """Extract subpaths in the length range at ``starts``, with the roads ``before``/``after``."""
    length = F.col("length")
    prefix_window = Window.partitionBy(*_PLACE).orderBy("length")
    subpath_columns = {
        name: F.bit_xor(
            F.when(length > 0, F.xxhash64(F.lit(name), length, "road_id"))
        ).over(prefix_window)
        for name in _DIGESTS
    }
    subpath_columns["before"] = F.max(F.when(length == 0, F.col("road_id"))).over(
        prefix_window
    )
    subpath_columns["after"] = F.lead("road_id").over(prefix_window)
    return (
        starts.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(longest + 1))))
        .withColumn("pos", F.col("first_pos") + length - 1)
        .join(sieve(paths, starts, _TRIP)[0], [*_TRIP, "pos"])
        .withColumns(subpath_columns)
        .filter(length.between(shortest, longest))
        .select(*_ROUTE, *_PLACE, "before", "after")
    )


def _judge(stretches: DataFrame, longest: int) -> DataFrame:
    """Return the maximal routes, plus possible prefixes of longer ones flagged as ``grows``.

    A route that is always preceded by the same road is pruned: that road would also extend every
    longer route with this prefix, so none of them can be maximal.
    """
    side = F.col("side")
    n_occurrences = F.col("n_places")
    day = epoch_day("start_ts")
    extensions = F.posexplode(F.array(F.lit(0), "before", "after")).alias(
        "side", "road_id"
    )
    regular = (
        stretches.select(*_ROUTE, "start_ts", extensions)
        .filter(F.isnotnull("road_id"))
        .groupBy(*_ROUTE, "side", "road_id")
        .agg(
            F.count("*").alias("n_places"),
            (F.min(day) < F.max(day)).alias("is_regular"),
        )
        .filter("is_regular")
    )
    n_total, n_preceded = (
        F.max(F.when(side == kind, n_occurrences)) for kind in (_ITSELF, _BEFORE)
    )
    is_extendable = (F.col("length") == longest) & F.bool_or(side == _AFTER)
    classified = regular.groupBy(*_ROUTE).agg(
        F.bool_and(side == _ITSELF).alias("is_maximal"),
        (is_extendable & (F.zeroifnull(n_preceded) < n_total)).alias("grows"),
    )
    return classified.filter(F.col("is_maximal") | F.col("grows")).drop("is_maximal")

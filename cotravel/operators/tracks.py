"""Find similar tracks with MinHash LSH. A track is a car's set of (road, time cell) visits."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.functions.clock import floor_div
from cotravel.functions.shares import meets_min_ratio
from cotravel.keys import PAIR_KEY
from cotravel.operators.encounters import sorted_pair
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.sightings import drop_incomplete
from cotravel.scratch import materialize

_CELL_KEYS = ["road_id", "cell"]
_SIZE_COLUMNS = ["size1", "size2"]


def find_similar_tracks(
    sightings: DataFrame,
    min_similarity: Fraction = Fraction(1, 2),
    cell_s: int = 600,
    min_cells: int = 10,
    n_bands: int = 48,
    band_size: int = 3,
) -> DataFrame:
    """Find car pairs whose tracks have an exact Jaccard similarity of at least ``min_similarity``.

    Only tracks that collide in an LSH band are compared. A pair with similarity ``s`` is missed
    with probability ``(1 - s ** band_size) ** n_bands``: by default 0.2% at ``s = 0.5``. Cars that
    only share a cell at a busy intersection rarely collide. Identical tracks are deduplicated
    before the comparison, but all of their cars are reported.
    """
    visits = drop_incomplete(sightings).select(
        "car_id", "road_id", floor_div("ts", cell_s).alias("cell")
    )
    frequent_cars = (
        visits.groupBy("car_id")
        .count()
        .filter(F.col("count") >= min_cells)
        .drop("count")
    )
    cells = materialize(
        join_on_key_hash(visits, materialize(frequent_cars), ["car_id"]).distinct()
    )

    cars = _assign_canonical_track_ids(cells, min_cells)
    canonical_cars = cars.filter(F.col("car_id") == F.col("first_id"))
    bands = _build_lsh_bands(
        join_on_key_hash(cells, canonical_cars, ["car_id"]), n_bands, band_size
    )
    self_pairs = canonical_cars.select("first_id", "car_id", "size", F.lit(1.0))
    matches = _verify_candidates(
        _find_candidate_pairs(bands, min_similarity), cells, min_similarity
    ).union(self_pairs)

    members = cars.select("first_id", "car_id")
    return (
        matches.join(members.toDF("car_id1", "one"), "car_id1")
        .join(members.toDF("car_id2", "other"), "car_id2")
        .filter((F.col("car_id1") < F.col("car_id2")) | (F.col("one") < F.col("other")))
        .select(*sorted_pair("one", "other"), "n_shared", "similarity")
    )


def _assign_canonical_track_ids(cells: DataFrame, min_cells: int) -> DataFrame:
    """Return ``car_id``, ``size`` and ``first_id`` for each track of at least ``min_cells`` cells.

    ``first_id`` is the lowest car id among the tracks with the same size and 128-bit digest.
    """
    digest = (
        F.bit_xor(F.xxhash64(F.lit(half), *_CELL_KEYS)).alias(half)
        for half in ("low", "high")
    )
    track_keys = ["size", "low", "high"]
    tracks = cells.groupBy("car_id").agg(F.count("*").alias("size"), *digest)
    tracks = tracks.filter(F.col("size") >= min_cells)
    canonical_ids = tracks.groupBy(*track_keys).agg(F.min("car_id").alias("first_id"))
    return materialize(
        join_on_key_hash(tracks, canonical_ids, track_keys).select(
            "car_id", "size", "first_id"
        )
    )


def _build_lsh_bands(cells: DataFrame, n_bands: int, band_size: int) -> DataFrame:
    """Return one row per LSH ``band`` of each track, with its ``car_id`` and ``size``."""

    def build_band_sql(band_index: int) -> str:
        seeds = range(band_index * band_size, (band_index + 1) * band_size)
        return (
            f"xxhash64({', '.join(f'min(xxhash64({seed}, visit))' for seed in seeds)})"
        )

    band_hashes = F.array(
        *(F.expr(build_band_sql(band_index)) for band_index in range(n_bands))
    )
    return materialize(
        cells.withColumn("visit", F.xxhash64(*_CELL_KEYS))
        .groupBy("car_id", "size")
        .agg(band_hashes.alias("bands"))
        .select(F.explode("bands").alias("band"), "car_id", "size")
    )


def _find_candidate_pairs(bands: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the pairs that share a band and are close enough in size to reach the threshold."""
    return materialize(
        bands.toDF("band", "car_id1", "size1")
        .join(bands.toDF("band", "car_id2", "size2"), "band")
        .filter(F.col("car_id1") < F.col("car_id2"))
        .filter(
            meets_min_ratio(
                F.least(*_SIZE_COLUMNS), F.greatest(*_SIZE_COLUMNS), min_similarity
            )
        )
        .drop("band")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, cells: DataFrame, min_similarity: Fraction
) -> DataFrame:
    left_cells = candidates.join(
        cells.withColumnRenamed("car_id", "car_id1"), "car_id1"
    )
    intersection_size = F.col("n_shared")
    union_size = F.col("size1") + F.col("size2") - intersection_size
    return (
        join_on_key_hash(
            left_cells,
            cells.withColumnRenamed("car_id", "car_id2"),
            ["car_id2", *_CELL_KEYS],
        )
        .groupBy(*PAIR_KEY, *_SIZE_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
        .filter(meets_min_ratio(intersection_size, union_size, min_similarity))
        .select(
            *PAIR_KEY, "n_shared", (intersection_size / union_size).alias("similarity")
        )
    )

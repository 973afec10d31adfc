"""Temporary views of sightings, encounters and companion pairs for ad hoc SQL analysis."""

from numbers import Integral

from pyspark.sql import DataFrame

from cotravel.defaults import PREVIEW_PAIRS, WINDOW_S
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.density import find_dense_slots
from cotravel.operators.encounters import find_all_encounters, symmetrize_pairs
from cotravel.operators.ordering import repeat_rows
from cotravel.operators.pairs import companion_pairs
from cotravel.operators.sightings import deduplicate_with_counts, drop_incomplete

_TOP_PAIRS_QUERY = """
    SELECT CAST(row_number() OVER (ORDER BY repeat_num DESC, car_id1, car_id2) AS BIGINT) AS pos, *
    FROM (SELECT * FROM IDENTIFIER(:view) ORDER BY repeat_num DESC, car_id1, car_id2 LIMIT :n)
"""


def explode_encounters(encounters: DataFrame) -> DataFrame:
    """Explode weighted encounter rows into one row per encounter and direction."""
    return symmetrize_pairs(repeat_rows(encounters, "weight"))


def register_views(
    sightings: DataFrame, threshold: int, window_s: int = WINDOW_S, prefix: str = ""
) -> None:
    """Register ``sightings``, ``encounters`` and ``pairs`` as temp views prefixed with ``prefix``.

    The last two contain both directions of each pair. ``encounters`` is evaluated lazily.
    """
    if isinstance(threshold, bool) or not isinstance(threshold, Integral):
        raise TypeError(f"the threshold must be an integer, not {threshold!r}")
    log_df = drop_incomplete(sightings).select(*SIGHTING_KEY)
    encounters = find_all_encounters(
        deduplicate_with_counts(log_df), window_s, find_dense_slots(log_df, window_s)
    )
    views = {
        "sightings": log_df,
        "encounters": explode_encounters(encounters),
        "pairs": symmetrize_pairs(companion_pairs(log_df, int(threshold), window_s)),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(prefix + name)


def preview_pairs(
    sightings: DataFrame, threshold: int, n: int = PREVIEW_PAIRS, prefix: str = ""
) -> DataFrame:
    """Register the views and return the top ``n`` pairs by encounter count."""
    register_views(sightings, threshold, prefix=prefix)
    return sightings.sparkSession.sql(
        _TOP_PAIRS_QUERY, args={"view": f"{prefix}pairs", "n": n}
    )

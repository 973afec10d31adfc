"""The four mining jobs. Each reads text files, writes a text report and returns the rows written."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.defaults import GAP_S, MIN_BASKETS, MIN_SUPPORT, WINDOW_S
from cotravel.folders import require_disjoint_paths
from cotravel.functions.parsing import LineLayout
from cotravel.graph.convoys import convoys
from cotravel.operators.encounters import symmetrize_pairs
from cotravel.operators.groups import find_frequent_cars, mine_groups_by_support
from cotravel.operators.pairs import companion_pairs
from cotravel.operators.sessions import basket_members
from cotravel.scratch import materialize
from cotravel.sources import reports
from cotravel.sources.logs import read_log

WRITE_MODES = ("append", "overwrite")


def report_pairs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: int,
    *,
    layout: LineLayout,
    window_s: int = WINDOW_S,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Report car pairs with more than ``threshold`` encounters, in both directions.

    ``layout`` is required because parsing plain lines as padded drops each timestamp's last digit.
    """
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    sightings = read_log(spark, input_path, layout, quarantine_path)
    pairs = materialize(
        symmetrize_pairs(companion_pairs(sightings, threshold, window_s))
    )
    return reports.write_pair_report(pairs, output_path)


def report_convoys(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mode: str = "append",
    *,
    keep_lowest: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a pair report and merge pairs with the same encounter count into convoys."""
    if mode not in WRITE_MODES:
        raise ValueError(f"the mode must be one of {WRITE_MODES}, not {mode!r}")
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    pairs = reports.read_pair_report(spark, input_path, quarantine_path)
    merged = materialize(convoys(pairs, keep_lowest, is_stored=True))
    return reports.write_convoy_report(merged, output_path, mode)


def report_groups(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_support: float = MIN_SUPPORT,
    *,
    gap_s: int = GAP_S,
    keep_last_session: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Report all sets of cars that co-occur in at least a ``min_support`` fraction of baskets."""
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    sightings = read_log(spark, input_path, LineLayout.SPACED, quarantine_path)
    members = basket_members(sightings, gap_s, closed_only=not keep_last_session)
    return reports.write_group_report(
        mine_groups_by_support(members, min_support), output_path
    )


def report_cars(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_count: int = MIN_BASKETS,
    *,
    gap_s: int = GAP_S,
    keep_last_session: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Report cars that appear in at least ``min_count`` baskets."""
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    sightings = read_log(spark, input_path, LineLayout.SPACED, quarantine_path)
    members = basket_members(sightings, gap_s, closed_only=not keep_last_session)
    return reports.write_support_report(
        materialize(find_frequent_cars(members, min_count)), output_path
    )

"""Resumable end-to-end pipeline for pair-based convoy detection."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.defaults import TOP_N_ROADS, MIN_DAILY, WINDOW_S
from cotravel.folders import read_marker, require_disjoint_paths, write_marker
from cotravel.functions.parsing import LineLayout
from cotravel.jobs.prepare import split_days
from cotravel.jobs.reports import report_convoys, report_pairs
from cotravel.operators.pruning import drop_busiest_roads, drop_rare_cars
from cotravel.scratch import scratch_scope
from cotravel.sources.day_folders import read_day_partitions
from cotravel.sources.logs import write_log
from cotravel.sources.reports import read_convoy_report


def log_to_convoys(
    spark: SparkSession,
    input_path: str,
    work_dir: str,
    threshold: int,
    *,
    window_s: int = WINDOW_S,
    n_roads: int = TOP_N_ROADS,
    min_daily: int = MIN_DAILY,
    utc_offset_s: int = 0,
    keep_lowest: bool = True,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Partition a raw log by day, prune it, and write the pair and convoy reports.

    Each stage writes to a directory of the same name under ``work_dir``, then writes a completion
    marker. A rerun skips completed stages and overwrites partial output. Raises ``ValueError`` if
    ``work_dir`` holds a run with different settings.
    """
    days_path, pruned_path, pairs_path, convoys_path = (
        f"{work_dir}/{stage}" for stage in ("days", "pruned", "pairs", "convoys")
    )
    markers_path = f"{work_dir}/_finished"
    require_disjoint_paths(
        spark,
        input_path,
        quarantine_path,
        days_path,
        pruned_path,
        pairs_path,
        convoys_path,
        markers_path,
    )

    def write_partitioned_log() -> None:
        split_days(
            spark,
            input_path,
            days_path,
            utc_offset_s=utc_offset_s,
            quarantine_path=quarantine_path,
        )

    def write_pruned_log() -> None:
        pruned = drop_rare_cars(
            drop_busiest_roads(read_day_partitions(spark, days_path), n_roads),
            min_daily,
        )
        write_log(pruned, pruned_path, LineLayout.PADDED)

    def write_pair_report() -> None:
        report_pairs(
            spark,
            pruned_path,
            pairs_path,
            threshold,
            layout=LineLayout.PADDED,
            window_s=window_s,
        )

    def write_convoy_report() -> None:
        report_convoys(
            spark, pairs_path, convoys_path, "overwrite", keep_lowest=keep_lowest
        )

    settings = {
        "input_path": input_path,
        "threshold": threshold,
        "window_s": window_s,
        "n_roads": n_roads,
        "min_daily": min_daily,
        "utc_offset_s": utc_offset_s,
        "keep_lowest": keep_lowest,
    }
    stages = {
        "days": write_partitioned_log,
        "pruned": write_pruned_log,
        "pairs": write_pair_report,
        "convoys": write_convoy_report,
    }
    for name, run_stage in stages.items():
        saved_settings = read_marker(spark, f"{markers_path}/{name}")
        if saved_settings is None:
            with scratch_scope(spark):
                run_stage()
            write_marker(spark, f"{markers_path}/{name}", settings)
        elif saved_settings != settings:
            raise ValueError(
                f"{work_dir} holds a run with other settings: {saved_settings}"
            )
    return read_convoy_report(spark, convoys_path)

"""Queries on the pair report graph: data quality, convoy detection and graph structure."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.graph import cliques, moving, networks
from cotravel.graph import convoys as merging
from cotravel.graph.communities import detect_communities
from cotravel.graph.cores import compute_core_numbers
from cotravel.operators import quality
from cotravel.operators.pairs import companion_pairs
from cotravel.plans.inputs import (
    load_full_log,
    load_pruned_log,
    load_report_links,
    load_report_pairs,
    restore_text_files,
)
from cotravel.scratch import scratch_path
from cotravel.sources import reports
from cotravel.sources.tables import read_table


def read_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs from the report's text files."""
    report_path = restore_text_files(spark, data_dir, "pair_lines")
    return reports.read_pair_report(
        spark, report_path, scratch_path(spark, "quarantine")
    )


def pair_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report lines that are malformed, duplicated, conflicting or missing a reverse pair."""
    lines = read_table(spark, data_dir, "pair_lines")
    return quality.audit_pair_report(reports.parse_pair_report(lines))


def pair_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's pair count, car count and maximum encounter count."""
    return quality.summarize_pairs(load_report_pairs(spark, data_dir))


def convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the report's convoys at every encounter count, including the lowest."""
    return merging.convoys(load_report_pairs(spark, data_dir))


def companion_convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find convoys directly from the pruned typed log, without intermediate report files."""
    return merging.convoys(companion_pairs(load_pruned_log(spark, data_dir)))


def convoy_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge density among the members of each convoy."""
    return merging.compute_cohesion(load_report_pairs(spark, data_dir))


def convoy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and where all members of each convoy passed together in the pruned log."""
    sightings = load_pruned_log(spark, data_dir)
    return merging.find_passages(
        merging.find_convoy_members(companion_pairs(sightings)), sightings
    )


def moving_convoys(
    spark: SparkSession, data_dir: str, max_jump_share: float = quality.MAX_JUMP_SHARE
) -> DataFrame:
    """Track convoys across roads, recording which members join, stay, go undetected or leave.

    Car IDs with implausible location jumps in more than ``max_jump_share`` of their sightings are
    treated as shared by multiple cars and dropped. Set it to 1 to keep them.
    """
    return moving.moving_convoys(
        quality.drop_invalid_car_ids(load_full_log(spark, data_dir), max_jump_share)
    )


def camera_miss_rates(
    spark: SparkSession, data_dir: str, max_jump_share: float = quality.MAX_JUMP_SHARE
) -> DataFrame:
    """Compute the fraction of passing ``moving_convoys`` members each camera failed to read."""
    return moving.compute_miss_rates(moving_convoys(spark, data_dir, max_jump_share))


def companion_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected component of each car in the report."""
    return networks.find_networks(load_report_links(spark, data_dir))


def convoy_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hierarchy of connected components at increasing encounter count thresholds."""
    return networks.build_hierarchy(load_report_links(spark, data_dir))


def companion_hops(spark: SparkSession, data_dir: str, car_id: int = 1) -> DataFrame:
    """Find the shortest path from ``car_id`` to every reachable car."""
    return networks.breadth_first_search(load_report_links(spark, data_dir), car_id)


def strict_convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal cliques in the companion graph."""
    return cliques.find_maximal_cliques(load_report_links(spark, data_dir))


def companion_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that contain each car in the companion graph."""
    return cliques.count_triangles(load_report_links(spark, data_dir))


def companion_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's k-core number in the companion graph."""
    return compute_core_numbers(load_report_links(spark, data_dir))


def companion_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify fleets using modularity-based community detection."""
    return detect_communities(load_report_links(spark, data_dir))

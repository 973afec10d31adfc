"""Input loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from cotravel.graph.links import to_edges
from cotravel.operators.pruning import prune
from cotravel.operators.sessions import basket_members
from cotravel.scratch import scratch_path
from cotravel.sources.lines import write_lines
from cotravel.sources.reports import extract_valid_pairs
from cotravel.sources.tables import read_table


def load_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed sightings log."""
    return read_table(spark, data_dir, "sightings")


def load_pruned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed log and prune it with the default settings."""
    return prune(load_full_log(spark, data_dir))


def load_pruned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket members of the pruned log."""
    return basket_members(load_pruned_log(spark, data_dir))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sighting feed records."""
    return read_table(spark, data_dir, "sighting_feed")


def load_report_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid pairs from the stored pair report."""
    return extract_valid_pairs(read_table(spark, data_dir, "pair_lines"))


def load_report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored pair report as graph edges."""
    return to_edges(load_report_pairs(spark, data_dir))


def restore_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table of archived lines to text files unchanged and return the directory path."""
    path = scratch_path(spark, table)
    write_lines(read_table(spark, data_dir, table), path)
    return path

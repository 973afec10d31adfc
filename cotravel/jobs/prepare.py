"""Preprocessing jobs that validate, load, query, partition and prune a raw log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.defaults import TOP_N_ROADS, MIN_DAILY
from cotravel.folders import qualify_path, get_overwrite_writer, require_disjoint_paths
from cotravel.functions.parsing import GOOD, LineLayout
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.pruning import prune
from cotravel.operators.quality import count_lines_by_status
from cotravel.operators.sightings import filter_by_day, with_day
from cotravel.operators.sketches import build_car_sketches
from cotravel.sources.day_folders import write_day_partitions
from cotravel.sources.lines import select_valid_rows, read_lines, write_quarantine
from cotravel.sources.logs import parse_log, read_log, write_log
from cotravel.sources.tables import SIGHTING_SCHEMA

TYPED_SCHEMA = f"line_id BIGINT, {SIGHTING_SCHEMA}, bad_line STRING"


def validate_log(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse numbered ``lines``, quarantine malformed ones, and return counts by file and status."""
    parsed = parse_log(lines)
    write_quarantine(
        parsed, quarantine_path, ("file_name", "line_id", "line", "status")
    )
    return count_lines_by_status(parsed)


def load_typed(
    lines: DataFrame, table_path: str, name: str, in_catalog: bool = False
) -> None:
    """Overwrite a ``TYPED_SCHEMA`` table with the numbered ``lines`` and register it as ``name``.

    No lines are dropped: unparseable fields are null, and ``bad_line`` keeps the raw text. Registers
    a temporary view, or with ``in_catalog`` a catalog table that other sessions can query.
    """
    spark = lines.sparkSession
    bad_line = F.when(F.col("status") != GOOD, F.col("line")).alias("bad_line")
    writer = get_overwrite_writer(
        parse_log(lines).select("line_id", *SIGHTING_KEY, bad_line), table_path
    )
    if in_catalog:
        # The catalog would resolve a relative path against its warehouse directory.
        writer.saveAsTable(name, format="parquet", path=qualify_path(spark, table_path))
    else:
        writer.parquet(table_path)
        spark.read.schema(TYPED_SCHEMA).parquet(table_path).createOrReplaceTempView(
            name
        )


def look_up_car(
    spark: SparkSession,
    input_path: str,
    car_id: int,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Find every sighting of one car in a raw log."""
    require_disjoint_paths(spark, input_path, quarantine_path)
    parsed = parse_log(read_lines(spark, input_path))
    matching_or_malformed = parsed.filter(
        (F.col("car_id") == car_id) | (F.col("status") != GOOD)
    )
    return select_valid_rows(matching_or_malformed, SIGHTING_KEY, quarantine_path)


def split_days(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    utc_offset_s: int = 0,
    quarantine_path: str | None = None,
) -> None:
    """Write a raw log as Parquet partitioned by day, with each partition sorted by time and road."""
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    sightings = read_log(spark, input_path, quarantine_path=quarantine_path)
    write_day_partitions(with_day(sightings, utc_offset_s), output_path)


def prune_log(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    n_roads: int = TOP_N_ROADS,
    min_daily: int = MIN_DAILY,
    utc_offset_s: int = 0,
    quarantine_path: str | None = None,
) -> None:
    """Prune each day of a raw log and write the remaining rows as one log for the pair job."""
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    sightings = read_log(spark, input_path, quarantine_path=quarantine_path)
    write_log(
        prune(sightings, n_roads, min_daily, utc_offset_s),
        output_path,
        LineLayout.PADDED,
    )


def extract_day(
    sightings: DataFrame, day: date, output_path: str, utc_offset_s: int = 0
) -> None:
    """Write one day of a typed log as text for the mining jobs."""
    write_log(filter_by_day(sightings, day, utc_offset_s), output_path)


def store_car_sketches(sightings: DataFrame, output_path: str) -> DataFrame:
    """Write car sketches per road and day to a new table, and return a DataFrame that reads it."""
    sketches = build_car_sketches(sightings)
    sketches.write.parquet(output_path)
    return sightings.sparkSession.read.schema(sketches.schema).parquet(output_path)

"""The raw log: lines of ``car,road,time``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.functions.formats import format_sighting_line
from cotravel.functions.parsing import GOOD, LineLayout, parse_sighting_fields
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.frames import with_columns_evaluated_once
from cotravel.operators.sightings import is_complete
from cotravel.sources.lines import select_valid_rows, read_lines, write_lines


def parse_log(lines_df: DataFrame, layout: LineLayout = LineLayout.PLAIN) -> DataFrame:
    """Parse each ``line`` into three nullable numbers and a ``status``: good or the first error."""
    line = F.col("line")
    status = (
        F.when(is_complete(), GOOD)
        .when(F.trim(line) == "", "blank")
        .when(F.size(F.split(line, ",", 3)) < 3, "short")
        .when(F.isnull("car_id"), "bad_car")
        .when(F.isnull("road_id"), "bad_road")
        .otherwise("bad_time")
    )
    return with_columns_evaluated_once(
        lines_df, parse_sighting_fields(line, layout)
    ).withColumn("status", status)


def read_log(
    spark: SparkSession,
    path: str,
    layout: LineLayout = LineLayout.PLAIN,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read sightings from text logs. Invalid lines raise unless ``quarantine_path`` is set."""
    return select_valid_rows(
        parse_log(read_lines(spark, path), layout), SIGHTING_KEY, quarantine_path
    )


def write_log(
    sightings_df: DataFrame, path: str, layout: LineLayout = LineLayout.PLAIN
) -> None:
    """Overwrite the log at ``path``. Padding is a space, which every layout parses correctly."""
    padding = " " if layout == LineLayout.PADDED else ""
    lines_df = sightings_df.select(
        F.concat(format_sighting_line(), F.lit(padding)).alias("line")
    )
    write_lines(lines_df, path)

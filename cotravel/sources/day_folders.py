"""Read and write sightings as Parquet, partitioned by day into ``day_no=N`` directories."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.folders import exists, get_overwrite_writer
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.ordering import assign_positions_from_slices
from cotravel.sources.tables import SIGHTING_SCHEMA

DAILY_SCHEMA = f"{SIGHTING_SCHEMA}, day_no BIGINT"

_SORT_COLUMNS = ["ts", "road_id", "car_id"]


def write_day_partitions(daily_df: DataFrame, path: str) -> None:
    """Overwrite all day partitions, each sorted by time, road and car in file name order."""
    _write_sorted(daily_df, path, "static")


def overwrite_day_partitions(
    daily_df: DataFrame, path: str, day_nos: Collection[int]
) -> None:
    """Overwrite the ``day_nos`` partitions with ``daily_df``, leaving the others untouched."""
    _write_sorted(daily_df, path, "dynamic")
    for day_no in set(day_nos) - set(collect_distinct_days(daily_df)):
        partition_path = _folder(path, day_no)
        get_overwrite_writer(
            daily_df.select(*SIGHTING_KEY).limit(0), partition_path
        ).parquet(partition_path)


def read_day_partitions(
    spark: SparkSession,
    path: str,
    day_nos: Collection[int] | None = None,
    schema: str = DAILY_SCHEMA,
) -> DataFrame:
    """Read all day partitions, or only ``day_nos`` without listing the other partitions."""
    requested_paths = (
        [path] if day_nos is None else [_folder(path, day_no) for day_no in day_nos]
    )
    existing_paths = [folder for folder in requested_paths if exists(spark, folder)]
    if not existing_paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).option("basePath", path).parquet(*existing_paths)


def read_day_partitions_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_day_partitions`` output, adding each row's position in its day as ``pos``."""
    file_name = F.col("_metadata.file_name")
    # Sort by name length first, so part numbers longer than five digits stay in numeric order.
    order_columns = {
        "slice": F.struct(F.length(file_name), file_name),
        "serial": F.col("_metadata.row_index"),
    }
    numbered_df = assign_positions_from_slices(
        read_day_partitions(spark, path).withColumns(order_columns), ["day_no"]
    )
    return numbered_df.select("day_no", "pos", *SIGHTING_KEY)


def collect_distinct_days(daily_df: DataFrame) -> list[int]:
    """Collect the sorted distinct ``day_no`` values, one per day partition."""
    return sorted(row.day_no for row in daily_df.select("day_no").distinct().collect())


def _write_sorted(daily_df: DataFrame, path: str, overwrite_mode: str) -> None:
    """Write sorted rows, range-partitioned to avoid skew. The tiebreak splits duplicates too."""
    sorted_df = (
        daily_df.select(
            *SIGHTING_KEY, "day_no", F.monotonically_increasing_id().alias("tiebreak")
        )
        .repartitionByRange(*_SORT_COLUMNS, "tiebreak")
        .drop("tiebreak")
        .sortWithinPartitions("day_no", *_SORT_COLUMNS)
    )
    writer = get_overwrite_writer(sorted_df, path).option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy("day_no").parquet(path)


def _folder(path: str, day_no: int) -> str:
    return f"{path}/day_no={day_no}"

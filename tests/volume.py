"""Helpers for measuring an operator's scan, shuffle and write volume on a synthetic log."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cotravel.scratch import materialize, get_shared_folder
from tests.samples import DAY

N_PAIRS = 600
N_DAYS = 6
N_ROADS = 8
N_ROUTES = 300
N_SIGHTINGS = 2 * N_PAIRS * N_DAYS * N_ROADS


def generate_commuter_pair_sightings(spark: SparkSession) -> DataFrame:
    """Generate a log where cars ``2n + 1`` and ``2n + 2`` commute together daily, meeting no others."""
    base_df = spark.range(N_SIGHTINGS).selectExpr(
        f"id % {2 * N_PAIRS} + 1 AS car_id",
        f"id % {2 * N_PAIRS} DIV 2 AS pair",
        f"id DIV {2 * N_PAIRS} % {N_ROADS} AS step",
        f"id DIV {2 * N_PAIRS * N_ROADS} AS day",
    )
    start_ts_expr = (
        f"day * {DAY} + pair DIV {N_ROUTES} * 30000 + pmod(xxhash64(pair, day), 20000)"
    )
    return base_df.selectExpr(
        "car_id",
        f"pair % {N_ROUTES} * {N_ROADS} + step AS road_id",
        f"{start_ts_expr} + 200 * step + pmod(xxhash64(car_id, step, day), 40) AS ts",
    )


def measure_bytes_written(
    spark: SparkSession, query_fn: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Materialize a query and return its result and the total shuffle and Parquet bytes written."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    search_paths = [
        (Path(local_dir.getPath()), "shuffle_*.data") for local_dir in local_dirs
    ]
    search_paths.append(
        (Path(get_shared_folder(spark).removeprefix("file:")), "*.parquet")
    )
    file_sizes = {}
    original_write = DataFrameWriter.parquet

    def record_file_sizes() -> int:
        for path in (
            path for folder, pattern in search_paths for path in folder.rglob(pattern)
        ):
            try:
                file_sizes[path] = path.stat().st_size
            except FileNotFoundError:
                continue
        return sum(file_sizes.values())

    def write_and_record_sizes(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        record_file_sizes()

    bytes_before = record_file_sizes()
    with patch.object(DataFrameWriter, "parquet", write_and_record_sizes):
        result_df = materialize(query_fn())
    return result_df, record_file_sizes() - bytes_before


def measure_rows_scanned(
    query_fn: Callable[[], DataFrame],
) -> tuple[DataFrame, Counter]:
    """Return a query's result and rows scanned per Parquet file, including by intermediate writes."""
    rows_scanned = Counter()
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer: DataFrameWriter, path: str) -> None:
        scans = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for scan in map(scans.apply, range(scans.size())):
            splits = (
                split
                for partition in scan.inputRDD().partitions()
                for split in partition.files()
            )
            for file in {split.urlEncodedPath() for split in splits}:
                rows_scanned[file] += pq.read_metadata(file).num_rows
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        return materialize(query_fn()), rows_scanned

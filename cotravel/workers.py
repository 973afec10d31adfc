"""Run the library's Python kernels in Spark tasks.

Kernels and their helpers are pickled by value with each task, so executors need the third-party
dependencies but do not need this package installed.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import cotravel

cloudpickle.register_pickle_by_value(cotravel)

BatchKernel = Callable[..., Iterator[pa.RecordBatch]]


def map_batches(
    rows: DataFrame, kernel: BatchKernel, schema: str, *args: object
) -> DataFrame:
    """Apply ``kernel(batches, *args)`` to each partition's Arrow batches."""
    return rows.mapInArrow(lambda batches: kernel(batches, *args), schema)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, so AQE does not coalesce small partitions."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)

"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Writing a result as Parquet cuts its lineage in a way that survives the loss of any executor. It
also tells the planner the result's true size: a side is broadcast only if it measures less than
``spark.sql.autoBroadcastJoinThreshold``, and is shuffled otherwise. A broadcast hint stands only
where a parameter bounds the size.

The tables live in a folder that this module creates under a random name, and that goes away when
the application ends. Nothing outside that folder is ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cotravel.folders import get_fs_and_path

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        _create_temp_folder(spark, tempfile.mkdtemp(prefix="cotravel-"))
    )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or application exits."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate in long-running jobs."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = get_fs_and_path(spark, scope_dir)
        fs.delete(path, True)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table, optionally partitioned, and return a scan of it."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    return materialize_with_metric(df, F.count("*"))


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins and aggregations on it avoid a shuffle.

    The table is registered in the catalog only long enough to resolve the scan.
    """
    spark = df.sparkSession
    table_name = f"cotravel_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, key).format("parquet")
    writer.saveAsTable(
        table_name, path=scratch_path(spark, "table"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        app_dir = f"{shared_dir}/cotravel-{uuid.uuid4().hex}"
        _application_folders[cache_key] = _create_temp_folder(spark, app_dir)
    return _application_folders[cache_key]


def _create_temp_folder(spark: SparkSession, temp_dir: str) -> str:
    """Create a directory owned by this module and mark it for deletion on application exit."""
    fs, path = get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir

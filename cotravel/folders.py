"""Marker files, listings and path checks for any Spark-readable file system, via the Hadoop API."""

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Entries that Spark writers create: part files, day partitions, markers, checksums, staging dirs.
_OUTPUT_NAME_PATTERN = re.compile(
    r"\.?part-\d+.*|day_no=-?\d+|_SUCCESS|\._SUCCESS\.crc|_temporary|\.spark-staging-.+"
)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and the qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme and without a trailing slash."""
    return get_fs_and_path(spark, path)[1].toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(
    spark: SparkSession, directory: str, hidden_too: bool = False
) -> list[str]:
    """List the names in ``directory``, skipping hidden ones by default; empty if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if hidden_too or not name.startswith((".", "_"))]


def write_marker(spark: SparkSession, path: str, facts: dict[str, Any]) -> None:
    """Write a small JSON marker atomically by renaming a temporary file."""
    directory, name = path.rsplit("/", 1)
    fs, temp_path = get_fs_and_path(spark, f"{directory}/.{name}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(facts).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, get_fs_and_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON marker, or return ``None`` if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Reject equal or nested paths, so that overwriting an output cannot delete an input."""
    qualified_paths = sorted(qualify_path(spark, path) + "/" for path in paths if path)
    for outer, inner in zip(qualified_paths, qualified_paths[1:]):
        if inner.startswith(outer):
            raise ValueError(f"input and output paths overlap: {outer} and {inner}")


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only job output."""
    names = list_child_names(df.sparkSession, path, hidden_too=True)
    if unexpected := [
        name for name in names if not _OUTPUT_NAME_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not replaced, as {unexpected[0]} is not a job's output"
        )
    return df.write.mode("overwrite")

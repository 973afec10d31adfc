"""Read and write headerless text files, and quarantine invalid lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.folders import get_overwrite_writer
from cotravel.functions.parsing import GOOD
from cotravel.operators.ordering import assign_positions_from_slices
from cotravel.scratch import materialize, materialize_with_metric

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_PARTITION = 1 << 33


class BadLineError(ValueError):
    """Raised when a strict read encounters an invalid line."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the LF- or CRLF-terminated lines under ``path`` as ``file_name`` and ``line``."""
    return to_file_lines(spark.read.text(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add a 1-based ``line_id`` across all files in path order."""
    lines_df = spark.read.text(path).select(
        "_metadata.file_name",
        F.col("value").alias("line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("slice"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered_df = assign_positions_from_slices(materialize(lines_df))
    return numbered_df.select(F.col("pos").alias("line_id"), "file_name", "line")


def to_file_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text scan."""
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Overwrite the text files at ``path`` with the ``line`` column, which round-trips unchanged.

    Readers strip a byte-order mark (BOM) at the start of a file. If a file's first line starts with
    that character, an extra BOM is prepended so the line reads back the same in any position.
    """
    line = F.col("line")
    is_first_line = F.col("serial") % _IDS_PER_PARTITION == 0
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    numbered_df = lines_df.select(
        "line", F.monotonically_increasing_id().alias("serial")
    )
    get_overwrite_writer(numbered_df.select(F.concat(bom_prefix, line)), path).text(
        path
    )


def write_quarantine(parsed_df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite the Parquet table at ``path`` with the lines whose ``status`` is not ``GOOD``."""
    get_overwrite_writer(
        parsed_df.filter(F.col("status") != GOOD).select(*columns), path
    ).parquet(path)


def select_valid_rows(
    parsed_df: DataFrame, columns: Sequence[str], quarantine_path: str | None
) -> DataFrame:
    """Return ``columns`` for the valid lines, parsing the text exactly once.

    Invalid lines are written to ``quarantine_path`` with their file name and status. Without that
    path the read is strict: it raises ``BadLineError`` before the caller modifies any output.
    """
    is_invalid = F.col("status") != GOOD
    diagnostic_columns = [
        F.when(is_invalid, F.col(name)).alias(name) for name in ("file_name", "line")
    ]
    materialized_df, n_invalid = materialize_with_metric(
        parsed_df.select(*columns, "status", *diagnostic_columns),
        F.count_if(is_invalid),
    )
    if quarantine_path is not None:
        write_quarantine(
            materialized_df, quarantine_path, ("file_name", "line", "status")
        )
    elif n_invalid:
        example = materialized_df.filter(is_invalid).first()
        raise BadLineError(
            f"{n_invalid} bad line(s), such as {example.line!r:.200} "
            f"({example.status}) in {example.file_name}"
        )
    return materialized_df.filter(~is_invalid).select(*columns)

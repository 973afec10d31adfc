"""Read and write text reports: directories whose part files, in name order, hold sorted lines.

Each writer returns its rows in report order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.folders import get_overwrite_writer
from cotravel.functions import formats
from cotravel.functions.parsing import (
    GOOD,
    MALFORMED,
    SELF_PAIR,
    parse_convoy_fields,
    parse_pair_fields,
)
from cotravel.keys import PAIR_KEY
from cotravel.operators.frames import with_columns_evaluated_once
from cotravel.sources.lines import select_valid_rows, read_lines


def parse_pair_report(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into car IDs, a count and a ``status``: good, malformed or self_pair."""
    status = (
        F.when(
            F.isnull("car_id1") | F.isnull("car_id2") | F.isnull("repeat_num"),
            MALFORMED,
        )
        .when(F.col("car_id1") == F.col("car_id2"), SELF_PAIR)
        .otherwise(GOOD)
    )
    return with_columns_evaluated_once(
        lines_df, parse_pair_fields(F.col("line"))
    ).withColumn("status", status)


def extract_valid_pairs(lines_df: DataFrame) -> DataFrame:
    """Return each valid line's car IDs and count, preserving duplicates and car order."""
    return (
        parse_pair_report(lines_df)
        .filter(F.col("status") == GOOD)
        .select(*PAIR_KEY, "repeat_num")
    )


def read_pair_report(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the pair report at ``path``. Invalid lines raise unless ``quarantine_path`` is set."""
    parsed_df = parse_pair_report(read_lines(spark, path))
    return select_valid_rows(parsed_df, (*PAIR_KEY, "repeat_num"), quarantine_path)


def read_convoy_report(spark: SparkSession, path: str) -> DataFrame:
    """Read convoys from a report written by ``write_convoy_report``."""
    fields = parse_convoy_fields(F.col("line"))
    return read_lines(spark, path).withColumns(fields).select(*fields)


def write_pair_report(pairs_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the pair report, sorted by descending count, with CRLF line endings."""
    sorted_df = pairs_df.orderBy(F.desc("repeat_num"), *PAIR_KEY)
    return _write(sorted_df, formats.format_pair_line(), path, line_end="\r\n")


def write_convoy_report(
    convoys_df: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Overwrite the convoy report, or append with ``mode="append"``, sorted by descending count."""
    sorted_df = convoys_df.orderBy(F.desc("repeat_num"), "convoy_id")
    return _write(sorted_df, formats.format_convoy_line(), path, mode)


def write_group_report(groups_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the frequent groups report, sorted by descending frequency."""
    return _write(
        groups_df.orderBy(F.desc("freq"), "cars"), formats.format_group_line(), path
    )


def write_support_report(supports_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the frequent cars report, sorted by descending support."""
    return _write(
        supports_df.orderBy(F.desc("support"), "car_id"),
        formats.format_support_line(),
        path,
    )


def _write(
    df: DataFrame,
    line: Column,
    path: str,
    mode: str = "overwrite",
    line_end: str = "\n",
) -> DataFrame:
    lines_df = df.select(line)
    writer = (
        get_overwrite_writer(lines_df, path)
        if mode == "overwrite"
        else lines_df.write.mode(mode)
    )
    writer.text(path, lineSep=line_end)
    return df

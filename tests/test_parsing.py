"""Tests for line parsing and timestamp arithmetic. The malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from cotravel.functions.clock import epoch_day, floor_div, hour_of_day, epoch_week
from cotravel.functions.parsing import LineLayout, tokens
from cotravel.sources.lines import (
    BadLineError,
    read_lines,
    read_numbered_lines,
    write_lines,
)
from cotravel.sources.logs import parse_log, read_log, write_log
from cotravel.sources.reports import parse_pair_report, read_pair_report
from tests.compare import collect_sorted_rows
from tests.samples import DAY, LARGEST, SMALLEST

# Maps each line to its parsed timestamp in the plain, padded and spaced layouts.
EXPECTED_TIMESTAMPS = {
    "1,7,1420041600": (1420041600, 142004160, 1420041600),
    "2,7,1420041650 ": (1420041650, 1420041650, 1420041650),
    " 3 , 7 ,14200 41700": (None, None, 1420041700),
    "4,7,1420041750,x": (1420041750, 142004175, 1420041750),
    "4,7,1420041750\U0001f697": (None, 1420041750, None),
    "4,7,1420041750;;": (None, None, None),
    "4,7,-05": (-5, 0, -5),
    "4,7,\t55": (None, None, None),
    "4,7,5": (5, None, 5),
    "5,7": (None, None, None),
}

EXPECTED_STATUSES = {
    "001,+2,-3,more": "good",
    f"{SMALLEST},2,{LARGEST}": "good",
    "": "blank",
    "  ": "blank",
    "\t": "short",
    "1,2": "short",
    ",,": "bad_car",
    "１,2,3": "bad_car",
    "1,2.0,x": "bad_road",
    "1,2,": "bad_time",
    "1,2,3 ": "bad_time",
    f"1,2,{LARGEST + 1}": "bad_time",
}


@pytest.fixture
def lines(frame):
    return lambda texts: frame([(text,) for text in texts], "line STRING")


@pytest.mark.parametrize(("index", "layout"), list(enumerate(LineLayout)))
def test_parses_timestamps_per_layout(lines, index, layout):
    parsed = dict(
        collect_sorted_rows(
            parse_log(lines(EXPECTED_TIMESTAMPS), layout).select("line", "ts")
        )
    )
    assert parsed == {
        line: timestamps[index] for line, timestamps in EXPECTED_TIMESTAMPS.items()
    }


def test_status_reports_first_parse_error(lines):
    assert (
        dict(
            collect_sorted_rows(
                parse_log(lines(EXPECTED_STATUSES)).select("line", "status")
            )
        )
        == EXPECTED_STATUSES
    )


def test_pair_report_requires_exact_format(lines):
    statuses = {
        "[007,-8,30]\r": "good",
        "[7,07,30]": "self_pair",
        "[+7,8,30]": "malformed",
        "[7,8,30] ": "malformed",
        "[7,8,30][8,7,30]": "malformed",
        f"[7,8,{LARGEST + 1}]": "malformed",
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_pair_report(lines(statuses)).select("line", "status")
            )
        )
        == statuses
    )


def test_tokens_drops_only_trailing_empty_fields(lines):
    expected = {"": [""], ",,": [], ",a,,b,,": ["", "a", "", "b"], " ,": [" "]}
    assert (
        dict(collect_sorted_rows(lines(expected).select("line", tokens(F.col("line")))))
        == expected
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_pair_report_accepts_lf_and_crlf(spark, text_file, end):
    path = text_file(["[1,2,345]", "[2,1,345]"], end=end)
    assert collect_sorted_rows(read_pair_report(spark, path)) == [
        (1, 2, 345),
        (2, 1, 345),
    ]


def test_strict_read_error_identifies_bad_line(spark, text_file):
    with pytest.raises(
        BadLineError, match=r"1 bad line.*'1,x,3' \(bad_road\) in input.csv"
    ):
        read_log(spark, text_file(["1,2,3", "1,x,3"]))


def test_quarantine_keeps_bad_lines_unchanged(spark, text_file, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    path = text_file(["1 ,2,3", " a b ", " a b "])
    assert collect_sorted_rows(
        read_log(spark, path, LineLayout.SPACED, quarantine_path)
    ) == [(1, 2, 3)]
    assert (
        collect_sorted_rows(spark.read.parquet(quarantine_path))
        == [("input.csv", " a b ", "short")] * 2
    )


@pytest.mark.parametrize("layout", LineLayout)
def test_padded_log_round_trips_in_every_layout(spark, frame, tmp_path, layout):
    sightings = [(SMALLEST, 0, LARGEST), (1, 2, -3), (1, 2, -3)]
    write_log(frame(sightings), str(tmp_path / "log"), LineLayout.PADDED)
    assert (
        collect_sorted_rows(read_log(spark, str(tmp_path / "log"), layout)) == sightings
    )


@pytest.mark.parametrize("place", [0, 1])
def test_line_with_bom_round_trips_at_any_position(spark, lines, tmp_path, place):
    texts = ["1,2,3"]
    texts.insert(place, "\ufeff1,2,4")
    write_lines(lines(texts).coalesce(1), str(tmp_path / "log"))
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path / "log")).select("line")
    ) == sorted(zip(texts))


def test_line_numbers_are_consecutive_across_file_splits(
    spark, text_file, tmp_path, setting
):
    texts = [f"line {line_no}" for line_no in range(1, 401)]
    text_file(texts[:150], "logs/a.csv")
    text_file(texts[150:], "logs/b.csv")
    setting("spark.sql.files.maxPartitionBytes", "500")
    numbered_df = read_numbered_lines(spark, str(tmp_path / "logs"))
    assert collect_sorted_rows(numbered_df.select("line_id", "line")) == list(
        enumerate(texts, start=1)
    )


def test_timestamp_arithmetic_is_exact_across_int64_range(frame):
    timestamps = [
        SMALLEST,
        -DAY - 1,
        -DAY,
        -1,
        0,
        4 * DAY - 1,
        4 * DAY,
        2**53 + 1,
        LARGEST,
    ]
    result_df = frame([(ts,) for ts in timestamps], "ts BIGINT").select(
        floor_div("ts", 1),
        epoch_day("ts"),
        epoch_day("ts", 28_800),
        epoch_week("ts"),
        hour_of_day("ts"),
    )
    assert collect_sorted_rows(result_df) == [
        (
            ts,
            ts // DAY,
            (ts + 28_800) // DAY,
            (ts + 3 * DAY) // (7 * DAY),
            ts // 3_600 % 24,
        )
        for ts in timestamps
    ]

"""CLI tests for file-based jobs on synthetic logs, covering outputs, reruns and interruptions."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cotravel import cli
from cotravel.jobs import full_run
from cotravel.sources.lines import BadLineError
from cotravel.streaming.watchlist import WatchlistAlerts
from tests.compare import collect_sorted_rows
from tests.samples import DAY, generate_town_sightings, write_tables

# Cars queued together in front of a camera, as (road, car, number of reads).
QUEUES = [(1, 1, 8), (1, 2, 10), (2, 3, 6), (2, 4, 6), (2, 5, 5), (3, 6, 3), (3, 7, 7)]
QUEUE_LOG = [
    (car, road, 1000 + second) for road, car, n in QUEUES for second in range(n)
]

PADDED = ("--layout", "padded")

BASKET_LOG = [
    "1,7,1 00",
    "2,7,110",
    "2,7,300",
    "1,7,301",
    "3,7,302",
    "1,7,900",
    "2,7,901",
]


@pytest.fixture
def command(spark):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args(list(map(str, args)))
    )


def read_part_files(output_dir: Path) -> str:
    return b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()


def test_pair_report_is_sorted_uses_crlf_and_is_overwritten_on_rerun(
    command, text_file, tmp_path
):
    source = text_file([f"{car},{road},{ts};" for car, road, ts in QUEUE_LOG])
    command("pairs", source, tmp_path / "pairs", 0, *PADDED)
    command("pairs", source, tmp_path / "pairs", 30, *PADDED)
    assert (
        read_part_files(tmp_path / "pairs")
        == "[1,2,80]\r\n[2,1,80]\r\n[3,4,36]\r\n[4,3,36]\r\n"
    )


def test_strict_parse_failure_preserves_existing_report(command, text_file, tmp_path):
    text_file(["[1,2,80]"], "pairs/part-00000")
    with pytest.raises(BadLineError):
        command("pairs", text_file(["car,road,time"]), tmp_path / "pairs", 20, *PADDED)
    assert read_part_files(tmp_path / "pairs") == "[1,2,80]\n"


def test_rejects_output_path_overlapping_input(command, text_file, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        command("prune", text_file(QUEUE_LOG), tmp_path)
    assert (tmp_path / "input.csv").exists()


@pytest.mark.parametrize("name", ["notes.txt", "_notes", ".git", "part-time.txt"])
def test_refuses_to_overwrite_unrelated_files(command, text_file, name):
    unrelated_file = Path(text_file(["keep me"], f"home/{name}"))
    for target in (unrelated_file, unrelated_file.parent):
        with pytest.raises(FileExistsError, match=name):
            command("split", text_file(QUEUE_LOG), target)
    assert unrelated_file.read_text() == "keep me\n"


def test_convoy_report_supports_append_and_overwrite(command, text_file, tmp_path):
    source = text_file(["[1,9,3]", "[3,2,9]", "[1,2,9]", "[4,5,6]"])
    report_dir = tmp_path / "convoys"
    command("convoys", source, report_dir)
    command("convoys", source, report_dir)
    assert sorted(read_part_files(report_dir).split()) == [
        "[1,2,3]9",
        "[1,2,3]9",
        "[4,5]6",
        "[4,5]6",
    ]
    command("convoys", source, report_dir, "--mode", "overwrite", "--keep-lowest")
    assert read_part_files(report_dir) == "[1,2,3]9\n[4,5]6\n[1,9]3\n"


def test_group_report_lists_frequent_itemsets(command, text_file, tmp_path):
    source = text_file(BASKET_LOG)
    report_dir = tmp_path / "groups"
    command("groups", source, report_dir, "--min-support", 0.6)
    assert read_part_files(report_dir) == "[[1]],2\n[[1, 2]],2\n[[2]],2\n"
    command("groups", source, report_dir, "--min-support", 0.6, "--keep-last-session")
    assert read_part_files(report_dir) == "[[1]],3\n[[1, 2]],3\n[[2]],3\n"


def test_support_report_is_written_and_previewed(command, text_file, tmp_path, capsys):
    dense_traffic = [(car, 8, 5) for car in range(1_000, 1_120)]
    source = text_file([*BASKET_LOG, *dense_traffic])
    report_dir = tmp_path / "cars"
    command("cars", source, report_dir, "--min-count", 1, "--keep-last-session")
    last_preview_row = capsys.readouterr().out.replace(" ", "").split()[-2]
    assert last_preview_row == "|100|1096|1|123|"
    command("cars", source, report_dir, "--min-count", 2)
    assert read_part_files(report_dir) == "(1,2)\n(2,2)\n"


def test_split_overwrites_output_with_sorted_day_partitions(
    command, text_file, tmp_path
):
    sightings = generate_town_sightings()
    offset_s = 8 * 3_600
    command("split", text_file([(1, 1, 1)], "other.csv"), tmp_path / "days")
    command(
        "split", text_file(sightings), tmp_path / "days", "--utc-offset-s", offset_s
    )
    actual = [
        (part.parent.name, row["ts"], row["road_id"], row["car_id"])
        for part in sorted((tmp_path / "days").glob("*/part-*"))
        for row in pq.read_table(part).to_pylist()
    ]
    assert actual == sorted(
        (f"day_no={(ts + offset_s) // DAY}", ts, road, car)
        for car, road, ts in sightings
    )


def test_pair_job_reads_pruned_log(command, text_file, tmp_path):
    command(
        "prune",
        text_file(QUEUE_LOG),
        tmp_path / "pruned",
        "--n-roads",
        1,
        "--min-daily",
        6,
    )
    command(
        "pairs", tmp_path / "pruned", tmp_path / "pairs", 0, "--window-s", 1, *PADDED
    )
    assert read_part_files(tmp_path / "pairs").split() == ["[3,4,6]", "[4,3,6]"]


def test_lookup_compares_car_ids_numerically(command, text_file, capsys):
    command("lookup", text_file(["001,5,10", "+1,5,10", "11,6,20"]), 1)
    assert capsys.readouterr().out.replace(" ", "").split()[3:-1] == ["|1|5|10|"] * 2


def test_extract_applies_utc_offset_to_day_boundaries(command, tmp_path):
    midnight = DAY - 3_600
    write_tables(
        tmp_path, {"sightings": [(1, 1, midnight + ts) for ts in (-1, 0, DAY)]}
    )
    table_path = tmp_path / "sightings.parquet"
    command(
        "extract", table_path, tmp_path / "day", "1970-01-02", "--utc-offset-s", 3_600
    )
    assert read_part_files(tmp_path / "day") == "1,1,82800\n"


def test_pair_job_requires_layout_and_preserves_window_for_extracted_day(
    command, tmp_path
):
    lags = [0, 89, 689]
    sightings = [
        (car, 1, hour * 3_600 + lag)
        for hour in range(24)
        for car, lag in enumerate(lags)
    ]
    write_tables(tmp_path, {"sightings": sightings})
    command("extract", tmp_path / "sightings.parquet", tmp_path / "day", "1970-01-01")
    with pytest.raises(SystemExit):
        command("pairs", tmp_path / "day", tmp_path / "pairs", 20)
    command("pairs", tmp_path / "day", tmp_path / "pairs", 20, "--layout", "plain")
    assert read_part_files(tmp_path / "pairs").split() == ["[0,1,24]", "[1,0,24]"]


def test_load_overwrites_and_registers_table(spark, command, text_file, tmp_path):
    command("load", text_file(["9,9,9"], "old.csv"), tmp_path / "table", "loaded")
    command(
        "load",
        text_file(["1,2,3", "4,x,6"]),
        os.path.relpath(tmp_path / "table"),
        "loaded",
    )
    assert collect_sorted_rows(spark.sql("SELECT * FROM loaded")) == [
        (1, 1, 2, 3, None),
        (2, 4, None, 6, "4,x,6"),
    ]
    assert pq.read_table(tmp_path / "table").num_rows == 2


def test_validation_quarantines_with_file_line_and_status(
    spark, command, text_file, tmp_path
):
    command("validate", text_file(["1,2,3", " 4,x,6"]), tmp_path / "bad")
    quarantined_df = spark.read.parquet(str(tmp_path / "bad"))
    assert collect_sorted_rows(quarantined_df) == [
        ("input.csv", 2, " 4,x,6", "bad_road")
    ]


def test_sql_queries_registered_views(command, tmp_path, capsys):
    write_tables(tmp_path, {"sightings": QUEUE_LOG})
    query = "SELECT max(repeat_num) AS n FROM pairs"
    command("sql", tmp_path / "sightings.parquet", query, "--no-pruned")
    assert "| 80|" in capsys.readouterr().out


def test_watchlist_stream_alerts_on_companions_from_log(spark, command, tmp_path):
    feed = [(car, 100 + car, car, 8, 100) for car in (10, 11, 12)]
    data_dir = write_tables(
        tmp_path, {"sightings": generate_town_sightings(), "sighting_feed": feed}
    )
    watchlist_dir = f"{data_dir}/watch"
    command("watch", f"{data_dir}/sightings.parquet", watchlist_dir)
    command("stream", "watchlist", f"{data_dir}/sighting_feed.*", watchlist_dir)
    assert collect_sorted_rows(WatchlistAlerts(spark, watchlist_dir).alerts.read()) == [
        (10, 11, 0, 111, 8)
    ]


def test_named_query_writes_result_to_parquet(spark, command, tmp_path):
    data_dir = write_tables(tmp_path, {"sightings": [(1, 2, 3)] * 2})
    command("query", "distinct_sightings", data_dir, "--output-path", tmp_path / "out")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, 2, 3, 2)
    ]


def test_interrupted_run_resumes_idempotently_and_skips_completed_steps(
    command, text_file, tmp_path, monkeypatch
):
    work_dir = tmp_path / "work"
    run_args = (
        "run",
        text_file(QUEUE_LOG),
        work_dir,
        20,
        "--n-roads",
        1,
        "--min-daily",
        2,
    )
    write_marker = full_run.write_marker

    def fail_on_pairs_marker(spark, path, metadata):
        if path.endswith("pairs"):
            raise InterruptedError
        write_marker(spark, path, metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "write_marker", fail_on_pairs_marker)
        command(*run_args)
    completed_files = {*work_dir.glob("days/*/part-*"), *work_dir.glob("pruned/part-*")}

    command(*run_args)
    command(*run_args)
    assert {
        *work_dir.glob("days/*/part-*"),
        *work_dir.glob("pruned/part-*"),
    } == completed_files
    assert len(read_part_files(work_dir / "pairs").split()) == 8
    assert read_part_files(work_dir / "convoys") == "[3,4]36\n[3,4,5]30\n[6,7]21\n"
    with pytest.raises(ValueError, match="other settings"):
        command(*run_args, "--window-s", 30)

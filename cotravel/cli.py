"""Command-line interface. Arguments are derived from each command's parameters after ``spark``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from enum import Enum
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cotravel import commands
from cotravel.defaults import PREVIEW_PAIRS
from cotravel.jobs import prepare, reports
from cotravel.jobs.full_run import log_to_convoys
from cotravel.session import build_session
from cotravel.sources.lines import BadLineError

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "validate": commands.validate,
    "load": commands.load,
    "lookup": prepare.look_up_car,
    "split": prepare.split_days,
    "extract": commands.extract,
    "prune": prepare.prune_log,
    "pairs": reports.report_pairs,
    "convoys": reports.report_convoys,
    "run": log_to_convoys,
    "groups": reports.report_groups,
    "cars": commands.cars,
    "sql": commands.sql,
    "store": commands.store,
    "merge": commands.merge,
    "totals": commands.totals,
    "watch": commands.watch,
    "stream": commands.stream,
    "train": commands.train,
    "score": commands.score,
    "query": commands.query,
}

ARGUMENT_HELP = {
    "input_path": "text files: a file, a folder or a glob",
    "log_table": "Parquet with car_id, road_id and ts",
    "deliveries_table": "Parquet with delivery_id, received_ts, car_id, road_id and ts",
    "quarantine_path": "where bad lines go; without it, one bad line fails the job",
    "threshold": "pairs need more encounters than this",
    "window_s": "cars meet if they are under this many seconds apart",
    "layout": "padded drops the last character of each time, spaced all spaces",
    "n_roads": "busiest roads to drop from each day",
    "min_daily": "sightings that a car needs to stay in a day",
    "utc_offset_s": "seconds by which local time is ahead of UTC",
    "mode": "append or overwrite",
    "keep_lowest": "merge the lowest count too",
    "gap_s": "a pause of this many seconds ends a session",
    "min_support": "share of the baskets that a group needs",
    "min_count": "baskets that a car needs",
    "keep_last_session": "use each road's last session too",
    "batch_no": "number of the batch; one that was applied before is skipped",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job.

    Keyword-only parameters and those with a default become options; the rest are positional.
    """
    parser = argparse.ArgumentParser(
        prog="cotravel", description="Find cars that travel together."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and show the first rows of its result if it has one."""
    kwargs = dict(vars(args))
    result = COMMANDS[kwargs.pop("command")](spark, **kwargs)
    if result is not None:
        result.show(PREVIEW_PAIRS, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    with build_session(f"cotravel {args.command}") as spark:
        try:
            run(spark, args)
        except BadLineError as error:
            parser.exit(
                1, f"{error}\nPass --quarantine-path to set such lines aside.\n"
            )
        except (AnalysisException, FileExistsError, ValueError) as error:
            parser.exit(1, f"{error}\n")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif issubclass(arg_type, Enum):
        kwargs = {"type": arg_type, "choices": list(arg_type)}
    else:
        kwargs = {"type": date.fromisoformat if arg_type is date else arg_type}

    flag = "--" + parameter.name.replace("_", "-")
    help_text = ARGUMENT_HELP.get(parameter.name, "")
    if parameter.default is not parameter.empty:
        help_text = f"{help_text} (default: %(default)s)"
        parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(flag, required=True, help=help_text, **kwargs)
    else:
        parser.add_argument(parameter.name, help=help_text, **kwargs)

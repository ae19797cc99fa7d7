"""Parse command-line arguments, run the selected command and print its result."""

import dataclasses
import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.cli.commands import COMMAND_GROUPS
from waybill.cli.options import Command
from waybill.models.runs import ModelRun
from waybill.session import build_session
from waybill.sources.tables import write_table


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="waybill",
        description="Order-fulfilment tables and analytics on PySpark.",
        epilog="An argument @FILE stands for the lines of that file. Use it for secrets and for shared paths.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", metavar="URL", help="where to run, unless spark-submit decides"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        metavar="N",
        help="how many rows of a result to print",
    )
    parser.set_defaults(save_path=None)
    group_subparsers = parser.add_subparsers(required=True, metavar="GROUP")
    for group_name, group in COMMAND_GROUPS.items():
        group_parser = group_subparsers.add_parser(
            group_name, help=group.summary, description=group.summary
        )
        command_subparsers = group_parser.add_subparsers(
            required=True, metavar="COMMAND"
        )
        for name, function in group.commands.items():
            description = inspect.getdoc(function).replace("``", "")
            command_parser = command_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            command = Command(function, group.sources)
            command.add_options(command_parser)
            command_parser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On failure, the process exits with a non-zero status so schedulers can detect it."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master=args.master)
    result = args.command.run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        _print_result(
            write_table(result, args.save_path) if args.save_path else result, args.rows
        )


def _print_result(result: Any, num_rows: int) -> None:
    """Show the first ``num_rows`` rows of each DataFrame, or print any other result as one line of JSON."""
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    elif isinstance(result, ModelRun):
        _print_result(result.quality, num_rows)
    elif isinstance(result, dict) and all(
        isinstance(value, DataFrame) for value in result.values()
    ):
        for name, df in result.items():
            print(name)
            _print_result(df, num_rows)
    else:
        print(json.dumps(result, default=_json_default))


def _json_default(value: Any) -> Any:
    if dataclasses.is_dataclass(value):
        return dataclasses.asdict(value)
    return sorted(value, key=str) if isinstance(value, set) else str(value)

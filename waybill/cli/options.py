"""Generate CLI options from function signatures and convert parsed values to call arguments."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import date, timedelta
from fractions import Fraction
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from waybill.cli.commands import Source
from waybill.plans.daily_run import RunPaths
from waybill.plans.gold import GOLD_TABLES, GoldTable
from waybill.sources import files

_RUN_PATH_FIELDS = [field.name for field in fields(RunPaths)]


def _parse_gold_table(name: str) -> GoldTable:
    tables_by_name = {table.name: table for table in GOLD_TABLES}
    if name not in tables_by_name:
        raise ArgumentTypeError(f"choose from {', '.join(tables_by_name)}")
    return tables_by_name[name]


# Converter and metavar for each supported type. Parameters of other types keep their default.
_VALUE_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    Fraction: (Fraction, "FRACTION"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    timedelta: (lambda seconds: timedelta(seconds=float(seconds)), "SECONDS"),
    GoldTable: (_parse_gold_table, "NAME"),
}


@dataclass(frozen=True)
class Command:
    """CLI wrapper that calls a library function with a SparkSession, input DataFrames and option values."""

    function: Callable
    sources: Mapping[str, Source]

    def add_options(self, parser: ArgumentParser) -> None:
        for option in self._source_options():
            parser.add_argument(_to_cli_flag(option), required=True, metavar="PATH")
        for parameter in self._parameters():
            _add_value_option(parser, parameter)
        if inspect.signature(self.function).return_annotation is DataFrame:
            parser.add_argument(
                "--save",
                dest="save_path",
                metavar="PATH",
                help="write the result as Parquet",
            )

    def run(self, spark: SparkSession, options: Namespace) -> Any:
        """Validate that output paths do not overlap the input tables or each other, then call the function."""
        values = vars(options)
        output_paths = [
            path for name, path in values.items() if name.endswith("_path") and path
        ]
        for option in self._source_options():
            files.require_disjoint_paths(spark, values[option], *output_paths)
        files.require_disjoint_paths(spark, *output_paths)
        return self.function(
            *(
                self._argument(parameter, spark, values)
                for parameter in self._parameters()
            )
        )

    def _argument(
        self,
        parameter: inspect.Parameter,
        spark: SparkSession,
        values: Mapping[str, Any],
    ) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is DataFrame:
            source = self.sources[parameter.name]
            return source.read(spark, values[source.option])
        if parameter.annotation is RunPaths:
            return RunPaths(*(values[name] for name in _RUN_PATH_FIELDS))
        return values.get(parameter.name, parameter.default)

    def _parameters(self) -> list[inspect.Parameter]:
        return list(inspect.signature(self.function).parameters.values())

    def _source_options(self) -> list[str]:
        df_params = (
            parameter.name
            for parameter in self._parameters()
            if parameter.annotation is DataFrame
        )
        return list(dict.fromkeys(self.sources[name].option for name in df_params))


def _to_cli_flag(name: str) -> str:
    return "--" + name.removesuffix("_path").replace("_", "-")


def _add_value_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    value_type = next(iter(get_args(annotation)), annotation)
    if annotation is bool:
        parser.add_argument(_to_cli_flag(name), action="store_true")
    elif annotation is RunPaths:
        for path_name in _RUN_PATH_FIELDS:
            parser.add_argument(_to_cli_flag(path_name), required=True, metavar="PATH")
    elif value_type in _VALUE_TYPES:
        converter, metavar = _VALUE_TYPES[value_type]
        parser.add_argument(
            _to_cli_flag(name),
            dest=name,
            type=converter,
            nargs="+" if get_origin(annotation) in (Collection, Sequence) else None,
            required=default is parameter.empty,
            default=default,
            metavar="PATH" if name.endswith("_path") else metavar,
            help=f"default: {default}" if isinstance(default, value_type) else None,
        )

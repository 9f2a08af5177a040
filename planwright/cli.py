"""Run a planning job or report. Commands map to library functions and options to parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from planwright.commands import COMMANDS
from planwright.session import build_session
from planwright.sources.database import Database
from planwright.sources.warehouse import NUM_BUCKETS, Warehouse
from planwright.streaming.feed import Feed

_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    list[str]: {"nargs": "+"},
}


def build_parser(functions: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="planwright", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for function in functions:
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--data-dir", required=True, help="folder that holds the tables"
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "data_dir":
                _add_arguments(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, print so many rows"
        )
    return parser


def _add_arguments(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    param_type = (
        get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
    )
    if param_type is Warehouse:
        subparser.add_argument(
            "--store-dir", help="keep changed tables here, not in the data folder"
        )
        subparser.add_argument(
            "--buckets", type=int, default=NUM_BUCKETS, help="per period of a new table"
        )
    elif param_type is Feed:
        subparser.add_argument(
            "--inbox", required=True, help="files arrive in INBOX/<table name>/"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=Feed.files_per_batch
        )
        subparser.add_argument(
            "--every", help='keep polling at this interval, such as "1 minute"'
        )
        subparser.add_argument(
            "--state-partitions", type=int, help="fixed by the first run"
        )
    elif param_type is Database:
        help_text = "JSON file with the JDBC url, and optionally properties, names and connections"
        subparser.add_argument("--database", required=True, type=Path, help=help_text)
    elif param_type in _OPTION_TYPES:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
            **_OPTION_TYPES[param_type],
        )


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Call the selected command with the parsed options."""
    builders: dict[type, Callable] = {
        SparkSession: lambda: spark,
        Warehouse: lambda: Warehouse(
            spark, options.data_dir, options.store_dir, options.buckets
        ),
        Feed: lambda: Feed(*(getattr(options, field.name) for field in fields(Feed))),
        Database: lambda: Database(**json.loads(options.database.read_text())),
    }
    kwargs = {}
    for name, parameter in inspect.signature(options.function).parameters.items():
        if parameter.annotation in builders:
            kwargs[name] = builders[parameter.annotation]()
        elif name in options:
            kwargs[name] = getattr(options, name)
    return options.function(**kwargs)


def main(
    argv: Sequence[str] | None = None, functions: Sequence[Callable] = COMMANDS
) -> None:
    parser = build_parser(functions)
    options = parser.parse_args(argv)
    try:
        result = run(build_session(), options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)

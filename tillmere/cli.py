"""Command-line interface: `python -m tillmere <command>`.

Each public function in `commands` becomes a subcommand. Its docstring provides the help text, and each
parameter other than `spark` and `lake` becomes an option.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin

from tillmere import commands
from tillmere.lake import ZONES, BronzeFormat, Lake
from tillmere.plans.raw import TransferError
from tillmere.queries.catalog import get_all_queries, get_public_functions
from tillmere.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    parameters = inspect.signature(args.run).parameters
    if "lake" in parameters:
        args.lake = _build_lake_from_args(parser, args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillmere").setLevel(logging.INFO)
    args.spark = build_session(f"tillmere {args.command}", args.master)
    try:
        result = args.run(**{name: getattr(args, name) for name in parameters})
    except TransferError as error:
        error.manifest.filter("status = 'failed'").select(
            "relative_path", "error"
        ).show(args.show, False)
        print(error, file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmere", description="A retail data lake on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in get_public_functions(commands).items():
        _add_command(subparsers, name.replace("_", "-"), command)
    query_parser = subparsers.add_parser(
        "query", help="Run a report or rehearse a job on an extract."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in get_all_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(choices, name: str, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    parser = choices.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    parser.set_defaults(run=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name == "lake":
            _add_lake_options(parser)
        elif parameter.name != "spark":
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    runtime_group = parser.add_argument_group("running")
    runtime_group.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    runtime_group.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of a preview",
    )
    runtime_group.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows in the preview (default: %(default)s)",
    )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if param_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(param_type) is list:
        kwargs["nargs"] = "+"
    if get_origin(param_type) in (list, UnionType):
        param_type = get_args(param_type)[0]
    if get_origin(param_type) is Literal:
        return {**kwargs, "choices": get_args(param_type)}
    return {**kwargs, "type": _PARSERS.get(param_type, param_type)}


def _add_lake_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("the lake")
    group.add_argument(
        "--lake", dest="root", help="folder that holds raw, bronze, silver and gold"
    )
    for zone in ZONES:
        group.add_argument(
            f"--{zone}", help=f"root of the {zone} zone, if it lies elsewhere"
        )
    group.add_argument(
        "--bronze-format",
        choices=get_args(BronzeFormat),
        default=Lake.bronze_format,
        help="csv fails on a wrong header (default), screened quarantines it, parquet reads converted bronze",
    )
    group.add_argument(
        "--key-buckets",
        type=int,
        default=Lake.key_buckets,
        help="folders of each keyed table",
    )
    group.add_argument(
        "--single-line-csv", action="store_true", help="no CSV field holds a line break"
    )


def _build_lake_from_args(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> Lake:
    roots = {
        zone: getattr(args, zone) or (args.root and f"{args.root}/{zone}")
        for zone in ZONES
    }
    if not all(roots.values()):
        parser.error("give --lake, or the root of each of the four zones")
    return Lake(
        **roots,
        bronze_format=args.bronze_format,
        multiline_csv=not args.single_line_csv,
        key_buckets=args.key_buckets,
    )

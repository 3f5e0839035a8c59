"""Subcommand for the built-in reports."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from cellmeter.cli.options import add_command
from cellmeter.plans.catalog import PLANS


def register(subparsers) -> None:
    """Register `report` on the result of `add_subparsers`, with a nested subcommand per report."""
    report_subparsers = add_command(subparsers, "report", _run_report).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, plan in PLANS.items():
        summary = plan.__doc__.splitlines()[0].replace("%", "%%")
        parser = report_subparsers.add_parser(
            name, help=summary, description=plan.__doc__
        )
        parser.set_defaults(plan=plan)
        parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        parser.add_argument(
            "--to", help="a new folder for the result; default: print its start"
        )
        for option, default in _options(plan).items():
            _add_option(parser, option, default)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Compute one report over a folder of input tables."""
    options = {option: getattr(args, option) for option in _options(args.plan)}
    result = args.plan(spark, args.data, **options)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(truncate=40)


def _options(plan: Callable) -> dict[str, object]:
    """Return a mapping of the plan's keyword arguments to their defaults."""
    _spark, _data_dir, *params = inspect.signature(plan).parameters.values()
    return {param.name: param.default for param in params}


def _add_option(parser: ArgumentParser, option: str, default: object) -> None:
    parser.add_argument(
        f"--{option.replace('_', '-')}",
        type=int if isinstance(default, int) else str,
        nargs="+" if isinstance(default, tuple) else None,
        default=default,
        help="default: %(default)s",
    )

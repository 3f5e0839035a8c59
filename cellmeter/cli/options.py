"""Command-line options shared by several subcommands."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from cellmeter import tables
from cellmeter.store import JdbcStore, ParquetStore, Table, TableStore

# A password on the command line would show in process lists and logs.
PASSWORD_VARIABLE = "CELLMETER_JDBC_PASSWORD"


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
):
    """Add a subcommand and return its parser. The docstring of `handler` is its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler, fail=parser.error)
    return parser


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable KEY=VALUE option."""
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


def add_table_option(parser: ArgumentParser, flag: str, table: Table) -> None:
    """Add an option that overrides the name of `table`."""
    parser.add_argument(
        flag,
        type=table.named,
        default=table,
        metavar="NAME",
        help=f"default: {table.name}",
    )


def add_store_options(parser: ArgumentParser) -> None:
    """Add the options that `open_store` reads."""
    parser.add_argument("--store", required=True, help="a folder, or a jdbc: URL")
    add_key_value_option(
        parser,
        "--jdbc-option",
        f"such as user=...; put the password in {PASSWORD_VARIABLE}",
    )
    add_table_option(parser, "--users-table", tables.USERS)
    parser.add_argument(
        "--read-tasks", type=int, default=8, help="tasks that read a JDBC table"
    )


def open_store(spark: SparkSession, args: Namespace) -> TableStore:
    """Return the Parquet or JDBC table store specified by `--store`."""
    if not args.store.startswith("jdbc:"):
        return ParquetStore(spark, args.store)
    options = dict(args.jdbc_option)
    if PASSWORD_VARIABLE in os.environ:
        options["password"] = os.environ[PASSWORD_VARIABLE]
    return JdbcStore(spark, args.store, options, args.read_tasks)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value

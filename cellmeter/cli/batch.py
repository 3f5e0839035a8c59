"""Subcommands for the batch jobs."""

import logging
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellmeter import schemas, tables
from cellmeter.cli.options import (
    add_command,
    add_store_options,
    add_table_option,
    open_store,
)
from cellmeter.functions.clock import as_utc, hours_of_month
from cellmeter.jobs import (
    archive,
    billing,
    corrections,
    erasure,
    retention,
    summaries,
    users,
)
from cellmeter.jobs.hourly import EVENTS_PER_COMMIT, HourlyJob
from cellmeter.jobs.publish import publish_tables
from cellmeter.operators.users import find_duplicate_ids
from cellmeter.sources.archive import read_archive
from cellmeter.workspace import cached

_log = logging.getLogger(__name__)


def register(subparsers) -> None:
    """Register the batch subcommands on the result of `add_subparsers`."""
    provision = add_command(subparsers, "provision", _provision)
    provision.add_argument(
        "--users", required=True, help="Parquet, or a .csv file with a header"
    )

    merge_users = add_command(subparsers, "merge-users", _merge_users)
    merge_users.add_argument(
        "--updates", required=True, help="Parquet change log of the user table"
    )

    hourly = add_command(subparsers, "hourly", _hourly)
    hourly.add_argument(
        "--hour", required=True, type=as_utc, help="any ISO 8601 time in the hour"
    )
    backfill = add_command(subparsers, "backfill", _backfill)
    backfill.add_argument("--all", action="store_true", help="also redo complete hours")
    backfill.add_argument("--events-per-commit", type=int, default=EVENTS_PER_COMMIT)
    for parser in (hourly, backfill):
        add_table_option(parser, "--totals-table", tables.HOURLY_TOTALS)
        add_table_option(parser, "--usage-table", tables.HOURLY_USAGE)
        add_table_option(parser, "--exceeded-table", tables.EXCEEDED_QUOTAS)
        add_table_option(parser, "--completed-table", tables.COMPLETED_HOURS)
        parser.add_argument(
            "--unique-users",
            action="store_true",
            help="fail rather than bill a repeated id twice",
        )

    merge_messages = add_command(subparsers, "merge-messages", _merge_messages)
    merge_messages.add_argument(
        "--messages", required=True, help="Parquet messages not yet in the totals"
    )
    merge_messages.add_argument(
        "--finished-before",
        required=True,
        type=as_utc,
        help="log changes to hours before this",
    )
    add_table_option(merge_messages, "--totals-table", tables.HOURLY_TOTALS)

    rebuild = add_command(subparsers, "rebuild-totals", _rebuild_totals)
    add_table_option(rebuild, "--totals-table", tables.LIVE_TOTALS)

    antennas = add_command(subparsers, "summarize-antennas", _summarize_antennas)
    antennas.add_argument(
        "--readings", required=True, help="Parquet readings of whole hours"
    )
    antennas.add_argument("--antennas", required=True, help="Parquet antenna register")

    historical = add_command(subparsers, "write-historical", _write_historical)
    historical.add_argument("--to", required=True, help="the folder of its editions")
    compact = add_command(subparsers, "compact-archive", _compact_archive)
    compact.add_argument("--to", required=True, help="a folder that does not exist yet")

    erase = add_command(subparsers, "erase-users", _erase_users)
    erase.add_argument(
        "--updates", required=True, help="Parquet change log of the user table"
    )
    erase.add_argument("--to", required=True, help="a folder that does not exist yet")

    retain = add_command(subparsers, "retention", _retention)
    retain.add_argument(
        "--cutoff", required=True, type=as_utc, help="sum up events before this"
    )
    retain.add_argument(
        "--add",
        nargs=2,
        metavar=("ARCHIVE", "LABEL"),
        help="events to take in, once per label",
    )

    bill = add_command(subparsers, "bill", _bill)
    bill.add_argument(
        "--month", required=True, type=as_utc, help="any ISO 8601 date in the month"
    )
    bill.add_argument("--tariffs", required=True, help="Parquet price list")
    add_table_option(bill, "--usage-table", tables.HOURLY_USAGE)

    publish = add_command(subparsers, "publish", _publish)
    publish.add_argument("--tables", required=True, nargs="+", metavar="NAME")
    publish.add_argument(
        "--to", required=True, help="the folder that readers are pointed into"
    )

    store_parsers = (
        provision,
        merge_users,
        hourly,
        backfill,
        merge_messages,
        rebuild,
        antennas,
        retain,
        bill,
    )
    for parser in (*store_parsers, publish, erase):
        add_store_options(parser)
    for parser in (hourly, backfill, rebuild, historical, compact, erase):
        parser.add_argument(
            "--archive", required=True, help="the archive, such as <root>/data"
        )


def _provision(spark: SparkSession, args: Namespace) -> None:
    """Create the tables that do not exist yet, and load the user table."""
    reader = spark.read.schema(schemas.USER_SCHEMA)
    if args.users.endswith(".csv"):
        users_df = reader.csv(
            args.users, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    else:
        users_df = reader.parquet(args.users)
    users.provision(open_store(spark, args), users_df, args.users_table)


def _merge_users(spark: SparkSession, args: Namespace) -> None:
    """Apply a change log to the stored user table."""
    updates = spark.read.schema(schemas.USER_UPDATE_SCHEMA).parquet(args.updates)
    users.merge_user_updates(open_store(spark, args), updates, args.users_table)


def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Store, or replace, the totals, usage and exceeded quotas of one archived hour."""
    with _open_hourly_job(spark, args) as (job, users_df):
        job.run(args.hour, users_df)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run the hourly job for every archived hour that is missing or has gained events."""
    with _open_hourly_job(spark, args) as (job, users_df):
        if args.all:
            job.rebuild(users_df)
        else:
            job.backfill(users_df, args.events_per_commit)


@contextmanager
def _open_hourly_job(
    spark: SparkSession, args: Namespace
) -> Iterator[tuple[HourlyJob, DataFrame]]:
    """Yield the hourly job and the cached user table.

    Caching avoids repeated database reads and gives Spark size statistics for the table.
    """
    store = open_store(spark, args)
    output_tables = (
        args.totals_table,
        args.usage_table,
        args.exceeded_table,
        args.completed_table,
    )
    with cached(store.read(args.users_table)) as users_df:
        _log.info("read %d rows of %s", users_df.count(), args.users_table.name)
        if args.unique_users and (
            duplicate_count := find_duplicate_ids(users_df).count()
        ):
            raise SystemExit(
                f"{duplicate_count} ids are listed more than once in {args.users_table.name}"
            )
        yield HourlyJob(store, args.archive, *output_tables), users_df


def _merge_messages(spark: SparkSession, args: Namespace) -> None:
    """Add messages that the hourly totals do not include yet."""
    store = open_store(spark, args)
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(args.messages)
    users_df = store.read(args.users_table)
    corrections.merge_messages(
        store, messages, users_df, args.finished_before, args.totals_table
    )


def _rebuild_totals(spark: SparkSession, args: Namespace) -> None:
    """Recompute the 30-second totals from the archive, late events included."""
    events = read_archive(spark, args.archive)
    corrections.rebuild_totals(open_store(spark, args), events, args.totals_table)


def _summarize_antennas(spark: SparkSession, args: Namespace) -> None:
    """Store hourly devices per location, errors per model, and status percentages."""
    store = open_store(spark, args)
    readings = spark.read.schema(schemas.READING_SCHEMA).parquet(args.readings)
    antennas = spark.read.schema(schemas.ANTENNA_SCHEMA).parquet(args.antennas)
    summaries.store_location_devices(store, readings, antennas)
    summaries.store_model_errors(store, readings, antennas)
    summaries.store_status_percentages(store, readings)


def _write_historical(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive to folders by year, month, day and hour, and print the copy's path."""
    print(archive.write_historical(read_archive(spark, args.archive), args.to))


def _compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive to few large files, without resent events and empty rows."""
    archive.write_compacted(read_archive(spark, args.archive), args.to)


def _erase_users(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive and the user table without the users that a change log has deleted."""
    updates = spark.read.schema(schemas.USER_UPDATE_SCHEMA).parquet(args.updates)
    users_df = open_store(spark, args).read(args.users_table)
    erasure.erase_users(read_archive(spark, args.archive), users_df, updates, args.to)


def _retention(spark: SparkSession, args: Namespace) -> None:
    """Fold the stored events before a cutoff into hourly sums without device ids."""
    store = open_store(spark, args)
    if args.add:
        path, label = args.add
        retention.retain_events(store, read_archive(spark, path), label)
    retention.apply_retention(store, args.cutoff)


def _bill(spark: SparkSession, args: Namespace) -> None:
    """Store, or replace, the invoices for one month of the stored hourly usage."""
    store = open_store(spark, args)
    usage = store.read_hours(args.usage_table, hours_of_month(args.month))
    billing.bill_months(
        store, usage, spark.read.schema(schemas.TARIFF_SCHEMA).parquet(args.tariffs)
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write stored tables as plain Parquet folders, and print each name with its current folder."""
    store = open_store(spark, args)
    for name, path in publish_tables(
        store, [*map(store.table, args.tables)], args.to
    ).items():
        print(name, path)

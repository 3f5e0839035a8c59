"""Subcommand for the live streaming job."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cellmeter import schemas, tables
from cellmeter.cli.options import (
    add_command,
    add_key_value_option,
    add_store_options,
    add_table_option,
    open_store,
)
from cellmeter.operators.decode import decode_messages
from cellmeter.operators.totals import LIVE_DELAY
from cellmeter.sinks.tables import StreamTarget
from cellmeter.sources.streams import read_parquet_stream, subscribe
from cellmeter.streaming import antennas, live, running_totals, windows
from cellmeter.streaming.runner import Outputs, run_outputs
from cellmeter.streaming.state import WatermarkPolicy

_MAX_CLOCK_LEAD = 2
_ARCHIVES = ("all", "complete", "distinct", "none")
_TOTALS = {
    "drop": live.write_closed_totals,
    "keep": live.write_closed_totals_and_late_events,
}
_EXTRAS = (
    "known-apps",
    "sliding-load",
    "hourly-rollup",
    "active-devices",
    "sessions",
    "running-totals",
    "device-state",
    "quota-alerts",
    "location-devices",
    "traffic-after-errors",
    "console",
)


def register(subparsers) -> None:
    """Register the `live` subcommand on the result of `add_subparsers`."""
    parser = add_command(subparsers, "live", _live)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--servers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--messages", help="a folder that Parquet files of messages arrive in"
    )
    parser.add_argument(
        "--topic", default="devices", help="the Kafka topic; default: devices"
    )
    add_key_value_option(
        parser, "--source-option", "an option of the Kafka or file source"
    )
    parser.add_argument(
        "--root", required=True, help="the folder for the archive and checkpoints"
    )
    add_store_options(parser)
    add_table_option(parser, "--totals-table", tables.LIVE_TOTALS)

    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", default="10 seconds", help="default: 10 seconds"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="stop when no message is waiting"
    )
    parser.add_argument(
        "--delay",
        type=int,
        default=LIVE_DELAY,
        help="seconds that a window waits for stragglers",
    )
    parser.add_argument(
        "--late",
        choices=_TOTALS,
        default="drop",
        help="whether to keep later events in a table",
    )
    parser.add_argument(
        "--archive",
        choices=_ARCHIVES,
        default="all",
        help="which events go to <root>/data",
    )
    parser.add_argument(
        "--max-clock-lead",
        type=int,
        default=_MAX_CLOCK_LEAD,
        metavar="SECONDS",
        help="events stamped further ahead of their arrival close no window; default: %(default)s",
    )

    parser.add_argument(
        "--also", nargs="+", choices=_EXTRAS, default=[], help="further outputs"
    )
    parser.add_argument(
        "--readings", help="a folder that Parquet antenna readings arrive in"
    )
    parser.add_argument("--antennas", help="Parquet antenna register")
    parser.add_argument(
        "--forget-after",
        type=int,
        metavar="SECONDS",
        help="bound the state of running-totals; later events go to the table running_late_events",
    )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Archive the message stream and store 30-second totals per antenna, device and app."""
    options = dict(args.source_option)
    if args.servers:
        messages = subscribe(spark, args.servers, args.topic, options)
    else:
        messages = read_parquet_stream(
            spark, args.messages, schemas.MESSAGE_SCHEMA, options
        )
    target = StreamTarget(args.root, open_store(spark, args))

    outputs = _build_archive_outputs(messages, target, args)
    events = decode_messages(messages)
    watermark_policy = WatermarkPolicy(args.delay, args.max_clock_lead)
    outputs += _TOTALS[args.late](events, target, args.totals_table, watermark_policy)
    for name in dict.fromkeys(args.also):
        outputs += _build_extra_outputs(name, events, target, watermark_policy, args)
    run_outputs(spark, outputs, None if args.once else args.every)


def _build_archive_outputs(
    messages: DataFrame, target: StreamTarget, args: Namespace
) -> Outputs:
    match args.archive:
        case "all":
            return live.archive_all(decode_messages(messages), target)
        case "complete":
            return live.archive_or_quarantine(messages, target)
        case "distinct":
            return live.archive_deduplicated(decode_messages(messages), target)
        case _:
            return []


def _build_extra_outputs(
    name: str,
    events: DataFrame,
    target: StreamTarget,
    clock: WatermarkPolicy,
    args: Namespace,
) -> Outputs:
    spark = events.sparkSession

    def require_path(option: str) -> str:
        return getattr(args, option) or args.fail(f"--also {name} needs --{option}")

    def load_readings() -> DataFrame:
        return read_parquet_stream(
            spark, require_path("readings"), schemas.READING_SCHEMA
        )

    def load_users() -> DataFrame:
        return target.store.read(args.users_table)

    match name:
        case "known-apps":
            return windows.write_known_app_totals(events, target, load_users(), clock)
        case "sliding-load":
            return windows.write_sliding_antenna_load(events, target, clock=clock)
        case "hourly-rollup":
            return windows.write_hourly_rollup(events, target, clock)
        case "active-devices":
            return windows.write_active_devices(events, target, clock)
        case "sessions":
            return windows.write_closed_sessions(events, target, clock=clock)
        case "running-totals" if args.forget_after is None:
            return running_totals.upsert_device_totals(events, target)
        case "running-totals":
            eviction_policy = WatermarkPolicy(args.forget_after, clock.max_lead)
            return running_totals.upsert_device_totals(events, target, eviction_policy)
        case "device-state":
            return running_totals.upsert_device_state(events, target)
        case "quota-alerts":
            return running_totals.write_quota_alerts(events, target, load_users())
        case "location-devices":
            antennas_df = spark.read.schema(schemas.ANTENNA_SCHEMA).parquet(
                require_path("antennas")
            )
            return antennas.write_location_devices(
                load_readings(), target, antennas_df, delay=clock.delay
            )
        case "traffic-after-errors":
            return antennas.write_traffic_after_errors(
                events, target, load_readings(), clock=clock
            )
        case _:
            return live.write_totals_to_console(events, clock)

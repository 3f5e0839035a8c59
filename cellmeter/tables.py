"""Table definitions with their default names. Use `Table.named` to override a name."""

from cellmeter.schemas import (
    BIGINT,
    BINARY,
    DATE,
    DOUBLE,
    EVENT_SCHEMA,
    INT,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    USER_SCHEMA,
    build_schema,
)
from cellmeter.store import Table

# Byte totals per time window: `id` identifies an antenna, device or app, as indicated by `type`.
_TOTALS_SCHEMA = build_schema(timestamp=TIMESTAMP, id=STRING, value=BIGINT, type=STRING)
TOTALS_KEY = ("timestamp", "type", "id")

_USAGE_SCHEMA = build_schema(
    email=STRING, usage=BIGINT, quota=BIGINT, timestamp=TIMESTAMP
)
_EXCEEDED_SCHEMA = build_schema(_USAGE_SCHEMA, exceeded=STRING)
_LOCATION_DEVICES_SCHEMA = build_schema(
    location=STRING,
    date=TIMESTAMP,
    avg_devices_count=BIGINT,
    max_devices_count=BIGINT,
    min_devices_count=BIGINT,
)

# The five core tables present in every deployment.
USERS = Table("user_metadata", USER_SCHEMA)
LIVE_TOTALS = Table("bytes", _TOTALS_SCHEMA, "timestamp")
HOURLY_TOTALS = Table("bytes_hourly", _TOTALS_SCHEMA, "timestamp")
HOURLY_USAGE = Table("user_quota_limit", _USAGE_SCHEMA, "timestamp")
EXCEEDED_QUOTAS = Table("exceed", _EXCEEDED_SCHEMA, "timestamp")

# Bookkeeping tables for the hourly job and its corrections.
COMPLETED_HOURS = Table(
    "completed_hours", build_schema(timestamp=TIMESTAMP, events=BIGINT)
)
MERGED_OFFSETS = Table(
    "merged_offsets", build_schema(msg_partition=BIGINT, block=BIGINT, bits=BIGINT)
)
CORRECTIONS = Table(
    "bytes_hourly_corrections",
    build_schema(
        timestamp=TIMESTAMP, id=STRING, type=STRING, old_value=BIGINT, value=BIGINT
    ),
)
MERGED_EVENTS = Table("merged_events", EVENT_SCHEMA, "timestamp")

_INVOICE_SCHEMA = build_schema(
    email=STRING,
    quota=BIGINT,
    month=DATE,
    overage_bytes=BIGINT,
    fee_cents=BIGINT,
    overage_cents=BIGINT,
    total_cents=BIGINT,
    status=STRING,
)
INVOICES = Table("invoices", _INVOICE_SCHEMA, "month")
UNPRICED_INVOICES = INVOICES.named("unpriced_invoices")

# Archive retention tiers: recent raw events, and hourly aggregates of older events.
RAW_TIER = Table("raw_events", build_schema(EVENT_SCHEMA, hour=TIMESTAMP), "hour")
SUMMARY_TIER = Table(
    "event_summaries",
    build_schema(
        hour=TIMESTAMP, antenna_id=STRING, app=STRING, bytes=BIGINT, events=BIGINT
    ),
    "hour",
)

USER_HISTORY = Table(
    "user_history",
    build_schema(
        id=STRING, email=STRING, quota=BIGINT, valid_from=TIMESTAMP, valid_to=TIMESTAMP
    ),
)
APP_DEVICE_SKETCHES = Table(
    "app_device_sketches", build_schema(app=STRING, day=DATE, sketch=BINARY), "day"
)

# Antenna health.
LIVE_LOCATION_DEVICES = Table("antenna_agg", _LOCATION_DEVICES_SCHEMA, "date")
HOURLY_LOCATION_DEVICES = Table("antenna_1h_agg", _LOCATION_DEVICES_SCHEMA, "date")
MODEL_ERRORS = Table(
    "antenna_errors_agg",
    build_schema(model=STRING, version=STRING, antennas_num=BIGINT, date=TIMESTAMP),
    "date",
)
STATUS_PERCENT = Table(
    "antenna_percent_agg",
    build_schema(
        date=TIMESTAMP, id=STRING, enable=DOUBLE, disable=DOUBLE, error=DOUBLE
    ),
    "date",
)

# Additional outputs of the live job.
QUARANTINE = Table(
    "quarantine",
    build_schema(MESSAGE_SCHEMA, reason=STRING, bad_fields=STRING),
    "arrived_at",
)
LATE_EVENTS = Table("late_events", EVENT_SCHEMA, "timestamp")
KNOWN_APP_TOTALS = Table("known_app_bytes", _TOTALS_SCHEMA, "timestamp")
RUNNING_DEVICE_TOTALS = Table("running_device_bytes", _TOTALS_SCHEMA, "timestamp")
RUNNING_LATE_EVENTS = LATE_EVENTS.named("running_late_events")
HOURLY_ROLLUP = Table(
    "bytes_rollup",
    build_schema(_TOTALS_SCHEMA, peak_value=BIGINT, windows=BIGINT),
    "timestamp",
)
QUOTA_ALERTS = Table(
    "quota_alerts", build_schema(_EXCEEDED_SCHEMA, delivery=INT), "timestamp"
)
RUNNING_USAGE = HOURLY_USAGE.named("running_usage")
SLIDING_LOAD = Table(
    "antenna_sliding_load",
    build_schema(antenna_id=STRING, timestamp=TIMESTAMP, events=BIGINT, value=BIGINT),
    "timestamp",
)
APP_ACTIVE_DEVICES = Table(
    "app_active_devices",
    build_schema(app=STRING, timestamp=TIMESTAMP, events=BIGINT, devices=BIGINT),
    "timestamp",
)
SESSIONS = Table(
    "device_sessions",
    build_schema(
        id=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        events=BIGINT,
        total_bytes=BIGINT,
    ),
    "ended_at",
)
DEVICE_STATE = Table(
    "device_state",
    build_schema(
        id=STRING,
        last_seen=TIMESTAMP,
        antenna_id=STRING,
        app=STRING,
        events=BIGINT,
        total_bytes=BIGINT,
    ),
)
TRAFFIC_AFTER_ERRORS = Table(
    "traffic_after_errors",
    build_schema(
        msg_partition=BIGINT,
        msg_offset=BIGINT,
        error_at=TIMESTAMP,
        timestamp=TIMESTAMP,
        id=STRING,
        antenna_id=STRING,
        bytes=BIGINT,
    ),
    "timestamp",
)

"""Input schemas. All columns are nullable, and no input has a primary key."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# Bytes transferred by device `id` over one antenna for one app.
EVENT_SCHEMA = build_schema(
    timestamp=TIMESTAMP, id=STRING, antenna_id=STRING, bytes=BIGINT, app=STRING
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Archive partition columns, derived from the event time in UTC.
HOUR_PARTITION_SCHEMA = build_schema(year=INT, month=INT, day=INT, hour=INT)

# A topic record; `value` is an event encoded as UTF-8 JSON.
MESSAGE_SCHEMA = build_schema(
    msg_partition=BIGINT, msg_offset=BIGINT, arrived_at=TIMESTAMP, value=BINARY
)
MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")

# A registered device. `quota` is in bytes per hour; devices that share email and quota form one
# account.
USER_SCHEMA = build_schema(id=STRING, name=STRING, email=STRING, quota=BIGINT)
ACCOUNT_KEY = ("email", "quota")

# A change log record for the user table, containing the full updated row.
USER_UPDATE_SCHEMA = build_schema(
    USER_SCHEMA, update_id=BIGINT, changed_at=TIMESTAMP, deleted=BOOLEAN
)

# A price revision for one quota tier. `monthly_fee` is in cents; `byte_price` is in millionths of a
# cent per byte over quota. Rows containing a null are drafts.
TARIFF_SCHEMA = build_schema(
    tariff_id=BIGINT,
    valid_from=TIMESTAMP,
    quota=BIGINT,
    monthly_fee=BIGINT,
    byte_price=BIGINT,
)

# An antenna metadata record; `location` is free text, usually "latitude, longitude".
ANTENNA_SCHEMA = build_schema(id=STRING, model=STRING, version=STRING, location=STRING)

# A value reported by antenna `id` for a metric such as `status` or `devices_count`.
READING_SCHEMA = build_schema(
    timestamp=TIMESTAMP, id=STRING, metric=STRING, value=BIGINT
)

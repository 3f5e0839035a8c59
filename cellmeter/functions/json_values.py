"""Strict type conversions for JSON values stored in variant columns.

Invalid values become null. Spark's built-in casts are too lenient for metering: they accept
`"188"` and `1.5` as byte counts, and parse `"18:00"` as a time on the current date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range of SQL timestamps.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

# Regex components of an ISO 8601 timestamp.
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def json_integer(value: Column) -> Column:
    """Cast a JSON value to bigint, or return null if it is not a signed 64-bit integer."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_timestamp(value: Column, text: Column) -> Column:
    """Parse a JSON value as integer epoch seconds or an ISO 8601 timestamp (UTC by default).

    `text` is `value` cast to a string. It is referenced many times, so pass a precomputed column.
    """
    seconds = text.cast("bigint")
    from_epoch = F.timestamp_seconds(
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )
    from_text = _normalize_iso_timestamp(text).try_cast("timestamp")
    return F.when(F.schema_of_variant(value) == "BIGINT", from_epoch).otherwise(
        from_text
    )


def _normalize_iso_timestamp(text: Column) -> Column:
    """Add missing seconds and time zone to an ISO 8601 string so casts are session-independent."""
    with_timezone = F.when(
        text.rlike(rf"^{_DATE_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?\z"),
        F.concat(text, F.lit("Z")),
    )
    with_timezone = with_timezone.when(
        text.rlike(rf"^{_DATE_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    )
    return F.when(
        text.rlike(
            rf"^{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
        ),
        text,
    ).otherwise(
        F.regexp_replace(
            with_timezone, rf"^({_DATE_HOUR_MINUTE_PATTERN})(?!:)", "$1:00"
        )
    )

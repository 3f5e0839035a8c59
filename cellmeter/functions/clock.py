"""UTC time arithmetic.

Everything is computed from the epoch, so results do not depend on the session's time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the time bucket containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the time bucket containing `timestamp`."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return time_bucket_start(timestamp, HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the UTC year, month, day and hour of `timestamp` as columns keyed by name."""
    date = utc_date(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": hour_of_day(timestamp),
    }


def hour_number(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Encode an hour as a sortable yyyymmddhh integer."""
    return ((year.cast("bigint") * 100 + month) * 100 + day) * 100 + hour


def day_start(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on `date`."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to `timestamp`, preserving microsecond precision."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def in_period(
    timestamp_col: str, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether `timestamp_col` is in [start, end). A bound of None means unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(timestamp_col) >= time_literal(start)
    if end is not None:
        condition &= F.col(timestamp_col) < time_literal(end)
    return condition


def time_literal(moment: datetime) -> Column:
    """Return `moment` as a timestamp literal. Unlike `lit`, this does not shift pre-1583 dates."""
    since_epoch = as_utc(moment) - datetime.fromtimestamp(0, UTC)
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime, treating naive values as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def truncate_to_hour(moment: datetime | str) -> datetime:
    """Truncate `moment` to the start of its UTC hour."""
    return as_utc(moment).replace(minute=0, second=0, microsecond=0)


def epoch_hour(moment: datetime | str) -> int:
    """Return the index, counted from the epoch, of the UTC hour containing `moment`."""
    return (as_utc(moment) - datetime.fromtimestamp(0, UTC)) // timedelta(hours=1)


def hours_of_month(moment: datetime | str) -> range:
    """Return the `epoch_hour` of every hour in the UTC month containing `moment`."""
    month_start = truncate_to_hour(moment).replace(day=1, hour=0)
    return range(
        epoch_hour(month_start),
        epoch_hour((month_start + timedelta(days=31)).replace(day=1)),
    )

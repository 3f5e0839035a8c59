"""Readers for the Parquet event archive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.files import HadoopDirectory, read_parquet_dirs
from cellmeter.functions.clock import as_utc, truncate_to_hour, hour_number, in_period
from cellmeter.schemas import EVENT_SCHEMA, EVENT_COLUMNS, HOUR_PARTITION_SCHEMA


def read_archive(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the archived events in [start, end), or all events if no bounds are given.

    The archive may be unpartitioned, partitioned by year, month, day and hour, or partitioned by
    the raw timestamp. Partitions outside the range are pruned, and file listing is limited to the
    deepest calendar partition directory that covers the range.
    """
    lower = _to_partition_values(start)
    upper = _to_partition_values(end and end - timedelta(microseconds=1))
    common_dirs = (
        _find_common_partition_dirs(HadoopDirectory(spark, path), lower, upper)
        if lower and upper
        else []
    )
    events = read_parquet_dirs(spark, EVENT_SCHEMA, "/".join([path, *common_dirs]))
    subpartition_cols = HOUR_PARTITION_SCHEMA.names[len(common_dirs) :]
    if set(subpartition_cols) <= set(events.columns):
        hour = hour_number(
            *map(F.lit, lower[: len(common_dirs)]), *map(F.col, subpartition_cols)
        )
        if lower:
            events = events.filter(hour >= hour_number(*map(F.lit, lower)))
        if upper:
            events = events.filter(hour <= hour_number(*map(F.lit, upper)))
    return events.filter(in_period("timestamp", start, end)).select(*EVENT_COLUMNS)


def read_hour(spark: SparkSession, path: str, timestamp: datetime | str) -> DataFrame:
    """Read the archived events for the UTC hour containing `timestamp`."""
    start = truncate_to_hour(timestamp)
    return read_archive(spark, path, start, start + timedelta(hours=1))


def _to_partition_values(timestamp: datetime | None) -> tuple[int, ...]:
    return as_utc(timestamp).timetuple()[:4] if timestamp else ()


def _find_common_partition_dirs(
    archive: HadoopDirectory, lower: tuple[int, ...], upper: tuple[int, ...]
) -> list[str]:
    """Return the existing partition directories common to both bounds, starting with the year.

    Archives written by Spark's file sink must be read from the root through their metadata log,
    so the result is empty for them.
    """
    common_dirs = []
    for name, value, upper_value in zip(
        HOUR_PARTITION_SCHEMA.names, lower, upper, strict=True
    ):
        if value != upper_value or not archive.has(
            "/".join([*common_dirs, f"{name}={value}"])
        ):
            break
        common_dirs.append(f"{name}={value}")
    return [] if common_dirs and archive.has("_spark_metadata") else common_dirs

"""Jobs that maintain the hourly and daily summary tables.

Each job expects complete hours or days and overwrites those periods, even if the result is empty.
"""

from pyspark.sql import DataFrame

from cellmeter import tables
from cellmeter.functions.clock import utc_date
from cellmeter.operators import antenna_health
from cellmeter.operators.sketches import build_app_sketches
from cellmeter.store import ReplacePeriods, Table, TableStore


def store_location_devices(
    store: TableStore, readings: DataFrame, antennas: DataFrame
) -> None:
    """Store connected device counts per location and hour."""
    df = antenna_health.aggregate_hourly_location_devices(readings, antennas)
    _replace_hours(store, tables.HOURLY_LOCATION_DEVICES, df, readings)


def store_model_errors(
    store: TableStore, readings: DataFrame, antennas: DataFrame
) -> None:
    """Store the number of failing antennas per model, version and hour."""
    df = antenna_health.count_errors_by_model(readings, antennas)
    _replace_hours(store, tables.MODEL_ERRORS, df, readings)


def store_status_percentages(store: TableStore, readings: DataFrame) -> None:
    """Store the percentage of each status per antenna and hour."""
    df = antenna_health.compute_status_percentages(readings)
    _replace_hours(store, tables.STATUS_PERCENT, df, readings)


def store_app_sketches(store: TableStore, events: DataFrame) -> None:
    """Store a distinct-device sketch per app and day, used to estimate reach."""
    table = tables.APP_DEVICE_SKETCHES
    days = table.hours_of(events.select(utc_date("timestamp").alias("day")).dropna())
    store.commit(ReplacePeriods(table, build_app_sketches(events), days))


def _replace_hours(
    store: TableStore, table: Table, df: DataFrame, readings: DataFrame
) -> None:
    hours = table.hours_of(readings.select("timestamp").toDF(table.time).dropna())
    store.commit(ReplacePeriods(table, df, hours))

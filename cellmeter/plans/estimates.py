"""Approximate aggregations that accept a small, bounded error to avoid shuffling events."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs.summaries import store_app_sketches
from cellmeter.operators import sketches
from cellmeter.plans.scratch import create_scratch_store
from cellmeter.sources.dataset import Dataset


def approx_devices_per_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device count per antenna and day.

    Accurate to a few percent, without shuffling the device ids.
    """
    return sketches.estimate_devices_per_antenna(Dataset(spark, data_dir).events())


def approx_app_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's daily and seven-day reach from stored daily sketches.

    Sketches are mergeable, so weekly reach does not require rescanning the events.
    """
    store = create_scratch_store(spark)
    store_app_sketches(store, Dataset(spark, data_dir).events())
    return sketches.estimate_app_reach(store.read(tables.APP_DEVICE_SKETCHES))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of event size per app.

    Distinguishes apps that send small messages from those that transfer bulk data.
    """
    return sketches.estimate_event_size_quantiles(Dataset(spark, data_dir).events())


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's heavy-hitter devices with their estimated event counts.

    Finds gateways and misbehaving devices without computing a count for every device.
    """
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).events())

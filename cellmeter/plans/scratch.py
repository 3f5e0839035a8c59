"""Scratch table stores and streaming targets for the jobs that plans run."""

from pyspark.sql import SparkSession

from cellmeter.sinks.tables import StreamTarget
from cellmeter.store import ParquetStore
from cellmeter.workspace import make_scratch_path


def create_scratch_store(spark: SparkSession) -> ParquetStore:
    """Create an empty table store in shared scratch space."""
    return ParquetStore(spark, make_scratch_path(spark, "tables"))


def create_scratch_target(spark: SparkSession) -> StreamTarget:
    """Create a target with a new storage root and table store for a streaming job."""
    return StreamTarget(make_scratch_path(spark, "live"), create_scratch_store(spark))

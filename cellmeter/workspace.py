"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellmeter.session import default_settings, is_local_master


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_master(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellmeter-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cellmeter/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual data size instead of an estimate.
    """
    path = make_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block and unpersist on exit, unless already cached in memory."""
    if rows.storageLevel.useMemory:
        yield rows
        return
    # Let AQE coalesce the cached plan, or small results would write one file per shuffle partition.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

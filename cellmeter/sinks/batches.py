"""Micro-batch helpers shared by all sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def build_batch_writer(
    df: DataFrame,
    output_mode: str,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a stream writer that calls `write_batch` for each micro-batch.

    Spark disables adaptive query execution (AQE) for stateful streams. The operations in
    `write_batch` are stateless, so the session's AQE setting is restored for them, to split skewed
    partitions and coalesce small ones into fewer files.
    """
    session_aqe = df.sparkSession.conf.get(_AQE_ENABLED_KEY)

    def write_with_aqe(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        stream_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, session_aqe)
        try:
            write_batch(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe)

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_with_aqe)


def get_batch_label(batch: DataFrame, batch_id: int) -> str:
    """Return an idempotency key that repeats only when the same micro-batch is replayed.

    The query id is stored in the checkpoint, so it survives restarts. A new checkpoint resets
    batch ids to zero, but also gets a new query id.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def drain_batch(batch: DataFrame) -> None:
    """Evaluate an already committed batch; stateful operators save state only when evaluated."""
    batch.write.format("noop").mode("append").save()

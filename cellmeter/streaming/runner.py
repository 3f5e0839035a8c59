"""Run multiple streaming queries concurrently as one job."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellmeter.session import default_settings, is_local_master

# Stream writers that are configured but not yet started.
Outputs = list[DataStreamWriter]

STREAM_DEFAULTS = {
    # State grows with the number of devices, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Merge sessions locally before the events of a hot key (a gateway) are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_MIN_CLUSTER_STATE_PARTITIONS = 200


def run_outputs(
    spark: SparkSession, outputs: Outputs, every: str | None = None
) -> None:
    """Process all available data and stop, or run indefinitely with the trigger interval `every`.

    If any query fails, the others are stopped and its exception is raised.
    """
    with running_queries(spark, outputs, every) as queries:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def running_queries(
    spark: SparkSession, outputs: Outputs, every: str | None = None
) -> Iterator[list[StreamingQuery]]:
    """Start the outputs, yield their queries, and stop them all on exit."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {
        **STREAM_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_state_partitions(spark)),
    }
    with ExitStack() as cleanup:
        queries = []
        with default_settings(spark, defaults):
            for output in outputs:
                queries.append(output.trigger(**trigger).start())
                cleanup.callback(queries[-1].stop)
        yield queries


def get_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: one per core, subject to a minimum on clusters.

    An existing checkpoint keeps the partition count it was created with.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores if is_local_master(spark) else max(cores, _MIN_CLUSTER_STATE_PARTITIONS)
    )

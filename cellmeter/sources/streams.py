"""Streaming sources for Kafka topics and Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic as a stream of messages matching `MESSAGE_SCHEMA`.

    A job without a checkpoint starts at the latest offset. `options` are passed to Spark's Kafka
    source, e.g. `maxOffsetsPerTrigger`, or `minPartitions` to split a skewed topic partition.
    Requires the `spark-sql-kafka-0-10` package. `arrived_at` is the broker timestamp only if the
    topic is configured with `LogAppendTime`.
    """
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    records = spark.readStream.load(format="kafka", **{**defaults, **(options or {})})
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(**(options or {}))
    return reader.parquet(f"{parent}{separator}{{{name}}}")

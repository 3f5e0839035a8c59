"""Reader for a directory of input tables stored as `<name>.parquet` files or directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.operators.decode import decode_messages
from cellmeter.session import estimate_size_bytes
from cellmeter.sources.archive import read_archive
from cellmeter.sources.streams import read_parquet_stream

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Dataset:
    """Reads each input table on demand with its fixed schema."""

    spark: SparkSession
    folder: str
    topic: str = "device_messages"

    @property
    def archive_path(self) -> str:
        """Path to the event archive."""
        return self._path("traffic_archive")

    def events(self) -> DataFrame:
        """Read all archived events."""
        return read_archive(self.spark, self.archive_path)

    def messages(self) -> DataFrame:
        """Read the stored topic messages."""
        return self._spread(self._read(self.topic, schemas.MESSAGE_SCHEMA))

    def users(self) -> DataFrame:
        """Read the initial snapshot of the user table, before any updates."""
        return self._read("user_metadata", schemas.USER_SCHEMA)

    def user_updates(self) -> DataFrame:
        """Read the change log of the user table."""
        return self._read("user_updates", schemas.USER_UPDATE_SCHEMA)

    def antennas(self) -> DataFrame:
        """Read the antenna metadata."""
        return self._read("antenna_metadata", schemas.ANTENNA_SCHEMA)

    def readings(self) -> DataFrame:
        """Read the antenna metrics."""
        return self._read("antenna_metrics", schemas.READING_SCHEMA)

    def tariffs(self) -> DataFrame:
        """Read the tariffs, including all revisions."""
        return self._read("tariffs", schemas.TARIFF_SCHEMA)

    def message_stream(self) -> DataFrame:
        """Read the stored topic messages as a stream."""
        path = self._path(self.topic)
        return self._spread(
            read_parquet_stream(self.spark, path, schemas.MESSAGE_SCHEMA)
        )

    def event_stream(self) -> DataFrame:
        """Read the stored topic messages as a stream of decoded events."""
        return decode_messages(self.message_stream())

    def reading_stream(self) -> DataFrame:
        """Read the antenna metrics as a stream."""
        return read_parquet_stream(
            self.spark, self._path("antenna_metrics"), schemas.READING_SCHEMA
        )

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition for parallel decoding if the topic has too few row groups for all cores."""
        topic_df = self._read(self.topic, schemas.MESSAGE_SCHEMA)
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            estimate_size_bytes(topic_df) < num_cores * _ROW_GROUP_BYTES
            and len(topic_df.inputFiles()) < num_cores
        ):
            return messages.repartition(num_cores, *schemas.MESSAGE_POSITION_COLUMNS)
        return messages

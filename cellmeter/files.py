"""I/O utilities for any file system Spark is configured to use (local, HDFS, S3, ...)."""

import bisect
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter.session import (
    default_settings,
    estimate_size_bytes,
    input_bytes,
    limit_task_size,
)

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Bounds on shuffle bytes per write task. A task that sorts needs about three times that in memory.
_MIN_FILE_BYTES = 2 * 2**20
_MAX_FILE_BYTES = 128 * 2**20

# AQE coalesces and splits whole shuffle partitions, so output partitions should rarely share one.
_PARTITIONS_TO_REBALANCE = 2000

# A task writes directly to its output files and only sorts if it has more output partitions than
# this. The largest tasks write a single skewed partition, where sorting would be wasted work.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write `df` as Parquet to a new directory, partitioned by `partition_cols`.

    Small partitions get one file each, and skewed partitions are split across tasks as needed.
    Files are as large as possible without leaving cores idle. Each task buffers all its rows in
    memory for the partitioned write, so task size is limited while reading and computing `df`.
    """
    spark = df.sparkSession
    estimated_bytes = estimate_size_bytes(df)
    # Cap the estimate: a join is sized as the product of its inputs, which would max out task size.
    total_bytes = min(estimated_bytes, 2 * input_bytes(df) or estimated_bytes)
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    target_bytes = min(max(bytes_per_core, _MIN_FILE_BYTES), _MAX_FILE_BYTES)
    file_size_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)
    }
    with limit_task_size(df), default_settings(
        spark, file_size_conf | _CONCURRENT_WRITERS_CONF
    ):
        rebalanced = df.hint("rebalance", _PARTITIONS_TO_REBALANCE, *partition_cols)
        rebalanced.write.parquet(path, partitionBy=list(partition_cols))


def read_parquet_dirs(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Read Parquet directories, listing files with one task per core instead of per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with default_settings(spark, listing_conf):
        return spark.read.schema(schema).parquet(*paths)


class HadoopDirectory:
    """A directory on a Hadoop file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(name))
        ]

    def partitions(self, name: str) -> dict[int | None, str]:
        """Map each integer partition value under `name` (None for null) to its directory name."""
        dirs_by_value = {
            child.partition("=")[2]: child
            for child in self.children(name)
            if "=" in child
        }
        return {
            None if value == NULL_PARTITION else int(value): dirs_by_value[value]
            for value in dirs_by_value
        }

    def last_number(self, prefix: str) -> int:
        """Return the highest suffix in the sequence `prefix`1, `prefix`2, ..., or 0 if none exist.

        Uses exponential search to avoid listing the directory.
        """
        upper_bound = 1
        while self.has(f"{prefix}{upper_bound}"):
            upper_bound *= 2
        candidates = range(1, upper_bound)
        lower_bound = upper_bound // 2
        return bisect.bisect(
            candidates, False, lower_bound, key=lambda n: not self.has(f"{prefix}{n}")
        )

    def make_folder(self, name: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._files.mkdirs(self._resolve(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory."""
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot move {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically, so readers never see a partial write."""
        target_path = self._resolve(name)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class VersionedDataset:
    """A dataset whose versions are plain `<root>/v<n>` directories that any reader can open.

    A new version becomes current once Spark writes its `_SUCCESS` marker. Older versions are kept
    for existing readers, and the directory's owner is responsible for cleaning them up.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = HadoopDirectory(spark, root)

    def next_path(self) -> str:
        """Return the output path for the next version."""
        return f"{self._root.path}/v{max(self._numbers(), default=0) + 1}"

    def current_path(self) -> str:
        """Return the path of the latest complete version."""
        for version in sorted(self._numbers(), reverse=True):
            if self._root.has(f"v{version}/_SUCCESS"):
                return f"{self._root.path}/v{version}"
        raise LookupError(f"no complete edition in {self._root.path}")

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._root.children("")
            if re.fullmatch(r"v\d+", name)
        ]

"""Spark session creation, configuration and tuning helpers."""

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 encoding has no min/max statistics, so time filters cannot skip any data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_MOST_THREADS = 16

# Input file bytes per task. Events are about 15 times larger in memory than on disk.
_SMALL_SHARE = 4 * 2**20
_LARGE_SHARE = 16 * 2**20
_LARGEST_SPLIT = 128 * 2**20
# Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
_UNBUFFERED_PARTITIONS = 200
_MOST_TASKS = 20_000
# Sentinel that a source reports when its size is unknown.
_UNKNOWN_BYTES = 2**63 - 1

# Number of active contexts using each default, keyed by session and config key.
_default_ref_counts: Counter[tuple[int, str]] = Counter()
# Original session values to restore when those contexts exit.
_saved_settings: dict[tuple[int, str], str] = {}
_defaults_lock = threading.Lock()


def build_session(
    app_name: str = "cellmeter",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, with the web UI disabled unless enabled in `settings`.

    `settings` and spark-submit options take precedence over `SESSION_DEFAULTS`.
    """
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_missing_defaults(spark, SESSION_DEFAULTS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str], overriding: Collection[str] = ()
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not set on the session.

    Keys in `overriding` are applied even if set, and their original values are restored on exit.
    Overlapping contexts, even across threads, share the first one's value until the last one exits.
    """
    with _defaults_lock:
        shared_keys = [key for key in defaults if _default_ref_counts[id(spark), key]]
        applied_keys = {*shared_keys, *_set_missing_defaults(spark, defaults)}
        for key in set(overriding) - applied_keys:
            _saved_settings[id(spark), key] = spark.conf.get(key)
            spark.conf.set(key, defaults[key])
        ref_keys = [(id(spark), key) for key in applied_keys.union(overriding)]
        _default_ref_counts.update(ref_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            _default_ref_counts.subtract(ref_keys)
            for ref_key in ref_keys:
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    if ref_key in _saved_settings:
                        spark.conf.set(ref_key[1], _saved_settings.pop(ref_key))
                    else:
                        spark.conf.unset(ref_key[1])


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently in the caller's job group; raise if any fails."""
    with ThreadPoolExecutor(_MOST_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def is_local_master(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without evaluating it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files. Joins do not inflate the result."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    relations = (source for source in sources if source.nodeName() == "LogicalRelation")
    sizes = (int(str(relation.stats().sizeInBytes())) for relation in relations)
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate how many tasks are needed for each input partition of `rows` to fit in memory."""
    size = input_bytes(rows)
    num_tasks = max(
        min(size // _SMALL_SHARE, _UNBUFFERED_PARTITIONS), size // _LARGE_SHARE
    )
    return max(
        min(num_tasks, _MOST_TASKS), rows.sparkSession.sparkContext.defaultParallelism
    )


def limit_task_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales task count, not task size, with the input of `rows`.

    Existing session settings can reduce the task size further, but cannot increase it.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows)
    conf = spark._jsparkSession.sessionState().conf()
    split_bytes = min(max(input_bytes(rows) // num_tasks, _SMALL_SHARE), _LARGEST_SPLIT)
    num_partitions = max(num_tasks, conf.numShufflePartitions())
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(
            min(split_bytes, conf.filesMaxPartitionBytes())
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    # Pack the same number of small files into a task as Spark's default settings do.
    defaults = {"spark.sql.files.openCostInBytes": str(split_bytes // 32)}
    if num_tasks > spark.sparkContext.defaultParallelism:
        # AQE would coalesce aggregation partitions up to the target file size. This setting is
        # deprecated, but no other prevents that without also shrinking the output files.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionNum"] = str(
            num_tasks
        )
    return default_settings(spark, defaults | overrides, overriding=overrides)


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _set_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys

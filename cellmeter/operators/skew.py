"""Hot key detection and join strategies for skewed data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.session import (
    broadcast_limit,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from cellmeter.workspace import materialize

# Maximum build-side size per task in a shuffle hash join, since the hash table cannot spill.
_MAX_HASH_BUILD_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def max_hot_keys(spark: SparkSession) -> int:
    """Return the maximum number of hot keys, N, where a hot key has at least 1/N of the rows.

    The threshold is an eighth of an average shuffle partition, with N capped to keep sketches small.
    """
    return min(8 * get_shuffle_partitions(spark), 16_384)


def find_hot_key_hashes(df: DataFrame, *hashes: Column) -> list[list[int]]:
    """Return the hot values of each hashed key column, using a single pass over `df`.

    Each task builds a fixed-size frequent-items sketch, and only the sketched items are shuffled.
    The output only affects how work is distributed, never query results.
    """
    max_keys = max_hot_keys(df.sparkSession)
    keys = [f"key_{i}" for i in range(len(hashes))]
    sketches = [
        F.expr(f"approx_top_k({key}, {max_keys}, {4 * max_keys})") for key in keys
    ]
    # Include the total row count as an extra item, so the top-ranked count is the total.
    total_count = F.expr("array(named_struct('item', 0L, 'count', count(*)))")
    top_items = (
        df.select(F.spark_partition_id(), *hashes)
        .toDF("task", *keys)
        .groupBy("task")
        .agg(F.array(*sketches, total_count).alias("sketches"))
        .select(F.posexplode("sketches").alias("key", "items"))
        .select("key", F.inline("items"))
        .groupBy("key", "item")
        .agg(F.sum("count").alias("rows"))
        .orderBy(F.desc("rows"))
        .take(1 + len(hashes) * max_keys)
    )
    hot_items = [row for row in top_items if row.rows * max_keys >= top_items[0].rows]
    return [[row.item for row in hot_items if row.key == i] for i in range(len(hashes))]


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `facts` to `dimension` on `key`, mitigating key skew.

    Broadcasts the dimension if it is within the broadcast limit, and salts hot keys otherwise.
    Hot keys are detected in `facts` unless `typical` is given: a table with a similar key
    distribution that is cheaper to scan.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    (hot_hashes,) = find_hot_key_hashes(
        facts if typical is None else typical, F.xxhash64(key)
    )
    return salted_join(facts, dimension, key, hot_hashes, how)


def adaptive_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `skew_aware_join` when `facts` is too expensive to scan for hot keys.

    Adaptive query execution splits skewed join partitions, but only if both sides come directly
    from a shuffle. A dimension over the broadcast limit is therefore materialized first.
    """
    lookup_df = (
        dimension if fits_broadcast(dimension) else materialize(dimension, "dimension")
    )
    return lookup_join(facts, lookup_df, key, how)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left hash join with `dimension` as the build side.

    `facts` is streamed, so its hot keys need no extra memory. Falls back to a sort-merge join if
    the dimension's estimated size per shuffle partition is too large.
    """
    partition_bytes = estimate_size_bytes(dimension) // get_shuffle_partitions(
        dimension.sparkSession
    )
    if fits_broadcast(dimension) or partition_bytes > _MAX_HASH_BUILD_BYTES:
        return facts.join(dimension, key, how)
    return facts.join(dimension.hint("shuffle_hash"), key, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_hashes: list[int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread them across shuffle partitions.

    `hot_hashes` holds the `xxhash64` of each hot key. Only the dimension rows for those keys are
    replicated for every salt value.
    """
    if not hot_hashes:
        return facts.join(dimension, key, how)
    is_hot = F.xxhash64(key).isin(hot_hashes)
    num_salts = get_shuffle_partitions(facts.sparkSession)
    # Salts are deterministic across task retries; the partition id also spreads duplicate rows.
    salt = F.pmod(F.hash(*facts.columns, F.spark_partition_id()), F.lit(num_salts))
    salted_facts = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")

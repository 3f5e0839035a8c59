"""Staging table helpers for multi-pass operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.skew import max_hot_keys, salted_join
from cellmeter.session import default_settings
from cellmeter.workspace import materialize


def stage_table(df: DataFrame, stage_name: str) -> DataFrame:
    """Materialize `df` to shared scratch storage and let Spark clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(df.sparkSession, cleanup_conf):
        return materialize(df, stage_name)


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of `column` over all rows, or 0 if `df` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def filter_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once, with the count in `occurrences`.

    Counts are partially aggregated before the shuffle. They also identify the hot keys (at most
    `max_hot_keys`), which are salted in the join.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("occurrences"))
    duplicate_keys = stage_table(
        key_counts.filter(F.col("occurrences") > 1), "repeated"
    )
    hot_key_limit = max_hot_keys(df.sparkSession)
    hot_keys = duplicate_keys.filter(
        F.col("occurrences") * hot_key_limit
        >= total(duplicate_keys, F.col("occurrences"))
    )
    hot_key_hashes = [row[0] for row in hot_keys.select(F.xxhash64(key)).collect()]
    return salted_join(df, duplicate_keys, key, hot_key_hashes)

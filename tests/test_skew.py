"""Test that joins stay correct and balanced when one hot key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from cellmeter.operators.skew import skew_aware_join, find_hot_key_hashes
from tests.support import assert_same_rows, get_physical_plan

NUM_ROWS = 9000


def create_skewed_fact_df(spark, hot_key):
    """Create fact rows of which a third are duplicates with `hot_key`; other keys are unique."""
    is_duplicate = F.col("id") % 3 == 0
    return spark.range(NUM_ROWS, numPartitions=32).select(
        F.when(is_duplicate, hot_key).otherwise(F.col("id")).alias("key"),
        F.when(~is_duplicate, F.col("id")).alias("fact"),
    )


def create_dimension_df(spark):
    """Create a dimension table with two rows per key for the lower half of the key range."""
    return spark.range(NUM_ROWS).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("row")
    )


def test_detects_hot_keys_for_each_expression_in_one_pass(spark):
    id_col = F.col("id")
    key_exprs = [F.when(id_col % 3 == 0, -1).otherwise(id_col), id_col, id_col % 2]
    hot_keys = find_hot_key_hashes(spark.range(100_000), *key_exprs)
    assert list(map(sorted, hot_keys)) == [[-1], [], [0, 1]]


def test_empty_table_has_no_hot_keys(spark):
    assert find_hot_key_hashes(spark.range(0), F.col("id")) == [[]]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_matches_unsalted_join(spark, hot_key, how):
    fact_df = create_skewed_fact_df(spark, hot_key)
    joined_df = skew_aware_join(fact_df, create_dimension_df(spark), "key", how)
    assert_same_rows(joined_df, fact_df.join(create_dimension_df(spark), "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.usefixtures("no_broadcast")
def test_salting_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = skew_aware_join(
        create_skewed_fact_df(spark, hot_key), create_dimension_df(spark), "key", "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_dimension_is_broadcast_only_within_threshold(spark, configure):
    def is_broadcast(threshold):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        joined_df = skew_aware_join(
            create_skewed_fact_df(spark, 0), create_dimension_df(spark), "key"
        )
        return "BroadcastHashJoin" in get_physical_plan(joined_df)

    assert is_broadcast("1m")
    assert not is_broadcast("1k")

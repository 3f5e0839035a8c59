"""Tests that jobs minimize shuffles and scale their task count with input size.

All events and users are synthetic.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmeter import session, tables
from cellmeter.functions.clock import as_utc
from cellmeter.jobs.corrections import rebuild_totals
from cellmeter.jobs.erasure import erase_users
from cellmeter.jobs.publish import publish_tables
from cellmeter.jobs.retention import apply_retention, read_all_tiers, retain_events
from cellmeter.operators.accounts import enrich_with_users
from cellmeter.operators.activity import sessionize, build_usage_cube
from cellmeter.operators.totals import compute_all_hourly_totals, compute_traffic_totals
from cellmeter.schemas import USER_UPDATE_SCHEMA
from cellmeter.store import Overwrite
from tests.support import assert_same_rows, at, create_df, get_physical_plan
from tests.test_scans import capture_spark_events

NUM_EVENTS = 24_000


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    """Two hours of skewed events in 48 files: a third from one gateway, the rest from 100 devices."""
    row_id = F.col("id")
    path = str(tmp_path_factory.mktemp("events") / "archive")
    spark.range(NUM_EVENTS, numPartitions=48).select(
        F.timestamp_millis(row_id * 300).alias("timestamp"),
        F.when(row_id % 3 == 0, "gateway")
        .otherwise((row_id % 100).cast("string"))
        .alias("id"),
        (row_id % 23).cast("string").alias("antenna_id"),
        row_id.alias("bytes"),
        (row_id % 19).cast("string").alias("app"),
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def users(spark):
    user_id = F.when(F.col("id") == 0, "gateway").otherwise(F.col("id").cast("string"))
    return spark.range(90).select(
        user_id.alias("id"),
        user_id.alias("name"),
        user_id.alias("email"),
        F.col("id").alias("quota"),
    )


@pytest.fixture
def large_input(monkeypatch, configure, events):
    """Simulate an input sized for 24 tasks in a session configured to use a single partition."""
    size_bytes = session.estimate_size_bytes(events)
    monkeypatch.setattr(session, "_SMALL_SHARE", size_bytes // 24, raising=False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.sql.files.minPartitionNum", "1")
    configure("spark.sql.shuffle.partitions", "1")


def collect_task_metrics(spark, log_dir, action) -> list[dict]:
    return [
        e["Task Metrics"]
        for e in capture_spark_events(spark, log_dir, action)
        if "Task Metrics" in e
    ]


def count_shuffled_rows(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def get_max_rows_read(tasks: list[dict]) -> int:
    return max(
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
    )


@pytest.mark.parametrize("gigabytes", [1, 10, 100])
def test_task_count_scales_with_input_size(monkeypatch, events, gigabytes):
    monkeypatch.setattr(session, "input_bytes", lambda _df: gigabytes * 2**30)
    assert gigabytes * 2**30 / session.estimate_task_count(events) <= 16 * 2**20


@pytest.mark.usefixtures("no_broadcast")
def test_hourly_totals_shuffle_events_once(spark, configure, tmp_path, events, users):
    shuffle_join_df = compute_all_hourly_totals(events, users)
    assert (
        count_shuffled_rows(
            collect_task_metrics(spark, tmp_path, shuffle_join_df.collect)
        )
        < 1.1 * NUM_EVENTS
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert_same_rows(shuffle_join_df, compute_all_hourly_totals(events, users))


def test_published_file_dictionary_encodes_high_cardinality_ids(
    spark, configure, store, tmp_path
):
    configure("spark.sql.shuffle.partitions", "1")
    num_ids = 20_000
    totals_df = spark.range(4 * num_ids).select(
        F.timestamp_seconds(F.floor(F.col("id") / num_ids) * 30).alias("timestamp"),
        F.sha2((F.col("id") % num_ids).cast("string"), 256).alias("id"),
        F.explode(F.array(F.col("id"), -F.col("id"))).alias("value"),
        F.lit("user_bytes_total").alias("type"),
    )
    store.commit(Overwrite(tables.LIVE_TOTALS, totals_df))
    path = publish_tables(store, [tables.LIVE_TOTALS], str(tmp_path / "out"))["bytes"]
    (file,) = pq.ParquetDataset(path).files
    assert (
        pq.read_metadata(file).row_group(0).column(1).total_compressed_size
        < 2 * 64 * num_ids
    )


@pytest.mark.usefixtures("no_broadcast")
def test_join_with_large_user_table_avoids_sort(events, users):
    enriched_df = enrich_with_users(events, users)
    assert "Sort" not in get_physical_plan(enriched_df)
    assert_same_rows(enriched_df, events.join(users, "id").select(*enriched_df.columns))


@pytest.mark.usefixtures("large_input")
def test_rebuild_totals_limits_task_size(spark, store, tmp_path, events):
    tasks = collect_task_metrics(spark, tmp_path, lambda: rebuild_totals(store, events))
    assert get_max_rows_read(tasks) < NUM_EVENTS / 3
    assert_same_rows(store.read(tables.LIVE_TOTALS), compute_traffic_totals(events))


@pytest.mark.usefixtures("large_input")
def test_large_advisory_size_does_not_coalesce_aggregation_partitions(
    spark, configure, store, tmp_path, events
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    tasks = collect_task_metrics(spark, tmp_path, lambda: rebuild_totals(store, events))
    agg_tasks = [
        t
        for t in tasks
        if count_shuffled_rows([t]) and not t["Input Metrics"]["Records Read"]
    ]
    assert (
        max(count_shuffled_rows([task]) for task in agg_tasks)
        < count_shuffled_rows(agg_tasks) / 16
    )
    assert_same_rows(store.read(tables.LIVE_TOTALS), compute_traffic_totals(events))


@pytest.mark.usefixtures("large_input")
def test_rebuild_totals_temporarily_reduces_input_split_size(
    spark, configure, any_store, tmp_path, events
):
    configure("spark.sql.files.maxPartitionBytes", "128m")
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: rebuild_totals(any_store, events)
    )
    assert max(task["Input Metrics"]["Records Read"] for task in tasks) < NUM_EVENTS / 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
    assert_same_rows(any_store.read(tables.LIVE_TOTALS), compute_traffic_totals(events))


def test_limit_task_size_keeps_stricter_config_and_restores_it_on_error(
    spark, configure, events
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    num_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configure(split_size_key, "1k")
    configure(num_partitions_key, "5000")
    with pytest.raises(OSError), session.limit_task_size(
        events
    ), session.limit_task_size(events):
        assert (spark.conf.get(split_size_key), spark.conf.get(num_partitions_key)) == (
            "1024",
            "5000",
        )
        raise OSError
    assert (spark.conf.get(split_size_key), spark.conf.get(num_partitions_key)) == (
        "1k",
        "5000",
    )


@pytest.mark.usefixtures("large_input")
def test_retain_events_limits_task_size(spark, store, tmp_path, events):
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: retain_events(store, events, "first")
    )
    assert get_max_rows_read(tasks) < NUM_EVENTS / 4
    apply_retention(store, at("00:00"))
    assert_same_rows(
        read_all_tiers(store).groupBy("tier").sum("events"), [("summary", NUM_EVENTS)]
    )


def test_retain_events_avoids_sort_on_write(spark, store, tmp_path, events):
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: retain_events(store, events, "first")
    )
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert max(task["Peak On Heap Execution Memory"] for task in write_tasks) == 0
    assert_same_rows(store.read(tables.RAW_TIER).select(*events.columns), events)


def test_single_task_writes_one_file_per_small_hourly_partition(spark, store, events):
    num_hours = 40
    multi_hour_df = events.withColumn(
        "timestamp", F.timestamp_seconds(F.col("bytes") % num_hours * 3600)
    )
    sparse_df = multi_hour_df.filter(F.col("bytes") % 101 == 0)
    retain_events(store, sparse_df, "first")
    assert len(store.read(tables.RAW_TIER).inputFiles()) == num_hours
    assert_same_rows(store.read(tables.RAW_TIER).select(*events.columns), sparse_df)


@pytest.mark.usefixtures("large_input")
def test_rollup_of_single_expired_hour_limits_task_size(spark, store, tmp_path, events):
    retain_events(store, events, "first")
    cutoff = as_utc("1970-01-01T01:00")
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: apply_retention(store, cutoff)
    )
    # Exclude the scan for expired hours: it also reads the events, but shuffles at most one row per task.
    assert (
        get_max_rows_read([task for task in tasks if count_shuffled_rows([task]) > 1])
        < NUM_EVENTS / 4
    )
    counts_df = read_all_tiers(store).groupBy("tier").sum("events")
    assert_same_rows(
        counts_df, [("summary", NUM_EVENTS // 2), ("raw", NUM_EVENTS // 2)]
    )


@pytest.mark.usefixtures("large_input")
def test_build_usage_cube_limits_task_size(spark, tmp_path, events):
    cube_df = build_usage_cube(events)
    tasks = collect_task_metrics(spark, tmp_path, cube_df.collect)
    assert (
        get_max_rows_read([task for task in tasks if task["Peak Execution Memory"]])
        < NUM_EVENTS / 4
    )
    grand_total = (7, None, None, None, NUM_EVENTS, 101, sum(range(NUM_EVENTS)))
    assert_same_rows(cube_df.filter("level = 7"), [grand_total])


def test_sessionize_shuffles_events_once_and_writes_no_files(spark, tmp_path, events):
    tasks = collect_task_metrics(spark, tmp_path, lambda: sessionize(events).collect())
    assert count_shuffled_rows(tasks) < 1.2 * NUM_EVENTS
    assert not any(task["Output Metrics"]["Records Written"] for task in tasks)
    gateway_df = (
        sessionize(events).filter("id = 'gateway'").drop("started_at", "ended_at")
    )
    assert_same_rows(
        gateway_df, [("gateway", NUM_EVENTS // 3, sum(range(0, NUM_EVENTS, 3)), 23, 19)]
    )


@pytest.mark.usefixtures("large_input")
def test_erase_users_limits_task_size(spark, tmp_path, events, users):
    output_dir = str(tmp_path / "erased")
    updates_df = create_df(
        spark, [("gateway", None, None, None, 1, at("10:00"), True)], USER_UPDATE_SCHEMA
    )
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: erase_users(events, users, updates_df, output_dir)
    )
    assert max(count_shuffled_rows([task]) for task in tasks) < NUM_EVENTS / 4
    counts_df = spark.read.parquet(f"{output_dir}/archive").groupBy("erased").count()
    assert_same_rows(counts_df, [(False, 2 * NUM_EVENTS // 3), (True, NUM_EVENTS // 3)])

"""Tests for the common table store contract and backend-specific behavior."""

import time
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cellmeter.functions.clock import epoch_hour
from cellmeter.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from cellmeter.store import (
    Append,
    JdbcStore,
    Overwrite,
    ReplacePeriods,
    SchemaMismatch,
    Table,
    Upsert,
)
from tests.support import assert_same_rows, at, create_df, get_physical_plan

TIMED_TABLE = Table(
    "timed", build_schema(timestamp=TIMESTAMP, value=BIGINT), "timestamp"
)
COUNTS_TABLE = Table("counts", build_schema(key=STRING, value=BIGINT))
OTHER_COUNTS_TABLE = COUNTS_TABLE.named("other_counts")


@pytest.fixture
def counts(spark):
    return lambda *rows: create_df(spark, rows, COUNTS_TABLE.schema).coalesce(2)


@pytest.fixture
def timed(spark):
    """Return a factory that builds a DataFrame from (time of day, value) tuples."""
    return lambda *rows: create_df(
        spark, [(t and at(t), value) for t, value in rows], TIMED_TABLE.schema
    )


def inject_write_failure(df):
    return df.withColumn("value", F.raise_error("the disk is full").cast("bigint"))


def test_round_trip_preserves_values(spark, any_store):
    table = Table(
        "samples", build_schema(text=STRING, number=BIGINT, timestamp=TIMESTAMP)
    )
    rows = [
        ("", 2**63 - 1, at("10:00:00.000001")),
        (" Zoë's \U0001f4f1 ", -(2**63), at("00:00", -20_000)),
        ("x" * 40_000, 0, None),
        (None, None, None),
        (None, None, None),
    ]
    any_store.commit(Append(table, create_df(spark, rows, table.schema)))
    assert_same_rows(any_store.read(table), rows)


def test_create_table_is_idempotent(any_store, counts):
    any_store.create(COUNTS_TABLE)
    assert any_store.read(COUNTS_TABLE).isEmpty()
    any_store.commit(Append(COUNTS_TABLE, counts(("a", 1)).select("value", "key")))
    any_store.create(COUNTS_TABLE)
    assert_same_rows(any_store.read(COUNTS_TABLE), [("a", 1)])


def test_rejects_schema_mismatch(any_store, counts):
    any_store.create(COUNTS_TABLE)
    df = counts(("a", 1))
    for invalid_df in (
        df.drop("key"),
        df.withColumn("more", F.lit(1)),
        df.toDF("value", "key"),
    ):
        with pytest.raises(SchemaMismatch):
            any_store.commit(Append(COUNTS_TABLE, invalid_df))
        with pytest.raises(SchemaMismatch):
            any_store.commit(
                Append(Table(COUNTS_TABLE.name, invalid_df.schema), invalid_df)
            )


def test_overwrite_replaces_all_rows(any_store, counts):
    any_store.commit(Append(COUNTS_TABLE, counts(("a", 1))))
    any_store.commit(Overwrite(COUNTS_TABLE, counts(("b", 2))))
    any_store.commit(Append(COUNTS_TABLE, counts(("b", 2))))
    assert_same_rows(any_store.read(COUNTS_TABLE), [("b", 2), ("b", 2)])


def test_upsert_replaces_only_matching_keys_and_deletes_keys_in_scope(
    any_store, counts
):
    any_store.commit(
        Append(COUNTS_TABLE, counts(("a", 1), ("a", 2), (None, 3), ("", 4), ("A", 5)))
    )
    any_store.commit(
        Upsert(COUNTS_TABLE, counts(("a", 6), (None, 7), ("new", 8)), by=["key"])
    )
    any_store.commit(Upsert(COUNTS_TABLE, counts(), by=["key"], scope=counts(("", 0))))
    assert_same_rows(
        any_store.read(COUNTS_TABLE), [("a", 6), (None, 7), ("A", 5), ("new", 8)]
    )


def test_labelled_commit_is_idempotent(any_store, counts):
    results = [
        any_store.commit(Append(COUNTS_TABLE, counts(("a", n))), label="job-1")
        for n in (1, 2)
    ]
    assert results == [True, False]
    assert_same_rows(any_store.read(COUNTS_TABLE), [("a", 1)])


def test_failed_commit_leaves_tables_unchanged_and_can_be_retried(any_store, counts):
    any_store.commit(Append(COUNTS_TABLE, counts(("old", 1))))
    new_df = counts(("new", 2))
    with pytest.raises(Exception, match="the disk is full"):
        any_store.commit(
            Overwrite(COUNTS_TABLE, new_df),
            Append(OTHER_COUNTS_TABLE, inject_write_failure(new_df)),
            label="job-1",
        )
    assert_same_rows(
        any_store.read(COUNTS_TABLE).union(any_store.read(OTHER_COUNTS_TABLE)),
        [("old", 1)],
    )

    assert any_store.commit(
        Overwrite(COUNTS_TABLE, new_df),
        Append(OTHER_COUNTS_TABLE, new_df),
        label="job-1",
    )
    assert_same_rows(
        any_store.read(COUNTS_TABLE).union(any_store.read(OTHER_COUNTS_TABLE)),
        [("new", 2)] * 2,
    )


def test_rejects_sql_injection_and_path_traversal_in_names_and_labels(store, counts):
    for unsafe_name in ("../up", "a; DROP TABLE b", "it's"):
        with pytest.raises(ValueError):
            COUNTS_TABLE.named(unsafe_name)
        with pytest.raises(ValueError):
            store.commit(Append(COUNTS_TABLE, counts()), label=unsafe_name)


def test_parquet_read_has_snapshot_isolation(store, counts):
    store.commit(Append(COUNTS_TABLE, counts(("old", 1))))
    snapshot_df = store.read(COUNTS_TABLE)
    store.commit(Overwrite(COUNTS_TABLE, counts(("new", 2))))
    assert_same_rows(snapshot_df, [("old", 1)])


def test_hourly_partitions_are_appended_replaced_and_cleared_independently(
    any_store, timed
):
    any_store.commit(
        Overwrite(
            TIMED_TABLE, timed(("09:00", 1), ("10:00", 2), ("11:00", 3), (None, 4))
        )
    )
    any_store.commit(
        Append(TIMED_TABLE, timed(("09:30", 5), ("09:45", 6), ("10:00", 7)))
    )
    replaced_hours = [epoch_hour(at("10:00")), epoch_hour(at("11:00"))]
    any_store.commit(ReplacePeriods(TIMED_TABLE, timed(("10:00", 8)), replaced_hours))
    any_store.commit(Upsert(TIMED_TABLE, timed(("09:45", 9)), by=["timestamp"]))
    assert_same_rows(any_store.read(TIMED_TABLE).select("value"), zip([1, 4, 5, 8, 9]))
    for hour, values in {"09:10": [1, 5, 9], "10:00": [8], "11:00": []}.items():
        assert_same_rows(
            any_store.read_hour(TIMED_TABLE, at(hour)).select("value"), zip(values)
        )
    assert_same_rows(any_store.read_hours(TIMED_TABLE, [None]), [(None, 4)])


def test_upsert_rewrites_only_affected_partitions_without_merge_on_read(store, timed):
    store.commit(Append(TIMED_TABLE, timed(("09:00", 1), ("10:00", 2))))
    unaffected_files = store.read_hour(TIMED_TABLE, at("09:00")).inputFiles()
    store.commit(Upsert(TIMED_TABLE, timed(("10:00", 3)), by=["timestamp"]))
    assert store.read_hour(TIMED_TABLE, at("09:00")).inputFiles() == unaffected_files
    assert "Join" not in get_physical_plan(store.read(TIMED_TABLE))


def test_read_hour_path_lookups_do_not_grow_with_commit_history(
    monkeypatch, store, timed
):
    def capture_resolve_calls():
        resolve_spy = Mock(wraps=store._root._resolve)
        with monkeypatch.context() as patch:
            patch.setattr(store._root, "_resolve", resolve_spy)
            assert_same_rows(
                store.read_hour(TIMED_TABLE, at("00:00")), [(at("00:00"), 0)]
            )
        return resolve_spy.call_args_list

    store.commit(Append(TIMED_TABLE, timed(("00:00", 0))))
    baseline_calls = capture_resolve_calls()
    for hour in range(1, 12):
        store.commit(Append(TIMED_TABLE, timed((f"{hour:02}:00", hour))))
    assert capture_resolve_calls() == baseline_calls
    assert store.read(TIMED_TABLE).count() == 12


def test_commit_is_visible_when_clock_moves_backwards(monkeypatch, store, counts):
    store.commit(Overwrite(COUNTS_TABLE, counts(("old", 1))))
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    store.commit(Overwrite(COUNTS_TABLE, counts(("new", 2))))
    assert_same_rows(store.read(COUNTS_TABLE), [("new", 2)])


def test_jdbc_upsert_matches_string_keys_exactly_and_rejects_oversized_keys(
    spark, jdbc_url, counts
):
    store = JdbcStore(spark, jdbc_url)
    max_length_key = "x" * 32_672
    store.commit(Append(COUNTS_TABLE, counts(("a ", 1), (max_length_key + "y", 2))))
    store.commit(
        Upsert(COUNTS_TABLE, counts(("a", 3), (max_length_key, 4)), by=["key"])
    )
    with pytest.raises(ValueError, match="cannot compare"):
        store.commit(
            Upsert(COUNTS_TABLE, counts((max_length_key + "z", 5)), by=["key"])
        )
    assert_same_rows(store.read(COUNTS_TABLE).select("value"), zip([1, 2, 3, 4]))


def test_jdbc_partitioned_read_returns_all_rows(spark, jdbc_url):
    store = JdbcStore(spark, jdbc_url, read_tasks=4)
    table = Table("ids", build_schema(id=STRING))
    rows = [(text,) for text in (None, "", "3fff", "4000", "8000-1", "C0", "ffff", "é")]
    store.commit(Append(table, create_df(spark, rows, table.schema)))
    assert store.read(table).select(F.spark_partition_id()).distinct().count() == 4
    assert_same_rows(store.read(table), rows)
    assert_same_rows(store.read(table).filter(F.col("id") == "C0"), [("C0",)])

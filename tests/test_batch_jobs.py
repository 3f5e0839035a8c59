"""Tests that batch jobs are idempotent and resume after interruption. User data is synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.jobs.corrections import merge_messages, rebuild_totals
from cellmeter.jobs.hourly import HourlyJob
from cellmeter.jobs.summaries import store_model_errors, store_status_percentages
from cellmeter.jobs.users import merge_user_updates, provision
from cellmeter.operators.totals import compute_hourly_totals
from cellmeter.schemas import (
    ANTENNA_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    USER_SCHEMA,
    USER_UPDATE_SCHEMA,
)
from cellmeter.store import Overwrite
from tests.support import assert_same_rows, at, create_df, make_payload, write_rows

EVENTS = [
    (at("13:10"), "d1", "a1", 20, "web"),
    (at("14:00"), "d1", "a1", 30, "web"),
    (at("14:59"), "d1", None, 5, "web"),
    (at("15:00"), "unknown", "a1", 40, "web"),
]
USERS = [("d1", "Ana", "ana@example.com", 10)]
EXPECTED_SUMMARY = [
    (at("13:00"), 1, 1, 1, 1, 1, 20),
    (at("14:00"), 2, 2, 1, 1, 1, 35),
    (at("15:00"), 1, 0, 0, 0, 0, None),
]


@pytest.fixture
def archive(tmp_path):
    write_rows(tmp_path / "archive" / "first.parquet", EVENTS, EVENT_SCHEMA)
    return tmp_path / "archive"


@pytest.fixture
def users(spark):
    return create_df(spark, USERS, USER_SCHEMA)


def test_hourly_run_writes_totals_usage_and_exceeded_quotas(any_store, archive, users):
    job = HourlyJob(
        any_store, str(archive), exceeded=tables.EXCEEDED_QUOTAS.named("over_quota")
    )
    job.run("2022-12-08T14:25Z", users)
    hour = at("14:00")
    assert_same_rows(
        any_store.read(job.totals),
        [
            (hour, "a1", 30, "antenna_bytes_total"),
            (hour, None, 5, "antenna_bytes_total"),
            (hour, "web", 35, "app_bytes_total"),
        ],
    )
    expected_usage = ("ana@example.com", 35, 10, hour)
    assert_same_rows(any_store.read(job.usage), [expected_usage])
    assert_same_rows(any_store.read(job.exceeded), [(*expected_usage, "has_exceeded")])


def test_rerun_overwrites_hour_even_when_result_is_empty(
    spark, any_store, archive, users
):
    job = HourlyJob(any_store, str(archive))
    job.run(at("13:00"), users)
    job.run(at("14:00"), users)
    job.run(
        at("14:00"),
        create_df(spark, [("d1", "Ana", "ana@example.com", 35)], USER_SCHEMA),
    )
    assert_same_rows(
        job.summary(), [EXPECTED_SUMMARY[0], (at("14:00"), 2, 2, 1, 1, 0, 35)]
    )


def test_resumed_backfill_processes_only_missing_hours(
    monkeypatch, store, archive, users
):
    job = HourlyJob(store, str(archive))
    original_commit = store.commit

    def commit_then_interrupt(*changes):
        original_commit(*changes)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "commit", commit_then_interrupt)
        job.backfill(users, events_per_commit=1)
    assert_same_rows(job.summary(), EXPECTED_SUMMARY[:1])

    assert job.backfill(users, events_per_commit=1) == 2
    assert job.backfill(users, events_per_commit=1) == 0
    assert_same_rows(job.summary(), EXPECTED_SUMMARY)


def test_backfill_reprocesses_hours_with_late_events(store, archive, users):
    job = HourlyJob(store, str(archive))
    job.backfill(users)
    late_events = [(at(time), "d1", "a1", 1, "web") for time in ("13:30", "15:30")]
    write_rows(archive / "late.parquet", late_events, EVENT_SCHEMA)
    assert job.backfill(users) == 1
    reprocessed_rows = [
        (at("13:00"), 2, 1, 1, 1, 1, 21),
        (at("15:00"), 2, 1, 1, 1, 0, 1),
    ]
    assert_same_rows(job.summary(), [*reprocessed_rows, EXPECTED_SUMMARY[1]])


def test_backfill_handles_min_and_max_dates(store, archive, users):
    hours = [datetime(1, 1, 1, tzinfo=UTC), datetime(9999, 12, 31, 23, tzinfo=UTC)]
    write_rows(
        archive / "wrong.parquet",
        [(hour, "d1", "a1", 1, "web") for hour in hours],
        EVENT_SCHEMA,
    )
    job = HourlyJob(store, str(archive))
    job.backfill(users)
    assert_same_rows(
        job.summary(), EXPECTED_SUMMARY + [(hour, 1, 1, 1, 1, 0, 1) for hour in hours]
    )


def test_overlapping_message_merges_match_full_recomputation(spark, any_store, users):
    late_events = [
        (at(f"{13 + n % 4}:30"), "d1", f"a{n % 2}", 2**n, None) for n in range(6)
    ]
    offsets = [0, 1, 63, 64, 127, 2**40]
    messages = [
        (0, offset, at("18:00"), make_payload(*event))
        for offset, event in zip(offsets, late_events, strict=True)
    ]
    totals_df = compute_hourly_totals(create_df(spark, EVENTS, EVENT_SCHEMA), users)
    any_store.commit(Overwrite(tables.HOURLY_TOTALS, totals_df))
    for batch in (messages[::2], messages):
        merge_messages(
            any_store, create_df(spark, batch, MESSAGE_SCHEMA), users, at("14:00")
        )
    recomputed_df = compute_hourly_totals(
        create_df(spark, EVENTS + late_events, EVENT_SCHEMA), users
    )
    assert_same_rows(any_store.read(tables.HOURLY_TOTALS), recomputed_df)
    corrections_df = any_store.read(tables.CORRECTIONS).drop("type")
    assert_same_rows(
        corrections_df, [(at("13:00"), "a0", None, 17), (at("13:00"), None, None, 17)]
    )


def test_merged_messages_are_counted_once_after_rerun_and_archiving(
    spark, store, archive, users
):
    job = HourlyJob(store, str(archive))
    late_event = (at("15:30"), "d1", "a1", 11, "web")

    def assert_counted_once(archived_events):
        summary_df = job.summary().filter(F.col("timestamp") == at("15:00"))
        assert_same_rows(summary_df, [(at("15:00"), archived_events, 1, 1, 1, 1, 11)])
        assert_same_rows(
            store.read_hour(job.exceeded, at("15:00")).select("usage"), [(11,)]
        )

    job.run(at("15:00"), users)
    merge_messages(
        store,
        create_df(
            spark, [(0, 0, late_event[0], make_payload(*late_event))], MESSAGE_SCHEMA
        ),
        users,
        late_event[0],
    )
    assert_counted_once(archived_events=1)
    job.run(at("15:00"), users)
    assert_counted_once(archived_events=1)
    write_rows(archive / "late.parquet", [late_event], EVENT_SCHEMA)
    job.rebuild(users)
    assert_counted_once(archived_events=2)


def test_provisioning_is_idempotent_and_preserves_results(spark, any_store, users):
    provision(any_store, users)
    rebuild_totals(any_store, create_df(spark, EVENTS, EVENT_SCHEMA))
    rebuild_totals(any_store, create_df(spark, EVENTS[:1], EVENT_SCHEMA))
    provision(any_store, users)
    assert_same_rows(any_store.read(tables.USERS), USERS)
    assert any_store.read(tables.LIVE_TOTALS).count() == 3
    assert any_store.read(tables.EXCEEDED_QUOTAS).isEmpty()


def test_merging_user_updates_is_idempotent(spark, any_store):
    unchanged_users = [
        (None, "No id", None, 1),
        ("same", "Bo", None, 2),
        ("same", "Bo", None, 2),
    ]
    affected_users = [
        ("twice", "Cy", None, 3),
        ("twice", "Cy", None, 4),
        ("gone", "Di", None, 5),
    ]
    updates = [
        ("twice", "Overruled", None, 6, 9, at("10:00"), False),
        ("twice", None, None, 7, 1, at("11:00"), False),
        ("gone", "Di", None, 5, 2, at("10:00"), True),
        ("back", "Ed", None, 8, 3, at("10:00"), True),
        ("back", "Ed", None, 8, 4, at("10:00"), False),
        (None, "Ignored", None, 9, 5, at("10:00"), True),
    ]
    provision(
        any_store, create_df(spark, unchanged_users + affected_users, USER_SCHEMA)
    )
    merge_user_updates(any_store, create_df(spark, updates, USER_UPDATE_SCHEMA))
    merge_user_updates(
        any_store, create_df(spark, updates[::-1] * 2, USER_UPDATE_SCHEMA)
    )
    upserted_users = [("twice", None, None, 7), ("back", "Ed", None, 8)]
    assert_same_rows(any_store.read(tables.USERS), unchanged_users + upserted_users)


def test_status_summary_overwrites_only_hours_with_readings(spark, store):
    first_batch = [(at("10:00"), "a1", "status", 1), (at("11:00"), "a1", "status", 1)]
    second_batch = [(at("11:00"), "a2", "status", value) for value in (0, 2, 2, 2, 9)]
    for readings in (first_batch, second_batch):
        store_status_percentages(store, create_df(spark, readings, READING_SCHEMA))
    expected = [
        (at("10:00"), "a1", 100.0, 0.0, 0.0),
        (at("11:00"), "a2", 0.0, 25.0, 75.0),
    ]
    assert_same_rows(store.read(tables.STATUS_PERCENT), expected)


def test_error_row_is_deleted_when_corrected_hour_has_no_errors(spark, store):
    antennas_df = create_df(spark, [("a1", "m1", "1.0", None)], ANTENNA_SCHEMA)
    for statuses in ([("10:00", 2), ("11:00", 2)], [("11:00", 1)]):
        readings = [(at(time), "a1", "status", value) for time, value in statuses]
        store_model_errors(
            store, create_df(spark, readings, READING_SCHEMA), antennas_df
        )
    assert_same_rows(store.read(tables.MODEL_ERRORS), [("m1", "1.0", 1, at("10:00"))])

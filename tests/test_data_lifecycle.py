"""Tests for billing, publishing, erasure and retention. User data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cellmeter import tables
from cellmeter.files import VersionedDataset, HadoopDirectory
from cellmeter.jobs import erasure
from cellmeter.jobs.billing import bill_months
from cellmeter.jobs.corrections import rebuild_totals
from cellmeter.jobs.publish import publish_tables
from cellmeter.jobs.retention import apply_retention, read_all_tiers, retain_events
from cellmeter.schemas import (
    EVENT_SCHEMA,
    TARIFF_SCHEMA,
    USER_SCHEMA,
    USER_UPDATE_SCHEMA,
)
from tests.support import assert_same_rows, at, create_df


def test_rebilling_resolves_unpriced_invoices_without_duplicates(spark, any_store):
    hourly_usage = [
        ("a", 13, 10, at("10:00")),
        ("a", 11, 10, at("11:00")),
        (None, 5, 20, at("10:00")),
    ]
    tariffs = [
        (1, at("00:00", -7), 10, 500, 300_000),
        (3, at("10:30"), 10, 900, 1_200_000),
        (2, at("10:30"), 10, 900, 0),
        (4, at("10:45"), 10, None, 0),
    ]
    usage_df = create_df(spark, hourly_usage, tables.HOURLY_USAGE.schema)
    month = date(2022, 12, 1)
    billed_invoice = ("a", 10, month, 4, 500, 2, 502, "billed")
    bill_months(any_store, usage_df, create_df(spark, tariffs * 2, TARIFF_SCHEMA))
    assert_same_rows(any_store.read(tables.INVOICES), [billed_invoice])
    unpriced_invoice = (None, 20, month, 0, None, 0, None, "unpriced")
    assert_same_rows(any_store.read(tables.UNPRICED_INVOICES), [unpriced_invoice])

    bill_months(
        any_store,
        usage_df,
        create_df(spark, [*tariffs, (5, at("00:00", -9), 20, 70, 0)], TARIFF_SCHEMA),
    )
    newly_priced_invoice = (None, 20, month, 0, 70, 0, 70, "billed")
    assert_same_rows(
        any_store.read(tables.INVOICES), [billed_invoice, newly_priced_invoice]
    )
    assert any_store.read(tables.UNPRICED_INVOICES).isEmpty()


def test_external_reader_sees_only_current_version_of_published_table(
    spark, any_store, tmp_path
):
    for size in (1, 2):
        rebuild_totals(
            any_store,
            create_df(spark, [(at("10:00"), "d", "a", size, "web")], EVENT_SCHEMA),
        )
        paths = publish_tables(any_store, [any_store.table("bytes")], f"{tmp_path}/out")
    (tmp_path / "out/bytes/v3").mkdir()
    assert paths == {
        "bytes": VersionedDataset(spark, f"{tmp_path}/out/bytes").current_path()
    }
    published_table = pq.read_table(paths["bytes"])
    assert published_table.column_names == tables.LIVE_TOTALS.schema.names
    assert published_table["value"].to_pylist() == [2, 2, 2]


@pytest.fixture
def people(spark):
    user_ids = ["Gone-É", " gONE-É ", "gone-é", "back", None]
    changes = [
        ("Gone-É", 1, True),
        ("back", 2, True),
        ("back", 3, False),
        (None, 4, True),
    ]
    updates = [
        (user_id, None, None, None, sequence_number, at("10:00"), is_deleted)
        for user_id, sequence_number, is_deleted in changes
    ]
    return (
        create_df(
            spark,
            [(at("09:00"), user_id, "a", 1, "web") for user_id in user_ids],
            EVENT_SCHEMA,
        ),
        create_df(
            spark, [(user_id, "Ana", None, 1) for user_id in user_ids], USER_SCHEMA
        ),
        create_df(spark, updates, USER_UPDATE_SCHEMA),
    )


def test_erasure_matches_normalized_ids_and_preserves_reactivated_users(
    people, tmp_path
):
    cleaned_df = erasure.erase_users(*people, str(tmp_path)).select("id", "erased")
    retained_ids = ["gone-é", "back", None]
    assert_same_rows(
        cleaned_df, [(None, True)] * 2 + [(user_id, False) for user_id in retained_ids]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "users", columns=["id"]), zip(retained_ids)
    )


def test_erasure_fails_if_output_contains_deleted_user(monkeypatch, people, tmp_path):
    monkeypatch.setattr(erasure, "write_by_hour", lambda _df, _path: people[0])
    with pytest.raises(erasure.IncompleteErasure):
        erasure.erase_users(*people, str(tmp_path))


def test_retention_preserves_totals_across_interrupted_repeated_and_mid_hour_runs(
    monkeypatch, spark, store
):
    bytes_by_time = {
        at("09:10"): 1,
        at("10:10"): 2,
        at("10:40"): None,
        at("11:00"): 8,
        None: 16,
    }
    events_df = create_df(
        spark,
        [(time, "d", "a", size, None) for time, size in bytes_by_time.items()],
        EVENT_SCHEMA,
    )
    for _ in range(2):
        retain_events(store, events_df, label="first")
        apply_retention(store, at("10:30"))

    def interrupt_before_ledger_write(
        folder, name, text, original_publish=HadoopDirectory.publish_text
    ):
        if name.startswith("ledger/"):
            raise InterruptedError
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "publish_text", interrupt_before_ledger_write)
        apply_retention(store, at("11:00"))
    apply_retention(store, at("11:00"))
    expected = [
        ("summary", at("09:00"), None, 1, 1),
        ("summary", at("10:00"), None, 2, 2),
    ]
    expected += [("raw", at("11:00"), "d", 8, 1), ("raw", None, "d", 16, 1)]
    assert_same_rows(read_all_tiers(store).drop("antenna_id", "app"), expected)

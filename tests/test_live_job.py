"""Test the live job with late events, restarts and crashes. Users and bad payloads are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.schemas import MESSAGE_SCHEMA, READING_SCHEMA, USER_SCHEMA
from cellmeter.sinks.tables import StreamTarget
from cellmeter.sources.streams import read_parquet_stream, subscribe
from cellmeter.streaming import antennas, live, running_totals
from cellmeter.streaming.runner import run_outputs, running_queries
from cellmeter.streaming.state import WatermarkPolicy
from tests.support import assert_same_rows, at, create_df, write_rows

LEAD_LIMITED_CLOCK = WatermarkPolicy(max_lead=2)


def make_event(time, num_bytes):
    return at(time), "d1", "a1", num_bytes, "web"


def read_antenna_totals(target):
    totals_df = target.store.read(tables.LIVE_TOTALS)
    return totals_df.filter(F.col("type") == "antenna_bytes_total").select(
        "timestamp", "value"
    )


def run_and_crash_before_checkpoint(monkeypatch, spark, store, outputs, commits=1):
    """Run the job and fail it after the store commit, before Spark checkpoints the batch."""
    original_commit, commit_results = store.commit, []

    def commit_and_crash(*changes, label):
        commit_results.append(original_commit(*changes, label=label))
        if len(commit_results) == commits:
            raise RuntimeError("power cut")
        return commit_results[-1]

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(store, "commit", commit_and_crash)
        run_outputs(spark, outputs)


def test_batch_replay_after_crash_is_idempotent(
    monkeypatch, spark, topic, any_store, target
):
    target = StreamTarget(target.root, any_store)
    topic.send(make_event("10:00:05", 1), make_event("10:00:45", 2))
    outputs = live.write_closed_totals(topic.events(), target)
    run_and_crash_before_checkpoint(monkeypatch, spark, any_store, outputs, commits=2)
    assert_same_rows(read_antenna_totals(target), [(at("10:00"), 1)])

    topic.send(make_event("10:00:50", 4), make_event("10:05", 8))
    run_outputs(spark, outputs)
    assert_same_rows(
        read_antenna_totals(target), [(at("10:00"), 1), (at("10:00:30"), 6)]
    )


def test_upserted_totals_count_replayed_batch_once(monkeypatch, spark, topic, target):
    topic.send(make_event("10:00:05", 1), make_event("12:00", 2))
    outputs = running_totals.upsert_device_totals(topic.events(), target)
    run_and_crash_before_checkpoint(monkeypatch, spark, target.store, outputs)
    topic.send(make_event("10:00:06", 4))
    run_outputs(spark, outputs)
    totals_df = target.store.read(tables.RUNNING_DEVICE_TOTALS).select(
        "timestamp", "value"
    )
    assert_same_rows(totals_df, [(at("10:00"), 5), (at("12:00"), 2)])


def test_batches_from_new_checkpoint_are_not_treated_as_replays(
    spark, topic, store, tmp_path
):
    topic.send(make_event("10:00", 1), make_event("10:05", 2))
    for root in ("old", "new"):
        target = StreamTarget(str(tmp_path / root), store)
        run_outputs(spark, live.write_closed_totals(topic.events(), target))
    assert_same_rows(read_antenna_totals(target), [(at("10:00"), 1)] * 2)


def test_failed_output_stops_all_queries_of_long_running_job(spark, topic, target):
    def fail_batch(_batch_df, _batch_id):
        raise RuntimeError("no database")

    topic.send(make_event("10:00", 1))
    failing_writer = target.writer(
        topic.events(), tables.LATE_EVENTS, "append", fail_batch
    )
    with pytest.raises(StreamingQueryException, match="no database"):
        run_outputs(
            spark,
            [*live.archive_all(topic.events(), target), failing_writer],
            every="1 second",
        )
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("idle_batches", "first_total", "late_sizes"),
    [(True, 1, [4, 8, 64]), (False, 5, [8, 64])],
)
def test_each_event_is_aggregated_or_routed_to_late_events(
    spark, configure, topic, target, idle_batches, first_total, late_sizes
):
    """A busy job never runs no-data micro-batches, so it drops late events one batch later."""
    configure("spark.sql.streaming.noDataMicroBatches.enabled", idle_batches)
    batches = [
        [make_event("10:00:05", 1), make_event("10:02", 2)],
        [make_event("10:00:06", 4)],
        [
            make_event("10:00:07", 8),
            make_event("10:01:45", 32),
            make_event("10:01:29.999", 64),
            b"",
        ],
    ]
    for batch in batches:
        topic.send(*batch)
        run_outputs(
            spark, live.write_closed_totals_and_late_events(topic.events(), target)
        )
    assert_same_rows(read_antenna_totals(target), [(at("10:00"), first_total)])
    assert_same_rows(
        target.store.read(tables.LATE_EVENTS).select("bytes"), zip(late_sizes)
    )


def test_pre_epoch_event_is_counted_until_its_window_closes(spark, topic, target):
    pre_epoch_event = (at("10:00", -20_000), "d1", "a1", 1, "web")
    for batch in (
        [pre_epoch_event, make_event("10:00", 2), make_event("10:05", 4)],
        [pre_epoch_event],
    ):
        topic.send(*batch)
        run_outputs(
            spark, live.write_closed_totals_and_late_events(topic.events(), target)
        )
    assert_same_rows(
        read_antenna_totals(target), [(pre_epoch_event[0], 1), (at("10:00"), 2)]
    )
    assert_same_rows(target.store.read(tables.LATE_EVENTS), [pre_epoch_event])


def test_max_lead_prevents_future_events_from_closing_windows(spark, topic, target):
    future_event = (at("10:00", 365), "d2", "a1", 99, "web")
    batches_by_arrival = {
        "10:00": [make_event("10:00", 1), make_event("10:00:05", 8), future_event],
        "10:05": [make_event("10:00:01", 2), make_event("10:05", 4)],
    }
    for arrival_time, batch in batches_by_arrival.items():
        topic.send(*batch, arrived_at=at(arrival_time))
        run_outputs(
            spark,
            live.write_closed_totals(topic.events(), target, clock=LEAD_LIMITED_CLOCK),
        )
    assert_same_rows(read_antenna_totals(target), [(at("10:00"), 11)])


@pytest.mark.parametrize(("stamp", "closed"), [("10:00:40", 1), ("10:00:40.000001", 0)])
def test_max_lead_boundary_is_inclusive(spark, topic, target, stamp, closed):
    topic.send(make_event("10:00", 1), make_event(stamp, 2), arrived_at=at("10:00:38"))
    run_outputs(
        spark,
        live.write_closed_totals(topic.events(), target, clock=LEAD_LIMITED_CLOCK),
    )
    assert read_antenna_totals(target).count() == closed


def test_watermarked_running_totals_store_late_events_separately(spark, topic, target):
    batches = [make_event("10:00", 1), make_event("12:00", 2)], [
        make_event("10:00", 4),
        make_event("11:30", 8),
    ]
    for batch in batches:
        topic.send(*batch)
        run_outputs(
            spark,
            running_totals.upsert_device_totals(
                topic.events(), target, WatermarkPolicy(3600)
            ),
        )
    assert_same_rows(
        target.store.read(tables.RUNNING_DEVICE_TOTALS)[["value"]], zip([1, 2, 8])
    )
    assert_same_rows(
        target.store.read(tables.RUNNING_LATE_EVENTS), [make_event("10:00", 4)]
    )


def test_traffic_is_evicted_from_join_state_without_antenna_errors(
    spark, topic, target, tmp_path
):
    healthy_readings_path = write_rows(
        tmp_path / "readings.parquet",
        [(at("12:00"), "a1", "status", 1)],
        READING_SCHEMA,
    )
    topic.send(make_event("10:00", 1), make_event("11:00", 2), make_event("12:00", 4))
    readings_df = read_parquet_stream(spark, healthy_readings_path, READING_SCHEMA)
    outputs = antennas.write_traffic_after_errors(topic.events(), target, readings_df)
    with running_queries(spark, outputs) as (query,):
        query.awaitTermination()
    (join_operator,) = (
        op for op in query.lastProgress.stateOperators if "Join" in op.operatorName
    )
    assert query.lastProgress.eventTime["watermark"].endswith("T11:59:50.000Z")
    assert join_operator.numRowsRemoved == 2


def test_quota_alert_is_emitted_once_and_never_updated(
    monkeypatch, spark, topic, target
):
    users_df = create_df(spark, [("d1", "Ana", None, 10)], USER_SCHEMA)
    outputs = running_totals.write_quota_alerts(topic.events(), target, users_df)
    topic.send(make_event("10:00", 10), make_event("10:01", -5))
    run_outputs(spark, outputs)
    topic.send(make_event("10:30", 1))
    run_and_crash_before_checkpoint(monkeypatch, spark, target.store, outputs)
    topic.send(make_event("10:40", 50), make_event("11:00", 12))
    run_outputs(spark, outputs)
    alerts_df = target.store.read(tables.QUOTA_ALERTS).select("timestamp", "usage")
    assert_same_rows(alerts_df, [(at("10:00"), 11), (at("11:00"), 12)])


def test_console_sink_prints_closed_totals_per_device(capsys, spark, topic):
    topic.send(make_event("10:00", 4711), make_event("10:05", 1))
    run_outputs(spark, live.write_totals_to_console(topic.events()))
    assert "|d1 |4711 |user_bytes_total|" in capsys.readouterr().out


def test_job_preserves_session_config(spark, topic, target):
    original_conf = spark.conf.getAll
    run_outputs(spark, live.build_live_outputs(topic.events(), target))
    assert spark.conf.getAll == original_conf


def test_subscription_starts_at_latest_offset(spark):
    """Mock the source because Spark's Kafka connector is a separate package."""
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    mock_spark = Mock()
    mock_spark.readStream.load.return_value = create_df(
        spark, [(b"", b"{}", 3, 17, at("10:00"))], kafka_schema
    )
    messages_df = subscribe(
        mock_spark, "broker.example.com:9092", "devices", {"minPartitions": "64"}
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "devices",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert messages_df.schema == MESSAGE_SCHEMA
    assert_same_rows(messages_df, [(3, 17, at("10:00"), b"{}")])

"""Test how often a plan scans its largest input across all Spark jobs, with broadcasts disabled."""

import json

import pyarrow.parquet as pq
import pytest

from cellmeter.plans.catalog import PLANS


def capture_spark_events(spark, log_dir, action) -> list[dict]:
    """Record Spark's event log only while `action` runs and return the parsed events."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        log_uri,
        spark_context.conf(),
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / "log").read_text().splitlines()]


def count_scanned_rows(events: list[dict], table: str) -> int:
    def find_accumulator_ids(node):
        if f"/{table}.parquet" in node["metadata"].get("Location", ""):
            yield from (
                m["accumulatorId"]
                for m in node["metrics"]
                if "output rows" in m["name"]
            )
        for child in node["children"]:
            yield from find_accumulator_ids(child)

    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = {
        acc_id for plan in plans for acc_id in find_accumulator_ids(plan)
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    updates = [update for task in tasks for update in task["Accumulables"]]
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("enrich_events", 1),
        ("antenna_bytes_hourly", 1),
        ("live_hourly_reconciliation", 1),
        ("hourly_batch_job", 1),
        ("late_message_correction", 1),
        ("device_sessions", 1),
        ("monthly_billing_run", 1),
        ("hourly_backfill", 2),
        ("quota_crossing_moment", 2),
        ("rolling_hour_peak_usage", 2),
        ("impossible_travel", 2),
        ("traffic_by_antenna_status", 2),
        ("outage_affected_devices", 2),
    ],
)
@pytest.mark.usefixtures("no_broadcast")
def test_archive_scan_count(spark, awkward_dir, tmp_path, name, passes):
    num_rows = pq.read_metadata(f"{awkward_dir}/traffic_archive.parquet").num_rows
    events = capture_spark_events(
        spark, tmp_path, lambda: PLANS[name](spark, awkward_dir).toArrow()
    )
    assert count_scanned_rows(events, "traffic_archive") == passes * num_rows

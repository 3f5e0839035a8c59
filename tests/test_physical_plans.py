"""Test that the main reports prune unused columns and avoid unnecessary shuffles."""

import re

import pytest

from cellmeter.operators.quota import compute_hourly_usage
from cellmeter.plans.catalog import PLANS
from cellmeter.schemas import EVENT_SCHEMA, USER_SCHEMA
from tests.support import assert_same_rows, at, create_df, get_physical_plan


def get_archive_scan_columns(plan):
    """Return the set of columns read by each archive scan in the physical plan."""
    schemas = re.findall(
        r"traffic_archive.parquet\]\n(?:Pushed.*\n)?ReadSchema: (.*)", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("enrich_events", {"timestamp", "id", "antenna_id", "bytes", "app"}, 0),
        ("antenna_bytes_hourly", {"timestamp", "id", "antenna_id", "bytes"}, 2),
        ("app_bytes_hourly", {"timestamp", "id", "app", "bytes"}, 2),
        ("quota_exceeded_hourly", {"timestamp", "id", "bytes"}, 2),
        ("live_hourly_reconciliation", {"timestamp", "id", "antenna_id", "bytes"}, 2),
        ("monthly_usage_statement", {"timestamp", "id", "bytes"}, 3),
        ("antenna_p95_load", {"timestamp", "antenna_id", "bytes"}, 2),
        ("approx_bytes_quantiles", {"app", "bytes"}, 2),
    ],
)
def test_archive_is_scanned_once_with_column_pruning(
    spark, sample_dir, name, columns, shuffles
):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    assert get_archive_scan_columns(plan) == [columns]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.usefixtures("no_broadcast")
def test_events_are_aggregated_before_sort_merge_join_with_users(spark, sample_dir):
    plan = get_physical_plan(PLANS["quota_exceeded_hourly"](spark, sample_dir))
    assert "Broadcast" not in plan
    assert plan.index("partial_sum(bytes") < plan.index(") SortMergeJoin")


def test_events_are_aggregated_before_fan_out_join_with_accounts(spark):
    events_df = create_df(
        spark, [(at("10:30"), "hub", "a1", 2, "web")] * 100, EVENT_SCHEMA
    )
    users_df = create_df(
        spark, [("hub", None, None, quota) for quota in range(50)], USER_SCHEMA
    )
    usage_df = compute_hourly_usage(events_df, users_df)
    plan = get_physical_plan(usage_df)
    assert plan.index("partial_sum(bytes") < plan.index(") BroadcastHashJoin")
    assert_same_rows(usage_df, [(None, 200, quota, at("10:00")) for quota in range(50)])

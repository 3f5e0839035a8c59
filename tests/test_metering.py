"""Test totals, usage and quotas on small, hand-checkable examples. Users are synthetic."""

import pytest
from pyspark.errors import ArithmeticException

from cellmeter.operators import quota, totals
from cellmeter.operators.accounts import enrich_with_users
from cellmeter.schemas import EVENT_SCHEMA, USER_SCHEMA, USER_UPDATE_SCHEMA
from tests.support import assert_same_rows, at, create_df

HOUR = at("10:00")
EVENTS = [
    (at("10:00:05"), "over", "A", 10, "X"),
    (at("10:59:59.999999"), "over", "B", 7, "X"),
    (at("10:00:06"), "equal", "A", 100, "Y"),
    (at("10:00:06"), "unknown", "A", 1000, "Y"),
    (at("10:00:06"), "unlimited", None, 5, "Y"),
    (at("10:00:30"), "anonymous", "A", 3, "Y"),
    (None, "over", "A", 50, "X"),
]
USERS = [
    ("over", "Ana", "over@example.com", 12),
    ("equal", "Bo", "equal@example.com", 100),
    ("unlimited", "Cy", "unlimited@example.com", None),
    ("anonymous", None, None, 1),
    (None, "Di", "no-device@example.com", 0),
]
SINGLE_USER = [("d", "Ana", "a@example.com", 10)]


def create_traffic_df(spark, *events):
    """Create an events DataFrame for device `d` from (time of day, bytes) pairs."""
    return create_df(
        spark,
        [(at(time), "d", "A", num_bytes, "X") for time, num_bytes in events],
        EVENT_SCHEMA,
    )


def test_enrichment_keeps_null_timestamps_and_drops_unknown_devices(spark):
    enriched_df = enrich_with_users(
        create_df(spark, EVENTS[3:], EVENT_SCHEMA),
        create_df(spark, USERS[:2], USER_SCHEMA),
    )
    assert_same_rows(
        enriched_df, [(None, "over", "A", 50, "X", "Ana", "over@example.com", 12)]
    )


def test_quota_is_exceeded_only_by_strictly_greater_usage(spark):
    usage_df = quota.compute_hourly_usage(
        create_df(spark, EVENTS, EVENT_SCHEMA), create_df(spark, USERS, USER_SCHEMA)
    )
    over_quota = [("over@example.com", 17, 12, HOUR), (None, 3, 1, HOUR)]
    within_quota = [
        ("equal@example.com", 100, 100, HOUR),
        ("unlimited@example.com", 5, None, HOUR),
    ]
    assert_same_rows(usage_df, over_quota + within_quota)
    assert_same_rows(
        quota.filter_exceeded_quotas(usage_df),
        [(*row, "has_exceeded") for row in over_quota],
    )


def test_hourly_totals_count_events_once_per_matching_user_row(spark):
    hourly_df = totals.compute_hourly_totals(
        create_df(spark, EVENTS, EVENT_SCHEMA), create_df(spark, USERS * 2, USER_SCHEMA)
    )
    by_antenna = [
        (HOUR, *row, "antenna_bytes_total") for row in [("A", 226), ("B", 14)]
    ]
    by_app = [(HOUR, *row, "app_bytes_total") for row in [("X", 34), ("Y", 216)]]
    assert_same_rows(
        hourly_df, [*by_antenna, (HOUR, None, 10, "antenna_bytes_total"), *by_app]
    )


def test_live_totals_count_unknown_devices_and_use_inclusive_window_start(spark):
    totals_df = totals.compute_traffic_totals(
        create_df(spark, EVENTS, EVENT_SCHEMA), ["app"]
    ).drop("type")
    later_windows = [(at("10:00:30"), "Y", 3), (at("10:59:30"), "X", 7)]
    assert_same_rows(totals_df, [(HOUR, "X", 10), (HOUR, "Y", 1105), *later_windows])


def test_sum_overflow_raises_instead_of_wrapping(spark):
    events_df = create_traffic_df(spark, ("10:00", 2**62), ("10:01", 2**62))
    with pytest.raises(ArithmeticException):
        quota.compute_hourly_usage(
            events_df, create_df(spark, SINGLE_USER, USER_SCHEMA)
        ).collect()


def test_quota_crossing_sums_events_with_same_timestamp(spark):
    offsetting_events = [("10:01", 50), ("10:01", -45)]
    events_df = create_traffic_df(
        spark, *offsetting_events, ("10:02", 6), ("10:03", -9), ("10:04", 20)
    )
    crossings_df = quota.find_quota_crossing_times(
        events_df, create_df(spark, SINGLE_USER, USER_SCHEMA)
    )
    assert_same_rows(crossings_df, [("a@example.com", 22, 10, HOUR, at("10:02"), 11)])


def test_rolling_window_detects_burst_across_hour_boundary(spark):
    events_df = create_traffic_df(
        spark, ("10:10", 2), ("10:50", 6), ("11:10", 6), ("15:00", 12)
    )
    peaks_df = quota.compute_rolling_peaks(
        events_df, create_df(spark, SINGLE_USER, USER_SCHEMA)
    )
    assert_same_rows(peaks_df, [("a@example.com", 10, 12, at("11:10"), True)])


def test_mid_hour_user_update_splits_usage_between_accounts(spark):
    events_df = create_traffic_df(
        spark, ("10:10", 1), ("10:20", 2), ("10:30", 4), ("10:40", 8)
    )
    updates = [
        ("d", "Ana", "overruled@example.com", 5, 1, at("10:20"), False),
        ("d", "Ana", None, 5, 2, at("10:20"), False),
        ("d", "Ana", "gone@example.com", 5, 0, at("10:35"), True),
    ]
    users_df = create_df(spark, SINGLE_USER, USER_SCHEMA)
    updates = create_df(spark, updates, USER_UPDATE_SCHEMA)
    usage_df = quota.compute_hourly_usage_as_of(events_df, users_df, updates)
    assert_same_rows(usage_df, [("a@example.com", 1, 10, HOUR), (None, 6, 5, HOUR)])


@pytest.mark.parametrize(
    ("tiers", "advice"),
    [
        ([10, 19, 50], (19, 1)),
        ([18, 2**62], (2**62, 0)),
        ([18], (None, None)),
        ([], (None, None)),
    ],
)
def test_recommended_quota_covers_p95_hourly_usage(spark, tiers, advice):
    events_df = create_traffic_df(
        spark, *((f"{hour:02}:00", hour) for hour in range(1, 21))
    )
    usage_df = quota.compute_hourly_usage(
        events_df, create_df(spark, SINGLE_USER, USER_SCHEMA)
    )
    expected = [("a@example.com", 10, 20, 10, *advice)]
    tiers_df = create_df(spark, zip(tiers), "tier long")
    assert_same_rows(quota.recommend_quotas(usage_df, tiers_df), expected)

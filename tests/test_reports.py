"""Test report boundary conditions on small, hand-checkable examples."""

from cellmeter import tables
from cellmeter.operators import (
    antenna_health,
    antenna_load,
    mobility,
    resilience,
    topic_health,
)
from cellmeter.schemas import (
    ANTENNA_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
)
from cellmeter.streaming import windows
from cellmeter.streaming.runner import run_outputs
from tests.support import assert_same_rows, at, create_df, make_payload


def create_events_df(spark, *events):
    """Create a DataFrame of one-byte events from (device, time, antenna) tuples."""
    return create_df(
        spark,
        [(time, device_id, antenna, 1, "web") for device_id, time, antenna in events],
        EVENT_SCHEMA,
    )


def test_reporting_gap_is_open_ended_when_antenna_never_resumes(spark):
    reading_times = {
        "gap": ["10:00", "10:15", "10:31", "11:00"],
        "dead": ["10:05"],
        "slow": ["10:45"],
    }
    rows = [
        (at(time), antenna_id, None, None)
        for antenna_id, times in reading_times.items()
        for time in times
    ]
    readings_df = create_df(spark, rows, READING_SCHEMA)
    closed_gaps = [
        ("gap", at("10:15"), at("10:31"), 960),
        ("gap", at("10:31"), at("11:00"), 1740),
    ]
    assert_same_rows(
        antenna_health.find_reporting_gaps(readings_df),
        [*closed_gaps, ("dead", at("10:05"), None, 3300)],
    )
    gaps_as_of_df = antenna_health.find_reporting_gaps(readings_df, as_of=at("10:21"))
    assert_same_rows(gaps_as_of_df, [("dead", at("10:05"), None, 960)])


def test_clock_skew_uses_typical_offset_and_ignores_late_outliers(spark):
    event_times = {
        "delayed": ["10:00", "09:59:59", "07:00"],
        "heard once": ["07:00"],
        "fast": ["10:00:30", "10:00:29", "08:00"],
        "slow": ["09:00", "08:59:58", "08:59:59"],
    }
    rows = [
        (device_id, at(time), at("10:00"))
        for device_id, times in event_times.items()
        for time in times
    ]
    events_df = create_df(
        spark, rows, "id string, timestamp timestamp, arrived_at timestamp"
    )
    expected = [("fast", 29, "ahead", 3, 1), ("slow", -3601, "behind", 3, 0)]
    assert_same_rows(topic_health.detect_clock_skew(events_df), expected)


def test_outage_spans_first_unhealthy_reading_to_next_healthy_reading(spark):
    statuses = [
        ("10:00", 1),
        ("10:05", 1),
        ("10:05", 2),
        ("10:10", 0),
        ("10:15", 9),
        ("10:20", 1),
    ]
    rows = [
        (at(time), "a", "status", value) for time, value in [*statuses, ("10:25", 0)]
    ]
    expected = [
        ("a", at("10:05"), at("10:20"), 2, True),
        ("a", at("10:25"), None, 1, False),
    ]
    assert_same_rows(
        antenna_health.find_outages(create_df(spark, rows, READING_SCHEMA)), expected
    )


def test_affected_devices_are_classified_as_moved_stayed_or_silent(spark):
    statuses = [(at("10:00"), "a", "status", 2), (at("10:30"), "a", "status", 1)]
    readings_df = create_df(spark, statuses, READING_SCHEMA)
    trajectories = {
        "moved": [("09:45", "a"), ("09:45", "a"), ("10:00", "b")],
        "stayed": [("09:59", "a"), ("10:29", "a")],
        "silent": [("09:59", "a"), ("10:30", "b")],
        "left before": [("09:50", "a"), ("09:50", "b")],
        "long ago": [("09:44:59", "a")],
    }
    events_df = create_events_df(
        spark,
        *(
            (device_id, at(t), antenna)
            for device_id in trajectories
            for t, antenna in trajectories[device_id]
        ),
    )
    outcomes_df = resilience.find_affected_devices(events_df, readings_df).select(
        "id", "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [(device_id, device_id) for device_id in ("moved", "stayed", "silent")],
    )


def test_neighbours_are_found_across_antimeridian_and_pole(spark):
    locations = {
        "west": "0, 179.99",
        "p1": "89.99, 0",
        "p2": "89.99, 180",
        "alone": "0, 179.9",
    }
    locations |= {f"east{n}": "0, -179.99" for n in range(4)}
    antennas_df = create_df(
        spark,
        [
            (antenna_id, None, None, location)
            for antenna_id, location in locations.items()
        ]
        * 2,
        ANTENNA_SCHEMA,
    )
    expected = [("west", n + 1, f"east{n}", 2224, 4) for n in range(3)]
    expected += [(f"east{n}", 1, "west", 2224, 1) for n in range(4)]
    expected += [
        ("p1", 1, "p2", 2224, 1),
        ("p2", 1, "p1", 2224, 1),
        ("alone", 0, None, None, 0),
    ]
    assert_same_rows(resilience.find_fallback_neighbours(antennas_df), expected)


def test_home_and_work_antennas_are_ranked_by_distinct_hours_not_events(spark):
    night_events = [("d", at(time), "bar") for time in ("22:00", "22:10", "22:20")]
    night_events += [("d", at("19:00"), "home"), ("d", at("06:59"), "home")]
    work_events = [("d", at("09:00"), "office2"), ("d", at("16:59"), "office1")]
    other_events = [
        ("e", at("17:00"), "x"),
        ("e", at("07:00"), "x"),
        ("f", at("10:00", days=2), "x"),
    ]
    flows_df = mobility.count_commuters(
        create_events_df(spark, *night_events, *work_events, *other_events)
    )
    assert_same_rows(flows_df, [("home", "office1", 1), (None, None, 2)])


def test_p95_load_excludes_fourteen_busiest_slots_per_day(spark):
    loads = [("busy", hour) for hour in range(1, 16)] + [
        ("idle", hour) for hour in range(1, 15)
    ]
    events = [
        (at(f"{hour:02}:00"), "d", antenna, hour, "web") for antenna, hour in loads
    ]
    p95_df = antenna_load.compute_p95_loads(
        create_df(spark, events, EVENT_SCHEMA)
    ).drop("day")
    assert_same_rows(p95_df, [("busy", 1, 15, 15), ("idle", 0, 14, 14)])


def test_offset_gaps_are_detected_per_partition(spark):
    partition_offsets = [(0, 1), (0, 2), (0, 4), (0, 200_000), (1, 9)]
    messages_df = create_df(
        spark,
        [(*position, at("10:00"), None) for position in partition_offsets],
        MESSAGE_SCHEMA,
    )
    gaps_df = topic_health.find_offset_gaps(messages_df).drop("before_at", "after_at")
    assert_same_rows(gaps_df, [(0, 3, 3, 1), (0, 5, 199_999, 199_995)])


def test_event_is_dropped_once_watermark_reaches_window_end(spark):
    messages = [
        ("10:00:41", "10:00:40", 1),
        ("10:00:59", "10:00:01", 2),
        ("10:01", "10:00:29", 4),
    ]
    rows = [
        (
            0,
            num_bytes,
            at(arrival_time),
            make_payload(at(event_time), "d", "a", num_bytes, ""),
        )
        for arrival_time, event_time, num_bytes in messages
    ]
    losses_df = topic_health.simulate_late_event_loss(
        create_df(spark, rows, MESSAGE_SCHEMA), delays=(10, 11)
    )
    assert_same_rows(losses_df, [(10, 3, 1, 4), (11, 3, 0, 0)])


def test_live_sessions_rollups_and_sliding_loads(spark, topic, target):
    bytes_by_time = {
        "10:00:00": 1,
        "10:00:29": 2,
        "10:05:29": 4,
        "10:10:30": 8,
        "11:00:10": 16,
    }
    topic.send(
        *(
            (at(time), "d", "a", num_bytes, "web")
            for time, num_bytes in bytes_by_time.items()
        )
    )
    output_builders = (
        windows.write_closed_sessions,
        windows.write_hourly_rollup,
        windows.write_sliding_antenna_load,
    )
    run_outputs(
        spark,
        [
            writer
            for builder in output_builders
            for writer in builder(topic.events(), target)
        ],
    )

    expected_sessions = [
        (at("10:00"), at("10:05:29"), 3, 7),
        (at("10:10:30"), at("10:10:30"), 1, 8),
    ]
    assert_same_rows(target.store.read(tables.SESSIONS).drop("id"), expected_sessions)
    rollup_df = target.store.read(tables.HOURLY_ROLLUP).drop("type")
    assert_same_rows(
        rollup_df, [(at("10:00"), key, 15, 8, 3) for key in ("a", "d", "web")]
    )
    window_starts = [
        at(f"{minute // 60:02}:{minute % 60:02}") for minute in range(596, 611)
    ]
    loads = [(2, 3)] * 5 + [(1, 4)] * 5 + [(1, 8)] * 5
    expected_loads = [
        ("a", start, *load) for start, load in zip(window_starts, loads, strict=True)
    ]
    assert_same_rows(target.store.read(tables.SLIDING_LOAD), expected_loads)

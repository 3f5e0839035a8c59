"""Test that time-sliced operators match a sequential reference, regardless of data skew."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cellmeter.operators import ordered
from tests.support import assert_same_rows, at, create_df, get_physical_plan

SCHEMA = "key string, timestamp timestamp, value bigint"
HOT_ROW_GENERATORS = {
    "one key": lambda rng: ("hot", random_timestamp(rng), rng.randint(-5, 9)),
    "one minute": lambda rng: (
        None,
        at("10:00") + timedelta(seconds=60 * rng.random()),
        1,
    ),
    "one row": lambda rng: ("k1", at("10:00"), 3),
}


def random_timestamp(rng):
    return at("00:00", rng.choice([-20_000, -1, 0, 0, 1])) + timedelta(
        minutes=rng.randrange(1440)
    )


def generate_uniform_rows(rng, count):
    return [
        (f"k{rng.randrange(40)}", random_timestamp(rng), rng.randint(-5, 9))
        for _ in range(count)
    ]


@pytest.fixture(params=HOT_ROW_GENERATORS)
def rows(request):
    """Return skewed rows: a third share one key, share one key and minute, or are duplicates."""
    rng = random.Random(1)
    return generate_uniform_rows(rng, 1000) + [
        HOT_ROW_GENERATORS[request.param](rng) for _ in range(500)
    ]


def brute_force_running_total(rows, key, time):
    return sum(
        value
        for row_key, row_time, value in rows
        if row_key == key and row_time <= time
    )


def test_slice_size_stays_within_per_task_limit(spark, rows):
    sliced_df = ordered.assign_time_slices(
        create_df(spark, rows, SCHEMA), ["key"], ["value"]
    )
    slice_stats = (
        sliced_df.groupBy("key", "slice").agg(F.count("*"), F.sum("value")).collect()
    )
    assert max(size for _, _, size, _ in slice_stats) <= len(rows) / 8
    assert sum(total for *_, total in slice_stats) == sum(value for *_, value in rows)


def test_slicing_without_bursts_requires_no_shuffle(spark):
    rng = random.Random(2)
    burst_free_rows = generate_uniform_rows(rng, 1000) + [
        HOT_ROW_GENERATORS["one key"](rng) for _ in range(500)
    ]
    sliced_df = ordered.assign_time_slices(
        create_df(spark, burst_free_rows, SCHEMA), ["key"], ["value"]
    )
    assert "Exchange" not in get_physical_plan(sliced_df)


def test_previous_rows(spark, rows):
    sliced_df = ordered.assign_time_slices(create_df(spark, rows, SCHEMA), ["key"])
    is_new_timestamp = ~F.col("timestamp").eqNullSafe(F.col("previous.timestamp"))
    lagged_df = ordered.with_previous_row(
        sliced_df, ["key"], ["timestamp", "value"], where=is_new_timestamp
    )

    expected, previous_by_key = [], {}
    for key, time, value in sorted(rows, key=lambda row: row[1:]):
        previous = previous_by_key.get(key, (None, None))
        if previous[0] != time:
            expected.append((key, time, value, *previous))
        previous_by_key[key] = (time, value)
    assert_same_rows(
        lagged_df.select("key", "timestamp", "value", "previous.*"), expected
    )


def test_running_totals(spark, rows):
    sliced_df = ordered.assign_time_slices(
        create_df(spark, rows, SCHEMA), ["key"], ["value"]
    )
    running_totals_df = ordered.with_running_total(
        sliced_df, ["key"], ["timestamp"], "value"
    )
    expected = {
        (key, time, brute_force_running_total(rows, key, time)) for key, time, _ in rows
    }
    assert_same_rows(running_totals_df.drop("value").distinct(), expected)


def test_peak_running_totals(spark, rows):
    deltas_df = create_df(spark, rows, SCHEMA).withColumnRenamed("value", "step")
    peaks_df = ordered.compute_peak_running_total(
        deltas_df.withColumn("measured", F.col("step") % 2 != 0), ["key"]
    )

    expected = {}
    for key, time, delta in sorted(rows, key=lambda row: row[1]):
        running_total = brute_force_running_total(rows, key, time)
        if delta % 2 and (key not in expected or running_total > expected[key][1]):
            expected[key] = (key, running_total, time)
    assert_same_rows(peaks_df, expected.values())


@pytest.mark.parametrize("max_age", [None, 900, 200_000])
def test_as_of_join(spark, rows, max_age):
    events = [(key or "hot", time, value) for key, time, value in rows]
    changes = events[::7] + [(key, time, 0) for key, time, _ in events[::21]]
    changes += generate_uniform_rows(random.Random(3), 100)
    joined_df = ordered.as_of_join(
        create_df(spark, events, SCHEMA),
        create_df(spark, changes, SCHEMA),
        "key",
        ["value"],
        max_age,
    )

    def get_latest_change(key, time):
        prior_changes = [
            change[1:] for change in changes if change[0] == key and change[1] <= time
        ]
        unexpired_changes = [
            c
            for c in prior_changes
            if not max_age or time - c[0] <= timedelta(seconds=max_age)
        ]
        return max(unexpired_changes, default=(None, None))

    expected = {(key, time, *get_latest_change(key, time)) for key, time, _ in events}
    assert_same_rows(
        joined_df.select("key", "timestamp", "change.*").distinct(), expected
    )
    assert joined_df.agg(F.sum("value")).first()[0] == sum(
        value for *_, value in events
    )

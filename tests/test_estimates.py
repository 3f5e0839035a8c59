"""Tests that approximate aggregations stay within their stated error bounds."""

import bisect
import random

import pytest

from cellmeter.operators import sketches
from cellmeter.plans import estimates, live_metrics
from cellmeter.plans.common_sql import ARCHIVED_CTE, DECODED_CTE, build_watermark_sql
from cellmeter.schemas import EVENT_SCHEMA
from cellmeter.sources.dataset import Dataset
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    query_duckdb,
    collect_sorted_rows,
    write_rows,
)

DATED_CTE = f"""{ARCHIVED_CTE},
dated AS (SELECT *, timestamp::DATE AS day FROM archived WHERE timestamp NOTNULL AND id NOTNULL)"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables whose per-group device and size cardinalities force sketches to approximate."""
    folder = tmp_path_factory.mktemp("crowded")
    awkward_data.write_tables(folder, size=0)
    rng = random.Random(6)

    def generate_event():
        device_id = f"d{int(rng.paretovariate(0.1))}"
        timestamp = at("10:00", rng.choice([0, 0, 0, 6, 7]))
        return (
            timestamp,
            device_id,
            rng.choice("ab"),
            rng.randrange(-(10**3), 10**12),
            rng.choice("xy"),
        )

    write_rows(
        folder / "traffic_archive.parquet",
        [generate_event() for _ in range(120_000)],
        EVENT_SCHEMA,
    )
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(actual, expected, estimated_columns=1):
    """Assert the last `estimated_columns` columns are within tolerance and the rest match exactly.

    In each estimated column, at least 95% of values must be within max(2, 5%) of the exact value,
    and all must be within max(5, 15%).
    """
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    split_index = -estimated_columns
    assert (
        [row[:split_index] for row in actual]
        == [row[:split_index] for row in expected]
        != []
    )
    for column in range(split_index, 0):
        pairs = [
            (actual_row[column], expected_row[column])
            for actual_row, expected_row in zip(actual, expected, strict=True)
        ]
        within_tolerance = [
            abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
        ]
        assert sum(within_tolerance) >= 0.95 * len(pairs)
        assert all(
            abs(estimate - exact) <= max(5, 0.15 * exact) for estimate, exact in pairs
        )


def test_devices_per_antenna(spark, data_dir):
    exact_sql = f"""WITH {DATED_CTE}
    SELECT antenna_id, day, count(*), count(DISTINCT id)
    FROM dated WHERE antenna_id NOTNULL GROUP BY ALL"""
    result_df = estimates.approx_devices_per_antenna(spark, data_dir)
    assert_estimates_within_tolerance(result_df, query_duckdb(data_dir, exact_sql))


def test_daily_and_weekly_app_reach(spark, data_dir):
    exact_sql = f"""WITH {DATED_CTE}
    SELECT app, day, count(DISTINCT id), (
        SELECT count(DISTINCT id) FROM dated
        WHERE app = today.app AND day BETWEEN today.day - 6 AND today.day
    )
    FROM dated AS today WHERE app NOTNULL GROUP BY app, day"""
    result_df = estimates.approx_app_reach_rollup(spark, data_dir)
    assert_estimates_within_tolerance(
        result_df, query_duckdb(data_dir, exact_sql), estimated_columns=2
    )


def test_live_active_devices(spark, awkward_dir):
    exact_sql = f"""WITH {DECODED_CTE}
    SELECT app, time_bucket(INTERVAL 30 SECOND, timestamp) AS start, count(*), count(DISTINCT id)
    FROM decoded
    WHERE id NOTNULL AND start + INTERVAL 30 SECOND <= {build_watermark_sql("decoded WHERE id NOTNULL")}
    GROUP BY ALL"""
    result_df = live_metrics.stream_approx_active_devices(spark, awkward_dir)
    assert_estimates_within_tolerance(result_df, query_duckdb(awkward_dir, exact_sql))


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = "SELECT app, list_sort(list(bytes)) FROM traffic_archive WHERE bytes NOTNULL GROUP BY 1"
    sizes_by_app = dict(collect_sorted_rows(query_duckdb(data_dir, exact_sql)))
    rows = collect_sorted_rows(estimates.approx_bytes_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (app, len(sizes)) for app, sizes in sizes_by_app.items()
    ]
    for app, count, *quantiles in rows:
        for probability, size in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect.bisect_left(sizes_by_app[app], size) + 1
            max_rank = bisect.bisect_right(sizes_by_app[app], size)
            rank_tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_devices(spark, data_dir):
    exact_sql = f"""WITH {DATED_CTE}
    SELECT day, id, (sum(count(*)) OVER (PARTITION BY day))::BIGINT, count(*)
    FROM dated GROUP BY day, id"""
    exact_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(query_duckdb(data_dir, exact_sql))
    }
    estimated_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_heavy_devices(spark, data_dir))
    }
    assert {
        key
        for key, event_count in exact_counts.items()
        if event_count >= 0.002 * key[2]
    } <= set(estimated_counts)
    for key, event_count in estimated_counts.items():
        assert (
            abs(event_count - exact_counts[key]) <= 0.001 * key[2] <= exact_counts[key]
        )


@pytest.mark.parametrize(
    "estimate", [sketches.estimate_event_size_quantiles, sketches.find_heavy_hitters]
)
def test_sketch_merge_batch_size_does_not_affect_results(
    monkeypatch, spark, sample_dir, estimate
):
    events_df = Dataset(spark, sample_dir).events().repartition(8)
    baseline_df = estimate(events_df)
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    assert "SPARK_PARTITION_ID" in get_physical_plan(baseline_df)
    assert_same_rows(estimate(events_df), baseline_df)
